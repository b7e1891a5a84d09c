"""Suggest a genre for untagged titles from the words of their texts.

A word speaks for a genre by how much more often the genre's titles hold it than
its share of all titles would have it. With m imagined titles per word that are
spread like the rest, the weight of a word for a genre is log(1 + n / (m * share)),
n being the genre's titles with the word. The terms that this leaves out are the
same for every genre, so a genre whose titles lack a word needs no row: the
absence counts without being stored. The genre with the largest sum of its log
share and its words' weights is suggested.

Learning is two aggregations. To suggest, every task has the weights of the most
frequent words, which make up most of any text, and sums them for its titles; only
the rarer words are shuffled to theirs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedreel.plans.reports import catalog_with_labels
from feedreel.presets import EMPTY
from feedreel.session import new_work_dir
from feedreel.sources.tables import read_table

# Imagined titles per word: the more, the less a rare word says.
PRIOR_TITLES = 5.0
HELD_OUT = 5
"""Tagged titles whose id is divisible by this are kept from learning."""
FREQUENT_WORDS = 10_000
"""Words whose weights are sent to all tasks."""


def words(text: Column) -> Column:
    """Distinct lower-case words (letters or digits, two or more characters)."""
    tokens = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.filter(tokens, lambda t: F.length(t) >= 2))


def train(docs: DataFrame, text: str = "words", labels: str = "labels", prior: float = PRIOR_TITLES) -> tuple[DataFrame, DataFrame]:
    """Learn (word, category, n, weight) and (category, share) from labelled documents; n is the category's documents with the word."""
    tagged = docs.select(text, F.explode(F.array_distinct(labels)).alias("category"))
    counts = tagged.groupBy("category").agg(F.count("*").alias("n"))
    shares = counts.select("category", (F.col("n") / counts.select(F.sum("n")).scalar()).alias("share"))
    pairs = tagged.select("category", F.explode(text).alias("word")).groupBy("word", "category").agg(F.count("*").alias("n"))
    return pairs.join(shares, "category").select("word", "category", "n", F.log1p(F.col("n") / (prior * F.col("share"))).alias("weight")), shares


def suggest(model: DataFrame, shares: DataFrame, docs: DataFrame, key: str = "id", text: str = "words") -> DataFrame:
    """Per document its best category; the commonest one where no word is known. The model is read several times."""
    said = docs.select(key, F.explode(text).alias("word"))
    frequent = F.broadcast(model.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).select("word"))
    known = said.join(F.broadcast(model.join(frequent, "word", "left_semi")), "word")
    rare = said.join(frequent, "word", "left_anti").join(model, "word")
    evidence = known.unionByName(rare).groupBy(key, "category").agg(F.sum("weight").alias("evidence"))
    score = F.round(F.col("evidence") + F.log("share"), 9)  # sums differ in their last digits with the order of rows
    best = evidence.join(shares, "category").groupBy(key).agg(F.min(F.struct((-score).alias("s"), "category"))["category"].alias("best"))
    commonest = shares.select(F.min(F.struct((-F.col("share")).alias("s"), "category"))["category"]).scalar()
    return docs.select(key).join(best, key, "left").select(key, F.coalesce("best", commonest).alias("suggested"))


def title_words(spark: SparkSession, tables: str) -> DataFrame:
    """Per catalog title its genre names and the words of title, overview and synopsis, written once and read back."""
    titles = catalog_with_labels(spark, tables).select("id", "title", "overview", "labels")
    texts = titles.join(read_table(spark, tables, "synopses").select("id", "synopsis"), "id", "left")
    text = F.concat_ws(" ", "title", F.when(F.col("overview") != EMPTY, F.col("overview")), "synopsis")
    folder = new_work_dir(spark, "title-words")
    texts.select("id", "labels", words(text).alias("words")).write.parquet(folder)
    return spark.read.parquet(folder)


def genre_tagger_from_text(spark: SparkSession, tables: str) -> DataFrame:
    """A genre for every untagged title and, to measure the suggestions, every held-out tagged one."""
    titles = title_words(spark, tables)
    tagged = F.size("labels") > 0
    held_out = F.col("id") % HELD_OUT == 0
    model, shares = train(titles.where(tagged & ~held_out))
    learnt = new_work_dir(spark, "word-weights")
    model.write.parquet(learnt)
    model = spark.read.parquet(learnt)
    asked = titles.where(~tagged | held_out)
    suggested = suggest(model, shares, asked)
    return asked.select("id", tagged.alias("held_out")).join(suggested, "id").select("id", "held_out", F.col("suggested").alias("suggested_genre"))
