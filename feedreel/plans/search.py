"""A word index over the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedreel.functions.text import search_words
from feedreel.plans.catalog import catalog
from feedreel.presets import EMPTY
from feedreel.session import new_work_dir


def word_index(titles: DataFrame) -> DataFrame:
    """One row per word and id: how often the titles and the overview hold it, and how many ids do."""
    texts = titles.select(
        "id",
        F.concat(search_words("title"), search_words("original_title")).alias("titles"),
        search_words(F.when(F.col("overview") != EMPTY, F.col("overview"))).alias("overview"),
    )
    marked = F.concat(
        F.transform("titles", lambda w: F.struct(w.alias("word"), F.lit(1).alias("t"), F.lit(0).alias("o"))),
        F.transform("overview", lambda w: F.struct(w.alias("word"), F.lit(0).alias("t"), F.lit(1).alias("o"))),
    )
    found = texts.select("id", F.inline(marked)).groupBy("id", "word").agg(F.sum("t").alias("in_titles"), F.sum("o").alias("in_overview"))
    holders = found.groupBy("word").agg(F.count("*").alias("titles_with_word"))
    return found.join(holders, "word").select("word", "id", "in_titles", "in_overview", "titles_with_word")


def catalog_search_index(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """The word index of the catalog, written to ``folder`` and read back.

    Files hold ranges of words in order, a frequent word over several files, so a
    filter on ``word`` skips all files and row groups but those that may hold it.
    """
    folder = folder or new_work_dir(spark, "search-index")
    word_index(catalog(spark, tables)).repartitionByRange("word", "id").sortWithinPartitions("word", "id").write.parquet(folder)
    return spark.read.parquet(folder)
