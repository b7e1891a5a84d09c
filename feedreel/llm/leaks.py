"""Benchmark decontamination with DataFrame functions only.

The normalised word windows of the benchmark's items form a small hash set,
broadcast to every task that scans the words of whole documents. The join
compares the windows themselves after their hashes, so every hit is exact. Spans
or documents that hold benchmark text can then be removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
"""A word: ASCII letters, digits and every character beyond ASCII."""
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 10
BROADCAST_WINDOWS = 500_000
"""A benchmark of more distinct windows than this is joined by shuffling instead of broadcasting."""


def words(text: Column) -> Column:
    """Words of a text with A-Z in lower case; none for NULL."""
    lower = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))
    return F.coalesce(F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), ""), F.array().cast("array<string>"))


def windows(words: Column, length: int) -> Column:
    """Every run of `length` words, joined by spaces, in order of position."""
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - (length - 1)))
    return F.transform(starts, lambda i: F.array_join(F.slice(words, i, length), " "))


def text_key(text: Column) -> Column:
    """96 bits that stand for a text, so that copies are looked at once."""
    text = F.coalesce(text, F.lit(""))
    return F.struct(F.xxhash64(text).alias("a"), F.hash(text).alias("b"))


def benchmark_windows(benchmark: DataFrame, item: str, text: str, window: int) -> DataFrame:
    """(length, window, items): the items' windows; an item shorter than a window is one window of its own length."""
    items = benchmark.select(F.col(item).cast("string").alias("item"), words(F.col(text)).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    runs = F.transform(starts, lambda i: F.array_join(F.slice("words", i, length), " "))
    return items.select("item", length.alias("length"), F.explode(runs).alias("window")).groupBy("length", "window").agg(F.collect_set("item").alias("items"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Texts that hold benchmark windows: (text_key, hit_words, items).

    `hit_words` are the positions, from 1, of the words inside any occurrence,
    `items` the sorted ids (as text) of the items that occur. Texts without hits,
    NULL and empty ones have no row; equal texts share one. An empty benchmark
    gives no rows.
    """
    known = benchmark_windows(benchmark, item, item_text, window).persist()
    lengths = sorted(r[0] for r in known.select("length").distinct().collect())
    small = known.count() <= BROADCAST_WINDOWS
    texts = docs.select(text_key(F.col(text)).alias("text_key"), words(F.col(text)).alias("words"))
    found = None
    for length in lengths:
        of_length = known.where(F.col("length") == length).select("window", "items")
        scanned = texts.select("text_key", F.posexplode(windows(F.col("words"), length)).alias("at", "window"))
        hits = scanned.join(F.broadcast(of_length) if small else of_length, "window").select("text_key", "at", F.lit(length).alias("length"), "items")
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        found = texts.limit(0).select("text_key", F.lit(0).alias("at"), F.lit(0).alias("length"), F.array().cast("array<string>").alias("items"))
    once = found.groupBy("text_key", "at", "length").agg(F.first("items").alias("items"))
    covered = F.flatten(F.collect_list(F.sequence(F.col("at") + 1, F.col("at") + F.col("length"))))
    return once.groupBy("text_key").agg(
        F.array_sort(F.array_distinct(covered)).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )


def remove_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", spans: bool = False, **names) -> DataFrame:
    """`docs` without the documents that hold benchmark text or, with `spans`, without the words that do.

    All other documents stay as they are, those with NULL or empty text included.
    """
    found = find_leaks(docs, benchmark, text, **names)
    if not spans:
        return docs.join(found.select("text_key"), text_key(docs[text]) == found["text_key"], "left_anti")
    own = docs.columns
    between, each = F.split(F.col(text), WORD), F.regexp_extract_all(F.col(text), F.lit(WORD), F.lit(0))
    kept = F.transform(each, lambda word, i: F.concat(F.when(F.array_contains(F.col("__found.hit_words"), i + 1), "").otherwise(word), F.get(between, i + 1)))
    clean = F.when(F.col("__found").isNull(), F.col(text)).otherwise(F.concat(F.get(between, F.lit(0)), F.array_join(kept, "")))
    joined = docs.join(found.select(F.col("text_key").alias("__key"), F.struct("hit_words").alias("__found")), text_key(docs[text]) == F.col("__key"), "left")
    return joined.withColumn(text, clean).select(own)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: words inside benchmark windows, and the items they belong to."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = find_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    counted = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    hit = F.coalesce(F.size("hit_words"), F.lit(0)).cast("long")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(found, "text_key", "left").select(
        "doc_id",
        "n_words",
        F.when(F.col("items").isNull(), F.lit(0)).otherwise(hit).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        F.col("items").isNotNull().alias("contaminated"),
    )
