"""Groups of documents whose word n-grams overlap, by an exact Jaccard join.

The documents' sets of n-grams are the rows of a sparse incidence matrix; its
product with itself would count the overlap of every pair. Only blocks of it are
computed. Two sets that are similar enough share one of their rarest n-grams, so
only those enter; equal sets are one row; and a column multiplies with a few of
its documents at a time, leaving out those already linked, until none is open.
Pairs whose sizes or parity bits rule the similarity out are discarded, the rest
is counted on the whole texts. No bound is put on the size of a group or of a column.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedreel.llm.columns import in_small_batches
from feedreel.llm.words import run_hashes, text_slices, word_hashes
from feedreel.plans.similarity import components
from feedreel.session import new_work_dir

WORDS = 5
PERCENT = 80
FIRST_BLOCK, GROWTH = 4, 64
"""Documents by which a column is multiplied first, and the growth of that number from step to step."""
CHUNK = 1 << 16
SLICE = 500_000
"""Bytes of text whose words are held as numbers at a time."""
PARITY_WORDS = 8
"""64-bit words of a set's parity bits. Each n-gram flips one bit, so two sets differ in at least as many n-grams as bits."""


def ngram_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its word n-grams; a shorter text has one of all its words."""
    for _, _, data, offsets in text_slices(column, SLICE):
        hashes, rows = word_hashes(data, offsets)
        runs = run_hashes(hashes, words)
        for a, b in zip(rows, rows[1:], strict=False):
            if b - a >= words:
                yield np.unique(runs[a : b - words + 1])
            else:
                yield run_hashes(hashes[a:b], b - a) if b > a else hashes[:0]


def parity(grams: np.ndarray) -> np.ndarray:
    """The parity bits of a set."""
    flips = np.bincount((grams >> np.uint64(40)).astype(np.int64) % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def tally_rows(counts: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """A task's tally in numbered chunks, those without any count left out."""
    for i in range(0, len(counts), CHUNK):
        if counts[i : i + CHUNK].any():
            yield i // CHUNK, counts[i : i + CHUNK].tobytes()


def tally(rows: DataFrame, size: int) -> np.ndarray:
    """The sum of all tasks' tallies (chunk, counts): one table of fixed size."""

    def add(part: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(min(CHUNK, size), np.uint32)
        for counts in part["counts"]:
            total += np.frombuffer(counts, np.uint32)
        return pd.DataFrame({"chunk": part["chunk"][:1], "counts": [total.tobytes()]})

    # One level of partial sums for each chunk, then the sum of those: no task reads all tallies of a chunk.
    partial = rows.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(16))).groupBy("chunk", "salt").applyInPandas(add, "chunk int, counts binary")
    out = np.zeros(size, np.uint32)
    for chunk, counts in partial.groupBy("chunk").applyInPandas(add, "chunk int, counts binary").collect():
        out[chunk * CHUNK : chunk * CHUNK + len(counts) // 4] = np.frombuffer(counts, np.uint32)
    return out


def measure(docs: DataFrame, words: int, size: int) -> DataFrame:
    """Rows (own, id, n, node, bits) for each of (own, id, text), and rows (chunk, counts) that tally n-grams.

    `node` stands for the set of n-grams: equal sets have the same one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.uint32)
        kind = None
        for batch in batches:
            kind = batch.schema.field("id").type
            n, nodes, bits = [], [], []
            for grams in ngram_sets(batch.column("text"), words):
                bits.append(parity(grams))
                np.add.at(counts, (grams % np.uint64(size)).astype(np.int64), 1)
                n.append(len(grams))
                nodes.append(int.from_bytes(blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True))
            nothing = pa.nulls(len(n), pa.int32()), pa.nulls(len(n), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("own"), batch.column("id"), pa.array(n, pa.int32()), pa.array(nodes, pa.int64()), pa.array(bits, pa.list_(pa.int64())), *nothing], names=names)
        for chunk, data in tally_rows(counts) if kind else ():
            yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, kind), pa.nulls(1, pa.int32()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.list_(pa.int64())), pa.array([chunk], pa.int32()), pa.array([data])], names=names)

    names = ["own", "id", "n", "node", "bits", "chunk", "counts"]
    return docs.mapInArrow(run, f"own long, id {docs.schema['id'].dataType.simpleString()}, n int, node long, bits array<bigint>, chunk int, counts binary")


def rare_ngrams(docs: DataFrame, words: int, percent: int, common: np.ndarray) -> DataFrame:
    """(gram, node, n): of each set so many of its rarest n-grams that any similar set has one of them too.

    Rarity is read from the tally; it orders all n-grams alike in every document.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        seen: set[int] = set()  # copies within a task send their n-grams once
        for batch in batches:
            found, nodes, sizes = [], [], []
            for grams in ngram_sets(batch.column("text"), words):
                n = len(grams)
                node = int.from_bytes(blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True)
                if not n or node in seen:
                    continue
                seen.add(node)
                first = n - (percent * n + 99) // 100 + 1
                order = np.lexsort((grams, counts[(grams % np.uint64(len(counts))).astype(np.int64)]))[:first]
                found.append(grams[order])
                nodes.append(node)
                sizes.append(n)
            if found:
                each = [len(x) for x in found]
                columns = [np.concatenate(found).view(np.int64), np.repeat(np.array(nodes, np.int64), each), np.repeat(np.array(sizes, np.int32), each)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["gram", "node", "n"])

    return docs.select("text").mapInArrow(run, "gram long, node long, n int")


def place_of(column: str, size: int) -> Column:
    """The place of a value in a table of that size."""
    return F.pmod(F.xxhash64(column), F.lit(size))


def members(rows: DataFrame, column: str, size: int) -> np.ndarray:
    """A table of fixed size with a count at the place of every value of a column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.uint32)
        for batch in batches:
            counts[batch.column(0).to_numpy()] = 1
        for chunk, data in tally_rows(counts):
            yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int32()), pa.array([data])], names=["chunk", "counts"])

    return tally(rows.select(place_of(column, size)).mapInArrow(run, "chunk int, counts binary"), size)


def maybe_in(rows: DataFrame, column: str, table: np.ndarray) -> DataFrame:
    """The rows whose value has a count in the table: all those sought, and a few others. Texts beside it stay in Spark."""
    place = place_of(column, len(table))
    held = F.lit(bytes(np.packbits(table > 0, bitorder="little")))
    byte = F.conv(F.hex(F.substring(held, F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return rows.where(byte.bitwiseAND(F.pow(F.lit(2), F.pmod(place, F.lit(8))).cast("long")) != 0)


def similar(pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Of the rows (a, b, text_a, text_b) the pairs whose whole sets of n-grams are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = zip(ngram_sets(batch.column("text_a"), words), ngram_sets(batch.column("text_b"), words), strict=True)
            keep = []
            for a, b in sets:
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.mapInArrow(run, "a long, b long")


def group_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(key, n_ngrams, group) for each row of `docs`; the group is the smallest key reachable by links.

    Two documents link when 100 * intersection >= percent * union of their n-gram
    sets. NULL, empty and blank texts have no n-grams and link with nothing. A row
    with a NULL key has its group too, or NULL if all keys of the group are NULL.
    Works in new folders below the session's shared one.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "similar-texts")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    rows = docs.select(F.xxhash64(F.col(key), F.col(text)).alias("own"), F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = 1 << min(24, max(16, docs.count().bit_length() + 1))
    measured = kept(measure(rows, words, size), "measured")
    nodes = measured.where("chunk is null").select("own", "id", "n", "node")
    common = tally(measured.where("chunk is not null").select("chunk", "counts"), size)

    grams = rare_ngrams(rows, words, percent, common)
    shared = kept(grams.groupBy("gram").agg(F.min("node").alias("x"), F.max("node").alias("y")).where("x < y").select("gram"), "shared")
    sets = kept(measured.where("chunk is null").groupBy("node").agg(F.min("own").alias("own"), F.first("bits").alias("bits")), "sets")
    incidence = kept(grams.join(shared, "gram", "left_semi").distinct(), "incidence")
    own, bits = sets.select("node", "own"), sets.select("node", "bits")
    sizes_allow = f"100 * least(n, n_b) >= {percent} * greatest(n, n_b)"
    differing = " + ".join(f"bit_count(bits[{i}] ^ bits_b[{i}])" for i in range(PARITY_WORDS))
    bits_allow = f"({100 + percent}) * ({differing}) <= {100 - percent} * (n + n_b)"

    labels = spark.createDataFrame([], "node long, component long")
    still_open = incidence.withColumn("component", F.col("node"))
    links, done, block, step = None, 0, 0, 0
    while True:
        if step:  # a column that is done or whose documents are all linked stays so: later steps do without it
            labelled = still_open.drop("component").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
            several = labelled.groupBy("gram").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("rows")).where(f"x < y and rows > {done + 1}").select("gram")
            still_open = kept(labelled.join(several, "gram", "left_semi"), f"open-{step}")
            if still_open.isEmpty():
                break
        # After the first step few are open: their parity bits rule pairs out before these are made.
        columns = still_open.join(bits, "node") if block else still_open
        rank = F.row_number().over(Window.partitionBy("gram").orderBy("node"))
        factors = columns.withColumn("rank", rank).where(F.col("rank") <= max(1, block)).where(F.col("rank") > done).drop("rank")
        factors = factors.withColumnsRenamed({"node": "b"} | {c: f"{c}_b" for c in ("n", "bits", "component")})
        pairs = columns.join(factors, "gram").where(f"node > b and component != component_b and {sizes_allow}")
        if block:
            pairs = pairs.where(bits_allow).select(F.col("node").alias("a"), "b").distinct()
        else:  # each document only with the one that it shares most with: this links large groups at little cost
            overlaps = pairs.groupBy("node", "n", "b", "n_b").agg(F.count("*").alias("overlap"))
            overlaps = overlaps.join(bits, "node").join(bits.withColumnsRenamed({"node": "b", "bits": "bits_b"}), "b").where(bits_allow)
            pairs = overlaps.groupBy(F.col("node").alias("a")).agg(F.max_by("b", F.struct("overlap", "b")).alias("b"))
        pairs = kept(pairs, f"pairs-{step}")
        if not pairs.isEmpty():
            needed = own.join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node")
            texts = maybe_in(rows, "own", members(needed, "own", size)).join(needed, "own").dropDuplicates(["node"]).select("node", "text")
            sided = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a").join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
            new = kept(similar(sided.select("a", "b", "text_a", "text_b"), words, percent), f"links-{step}")
            if not new.isEmpty():
                links = new if links is None else links.unionByName(new)
                labels = components(links.select(F.explode(F.array("a", "b")).alias("node"), F.col("b").alias("group")), "node", "group")
        step += 1
        done, block = block, max(FIRST_BLOCK, block * GROWTH)

    placed = nodes.join(labels, "node", "left").select("id", "n", F.when(F.col("n") > 0, F.coalesce("component", "node")).alias("component"))
    smallest = placed.where("n > 0").groupBy("component").agg(F.min("id").alias("group"))
    return placed.join(smallest, "component", "left").select(
        F.col("id").alias(key), F.col("n").cast("long").alias("n_ngrams"), F.when(F.col("n") > 0, F.col("group")).otherwise(F.col("id")).alias("group")
    )


def keep_one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", **rule) -> DataFrame:
    """`docs` with one document of each group of similar texts: that of the smallest key. Rows with a NULL key stay."""
    first = group_similar(docs, key, text, **rule).where(F.col(key) == F.col("group")).select(key).distinct()
    return docs.where(F.col(key).isNotNull()).join(first, key, "left_semi").select(docs.columns).unionByName(docs.where(F.col(key).isNull()))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: the size of its set of 5-word shingles, and the smallest id of its group of near copies."""
    found = group_similar(in_small_batches(spark.read.parquet(f"{tables}/documents.parquet")))
    return found.select("doc_id", F.col("n_ngrams").alias("n_shingles"), F.col("group").alias("component_id"))
