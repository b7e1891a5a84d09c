"""The best documents for each of many word queries, scored term at a time.

Documents are searched where they lie, batch by batch. A query's terms are taken
from the rarest to the most common, and each adds to the partial scores of its
documents. Once the terms left can't lift a new document to the k-th best score
known so far, no new one is taken up; those already met are still scored exactly.
Only the best of each task travel.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedreel.llm.columns import written
from feedreel.llm.words import text_slices, word_hashes
from feedreel.session import new_work_dir

TERM_BYTES = np.zeros(256, dtype=bool)
TERM_BYTES[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
"""Terms are runs of ASCII letters and digits and of all characters beyond ASCII."""
LENGTH_WEIGHT = 75
"""How much a document's length counts against it, in percent."""
SCALE = 1_000_000_000
QUERY_BYTES = 4_000_000
"""Queries are answered in blocks of about this much text, so that a block fits into every task."""
SALTS = 64


def query_terms(texts: pa.Array) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The sorted hashes of all terms, and for each text the places of its terms among them with their counts."""
    each = []
    for _, _, data, offsets in text_slices(texts):
        hashes, rows = word_hashes(data, offsets, TERM_BYTES)
        each += [np.unique(hashes[a:b], return_counts=True) for a, b in zip(rows, rows[1:], strict=False)]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(terms for terms, _ in each)]))
    return vocabulary, [(np.searchsorted(vocabulary, terms), counts) for terms, counts in each]


def count_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(id, length, terms, counts) for each of (id, text): the number of all its terms, and how often it holds each sought one."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sought = shared.value
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text")):
                hashes, rows = word_hashes(data, offsets, TERM_BYTES)
                place = np.minimum(np.searchsorted(sought, hashes), len(sought) - 1)
                known = np.flatnonzero(sought[place] == hashes)
                row = np.searchsorted(rows, known, side="right") - 1
                pairs, counts = np.unique(row * len(sought) + place[known], return_counts=True)
                ends = pa.array(np.searchsorted(pairs, np.arange(last - first + 1) * len(sought)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(values, pa.int32())) for values in (pairs % len(sought), counts)]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(first, last - first), pa.array(np.diff(rows), pa.int64()), *lists], names=["id", "length", "terms", "counts"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, length long, terms array<int>, counts array<int>")


def best_rows(scores: np.ndarray, k: int) -> np.ndarray:
    """Rows of the k highest positive scores and of those equal to the last of them."""
    rows = np.flatnonzero(scores > 0)
    if len(rows) > k:
        rows = rows[scores[rows] >= np.partition(scores[rows], -k)[-k]]
    return rows


def search_batch(gains: list[tuple[np.ndarray, np.ndarray]], size: int, k: int, known: int) -> np.ndarray:
    """Scores of a batch's `size` documents for one query, right for all that may be among the k best.

    `gains` holds the documents and gains of each term, the rarest first. `known` is
    the k-th best score found before, 0 if there is none.
    """
    left = np.cumsum([0, *(int(gain.max()) if len(gain) else 0 for _, gain in reversed(gains))])[::-1]
    scores = np.zeros(size, np.int64)
    taking = True
    for most, (rows, gain) in zip(left, gains, strict=False):
        if taking and (most < known or (size >= k and most < scores.max() and most < np.partition(scores, -k)[-k])):
            taking = False
        if not taking:
            met = scores[rows] > 0
            rows, gain = rows[met], gain[met]
        scores[rows] += gain
    return scores


def score_block(counted: DataFrame, queries: list[tuple[np.ndarray, np.ndarray]], held: np.ndarray, k: int) -> DataFrame:
    """(query, id, score) of the best documents of each task; `held` has the number of documents with each term."""
    documents, terms = counted.where("length > 0").agg(F.count("*"), F.sum("length")).first()
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    rarest_first = [(places[order], counts[order] * weights[places[order]]) for places, counts in queries for order in [np.argsort(held[places], kind="stable")]]
    shared = counted.sparkSession.sparkContext.broadcast(rarest_first)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [pd.DataFrame({"id": [], "score": []}) for _ in shared.value]
        known = [0] * len(best)
        kind = None
        for batch in batches:
            kind = batch.schema.field("id").type
            lists = batch.column("terms")
            place = lists.flatten().to_numpy()
            row = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
            times = batch.column("counts").flatten().to_numpy().astype(np.int64)
            size = 100 - LENGTH_WEIGHT + LENGTH_WEIGHT * batch.column("length").to_numpy() * documents // terms
            gain = SCALE * times // (1000 * times + 8 * size[row])
            by_term = np.argsort(place, kind="stable")
            row, gain = row[by_term], gain[by_term]
            ends = np.searchsorted(place[by_term], np.arange(len(held) + 1))
            for query, (places, factors) in enumerate(shared.value):
                found = search_batch([(row[ends[p] : ends[p + 1]], gain[ends[p] : ends[p + 1]] * w) for p, w in zip(places, factors, strict=True)], len(batch), k, known[query])
                rows = best_rows(found, k)
                rows = rows[found[rows] >= known[query]]
                if len(rows):
                    new = pd.DataFrame({"id": batch.column("id").take(pa.array(rows)).to_pandas(types_mapper=pd.ArrowDtype), "score": found[rows]})
                    both = pd.concat([best[query], new]) if len(best[query]) else new
                    best[query] = both.sort_values(["score", "id"], ascending=[False, True]).head(k)
                    known[query] = int(best[query]["score"].iloc[-1]) if len(best[query]) == k else 0
        for query, rows in enumerate(best):
            if len(rows):
                yield pa.RecordBatch.from_arrays([pa.array([query] * len(rows), pa.int32()), pa.array(rows["id"], kind), pa.array(rows["score"], pa.int64())], names=["query", "id", "score"])

    return counted.where("length > 0").mapInArrow(run, f"query int, id {counted.schema['id'].dataType.simpleString()}, score long")


def first_rows(rows: DataFrame, by: str, order: list, k: int) -> DataFrame:
    """The first k rows of each value of `by`, with their `rank`; a preliminary choice in parts keeps every task small."""
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS))
    some = rows.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy(by, "part").orderBy(*order))).where(F.col("rank") <= k)
    return some.drop("part").withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col("rank") <= k)


def search(docs: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text", query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """(query_key, rank, key, score) of the k best documents of each query; equal scores by ascending key, NULL last.

    Only documents with a score above 0 count. A NULL or blank text has no terms. Of
    queries that share a key, the smallest text is searched for. Rows that repeat in
    `docs` are documents of their own. Terms are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    texts = queries.groupBy(F.col(query_key).alias("query_key")).agg(F.min(query_text).alias("text")).where("text is not null")
    texts = written(texts, "queries")
    blocks = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    folder = new_work_dir(spark, "search")
    kind = docs.schema[key].dataType.simpleString()
    schema = f"query_key {queries.schema[query_key].dataType.simpleString()}, rank int, id {kind}, score long"
    spark.createDataFrame([], schema).write.parquet(folder)
    for block in range(blocks):
        asked = texts.where(F.pmod(F.xxhash64("query_key"), F.lit(blocks)) == block).toArrow()
        vocabulary, terms = query_terms(asked["text"].combine_chunks())
        if not len(vocabulary):
            continue
        counted = written(count_terms(rows, vocabulary), "terms")
        held = np.zeros(len(vocabulary), np.int64)
        for place, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            held[place] = n
        if not held.any():
            continue
        found = first_rows(score_block(counted, terms, held, k), "query", [F.desc("score"), F.asc_nulls_last("id")], k)
        keys = spark.createDataFrame(pa.table({"query": pa.array(range(len(asked)), pa.int32()), "query_key": asked["query_key"]}))
        found.join(F.broadcast(keys), "query").select("query_key", "rank", "id", "score").write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder).select(F.col("query_key").alias(query_key), "rank", F.col("id").alias(key), "score")


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents nearest to each benchmark item by its words."""
    return search(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
