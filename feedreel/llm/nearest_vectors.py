"""Nearest vectors by inner product, through an inverted multi-index.

Both halves of a vector are assigned to centroids of their own; the pair is its
cell. A query visits the cells in the order of summed distance of their two
centroids, taken from a heap, until these hold the share of all vectors that a
measurement on a sample calls for. The vectors of the visited cells are compared
in full.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedreel.llm.columns import written
from feedreel.session import new_work_dir

SAMPLE = 20_000
"""Centroids, and the share of vectors that a query visits, are learnt from about this many vectors."""
TRIALS = 500
"""Vectors of the sample whose neighbours in the sample are sought to learn that share."""
REACHED = 0.97
"""The part of those neighbours that the visited cells have to hold."""
QUERY_BLOCK = 20_000
"""Queries are answered in blocks of this size, so that a block fits into every task."""
PRODUCTS = 1 << 20
"""Inner products that a task computes at a time."""
PASSES = 12


def usable(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows with a vector of that size, finite and not zero, and those vectors in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.array(column.value_lengths().fill_null(-1))
    rows = np.flatnonzero(lengths == size)
    flat = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), size)
    good = np.isfinite(flat).all(axis=1) & flat.any(axis=1)
    return rows[good], flat[good]


def centroids(points: np.ndarray, count: int) -> np.ndarray:
    """Centroids of the points after a fixed number of k-means passes from evenly spaced points."""
    found = points[np.linspace(0, len(points) - 1, count).astype(int)].copy()
    for _ in range(PASSES):
        owner = closest(points, found)
        held = np.bincount(owner, minlength=count)
        sums = np.zeros_like(found)
        np.add.at(sums, owner, points)
        found[held > 0] = sums[held > 0] / held[held > 0, None]
    return found


def closest(points: np.ndarray, found: np.ndarray) -> np.ndarray:
    return (points @ found.T - 0.5 * (found**2).sum(axis=1)).argmax(axis=1)


class MultiIndex:
    """The centroids of both halves, how many vectors each cell holds, and the share of them to visit."""

    def __init__(self, sample: np.ndarray, total: int):
        # As many cells as a cell has vectors.
        self.count = max(1, min(len(sample), round(total**0.25)))
        self.half = sample.shape[1] // 2
        self.halves = [centroids(part, self.count) for part in (sample[:, : self.half], sample[:, self.half :])]
        self.held = np.bincount(self.cells(sample), minlength=self.count**2)
        self.share = 1.0

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        a, b = (closest(part, found) for part, found in zip((vectors[:, : self.half], vectors[:, self.half :]), self.halves, strict=True))
        return a * self.count + b

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Cells in the order of the summed distance of their two centroids, the negative inner product."""
        near = [-(found @ part) for part, found in zip((query[: self.half], query[self.half :]), self.halves, strict=True)]
        order = [np.argsort(x, kind="stable") for x in near]
        near = [x[o].tolist() for x, o in zip(near, order, strict=True)]
        order = [o.tolist() for o in order]
        heap = [(near[0][0] + near[1][0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield order[0][i] * self.count + order[1][j]
            if j + 1 < self.count:
                heapq.heappush(heap, (near[0][i] + near[1][j + 1], i, j + 1))
            if j == 0 and i + 1 < self.count:
                heapq.heappush(heap, (near[0][i + 1] + near[1][0], i + 1, 0))

    def visited(self, queries: np.ndarray, k: int) -> np.ndarray:
        """For each query and cell whether the query visits it; together its cells hold more than k vectors, if there are as many."""
        out = np.zeros((len(queries), self.count**2), bool)
        wanted = max(self.share * self.held.sum(), 2 * k + 1)
        for row, query in enumerate(queries):
            seen = 0
            for cell in self.visits(query):
                if self.held[cell]:
                    out[row, cell] = True
                    seen += self.held[cell]
                    if seen >= wanted:
                        break
        return out

    def learn_share(self, sample: np.ndarray, k: int) -> None:
        """Sets the share so that visits reach nearly all neighbours that sampled vectors have within the sample."""
        trials = np.linspace(0, len(sample) - 1, min(TRIALS, len(sample))).astype(int)
        cells = self.cells(sample)
        needed = []
        for row in trials:
            products = sample @ sample[row]
            products[row] = -np.inf
            best = np.argsort(-products)[: min(k, len(sample) - 1)]
            order = np.fromiter(self.visits(sample[row]), int)
            reached = np.empty(len(order))
            reached[order] = np.cumsum(self.held[order])
            needed.append(reached[cells[best]])
        if needed and len(sample) > 1:
            self.share = float(np.quantile(np.concatenate(needed), REACHED)) / len(sample)


def best_of(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best different ids of each query, equal scores by ascending id."""
    found = found.sort_values(["query", "score", "id"], ascending=[True, False, True]).drop_duplicates(["query", "id"])
    return found[found.groupby("query").cumcount() < k]


def floors(queries: np.ndarray, ids: np.ndarray, visited: np.ndarray, sample: np.ndarray, sample_ids: np.ndarray, cells: np.ndarray, k: int) -> np.ndarray:
    """A score that the k-th vector found by each query has at least: the k-th one of the sample in visited cells, less the error of sums."""
    out = np.full(len(queries), -np.inf)
    distinct, first = np.unique(sample_ids, return_index=True)
    if len(distinct) <= k:
        return out
    sample, cells = sample[first], cells[first]
    longest = np.sqrt((sample**2).sum(axis=1).max())
    for at in range(0, len(queries), 64):
        part = slice(at, at + 64)
        products = queries[part] @ sample.T
        products[(ids[part, None] == distinct) | ~visited[part][:, cells]] = -np.inf
        slack = 1e-12 * longest * np.sqrt((queries[part] ** 2).sum(axis=1))
        out[part] = np.partition(products, -k, axis=1)[:, -k] - slack
    return out


def compare(index: DataFrame, queries: dict, size: int, k: int) -> DataFrame:
    """(query, id, score) of the best visited vectors of each task."""
    shared = index.sparkSession.sparkContext.broadcast(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, asked, visited = (shared.value[x] for x in ("ids", "vectors", "visited"))
        least = shared.value["floors"].copy()
        found, waiting = [], 0
        askers = [np.flatnonzero(column) for column in visited.T]

        def settle() -> None:
            best = best_of(pd.concat(found), k)
            full = best[best.groupby("query").cumcount() == k - 1]
            rows = full["query"].to_numpy()
            least[rows] = np.maximum(least[rows], full["score"].to_numpy() * (1 - 1e-12 * np.sign(full["score"].to_numpy())))
            found[:] = [best]

        for batch in batches:
            rows, vectors = usable(batch.column("vector"), size)
            own = batch.column("id").to_numpy()[rows]
            cells = batch.column("cell").to_numpy()[rows]
            order = np.argsort(cells, kind="stable")
            for members in np.split(order, np.flatnonzero(np.diff(cells[order])) + 1):
                asks = askers[cells[members[0]]] if len(members) else []
                if not len(asks):
                    continue
                step = max(1, PRODUCTS // len(asks))
                for part in (members[i : i + step] for i in range(0, len(members), step)):
                    a, b = np.nonzero(asked[asks] @ vectors[part].T >= least[asks, None])
                    a, b = asks[a], part[b]
                    other = ids[a] != own[b]
                    a, b = a[other], b[other]
                    # Summed row by row, so that equal vectors have equal scores.
                    scores = np.concatenate([(asked[a[i : i + 8192]] * vectors[b[i : i + 8192]]).sum(axis=1) for i in range(0, len(a), 8192)] or [np.zeros(0)])
                    found.append(pd.DataFrame({"query": a, "id": own[b], "score": scores}))
                    waiting += len(a)
                    if waiting > PRODUCTS:
                        settle()
                        waiting = 0
        if found:
            best = best_of(pd.concat(found), k)
            yield pa.RecordBatch.from_arrays([pa.array(ids[best["query"]]), pa.array(best["id"].to_numpy()), pa.array(best["score"].to_numpy())], names=["query", "id", "score"])

    return index.mapInArrow(run, "query long, id long, score double")


def without_surplus(rows: DataFrame, k: int) -> DataFrame:
    """(id, vector) without equal vectors beyond the k + 1 of the smallest ids: these can't be among anyone's k nearest."""
    equal = rows.select("id", F.xxhash64("vector").alias("a"), F.xxhash64("vector", F.lit(1)).alias("b")).distinct()
    rank = F.row_number().over(Window.partitionBy("a", "b").orderBy("id"))
    many = equal.groupBy("a", "b").agg(F.count("*").alias("n")).where(F.col("n") > k + 1)
    last = equal.join(many, ["a", "b"]).withColumn("rank", rank).where(F.col("rank") == k + 1).select("a", "b", F.col("id").alias("last"))
    marked = rows.withColumn("a", F.xxhash64("vector")).withColumn("b", F.xxhash64("vector", F.lit(1)))
    return marked.join(last, ["a", "b"], "left").where("last is null or id <= last").select("id", "vector")


def nearest(entries: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, key, score) of the k entries found nearest to each query, never the entry of the query's own key.

    Vectors that are NULL, zero, not finite or of another length than most take no
    part, nor do rows with a NULL key. Rows that share a key count as one, with the best
    of their scores. The key is an integer. Neighbours may be missed, scores are exact.
    """
    spark = entries.sparkSession
    rows, asked = (df.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).where("id is not null and vector is not null") for df in (entries, queries))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    folder = new_work_dir(spark, "nearest")
    schema = "query long, id long, score double"
    spark.createDataFrame([], schema).write.parquet(folder)
    if sizes and sizes["size"]:
        size, total = sizes
        chosen = F.pmod(F.xxhash64("id", F.lit(7)), F.lit(1 << 30)) < min(1 << 30, SAMPLE * (1 << 30) // total)
        sampled = without_surplus(rows, k).where(chosen).limit(2 * SAMPLE).toArrow()
        good, sample = usable(sampled["vector"], size)
        if len(good):
            answer_blocks(rows, asked, sampled["id"].to_numpy()[good], sample, size, total, k, folder)
    best = spark.read.schema(schema).parquet(folder).groupBy("query", "id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select(F.col("query").alias("query_id"), "rank", F.col("id").alias(key), "score")


def answer_blocks(rows: DataFrame, asked: DataFrame, sample_ids: np.ndarray, sample: np.ndarray, size: int, total: int, k: int, folder: str) -> None:
    """Adds (query, id, score) to the folder for one block of queries after the other."""
    spark = rows.sparkSession
    order = np.argsort(sample_ids, kind="stable")
    sample_ids, sample = sample_ids[order], sample[order]
    index = MultiIndex(sample, total)
    shared = spark.sparkContext.broadcast(index)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good, vectors = usable(batch.column("vector"), size)
            yield pa.RecordBatch.from_arrays([*(column.take(pa.array(good)) for column in batch.columns), pa.array(shared.value.cells(vectors), pa.int32())], names=["id", "vector", "cell"])

    kind = rows.schema["vector"].dataType.simpleString()
    lists = written(without_surplus(rows, k).mapInArrow(assign, f"id long, vector {kind}, cell int").sortWithinPartitions("cell"), "cells")
    index.learn_share(sample, k)
    index.held = np.zeros(index.count**2, np.int64)
    for cell, n in lists.groupBy("cell").count().collect():
        index.held[cell] = n
    fitted = spark.sparkContext.broadcast((index, sample_ids, sample, index.cells(sample)))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, known_ids, known, known_cells = fitted.value
        for batch in batches:
            good, vectors = usable(batch.column("vector"), size)
            ids = batch.column("id").to_numpy()[good]
            visited = index.visited(vectors, k)
            cells = [bits.tobytes() for bits in np.packbits(visited, axis=1)]
            made = [pa.array(cells, pa.binary()), pa.array(floors(vectors, ids, visited, known, known_ids, known_cells, k), pa.float64())]
            yield pa.RecordBatch.from_arrays([*(column.take(pa.array(good)) for column in batch.columns), *made], names=["id", "vector", "cells", "floor"])

    blocks = 1 + asked.count() // QUERY_BLOCK
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)) == block).mapInArrow(route, f"id long, vector {kind}, cells binary, floor double").toArrow()
        if not len(part):
            continue
        bits = np.frombuffer(b"".join(part["cells"].to_pylist()), np.uint8).reshape(len(part), -1)
        queries = {
            "ids": part["id"].to_numpy(),
            "vectors": usable(part["vector"], size)[1],
            "visited": np.unpackbits(bits, axis=1, count=index.count**2).astype(bool),
            "floors": part["floor"].to_numpy(),
        }
        compare(lists, queries, size, k).write.mode("append").parquet(folder)


def similar_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The twenty vectors nearest to each vector whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
