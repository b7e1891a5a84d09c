"""Vector search, word search and the manifest against plain computations."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedreel.llm import manifest, nearest_vectors, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def best_documents(docs, items, k=10):
    """Every document scored for every item, one after the other."""
    counts = [(key, Counter(TERM.findall((text or "").translate(LOWER)))) for key, text in docs]
    counts = [(key, c, sum(c.values())) for key, c in counts if c]
    held = Counter(term for _, c, _ in counts for term in c)
    documents, terms = len(counts), sum(n for *_, n in counts)
    for item, text in items:
        asked = Counter(TERM.findall((text or "").translate(LOWER)))
        weights = {t: times * math.floor(1000 * math.log((2 * documents + 2) / (2 * held[t] + 1))) for t, times in asked.items()}
        scores = []
        for key, c, n in counts:
            size = 25 + 75 * n * documents // terms
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * size)) for t, w in weights.items() if t in c)
            scores += [(-score, key)] if score else []
        yield from ((item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1))


def test_word_search_equals_scoring_everything(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{tables}/benchmark.parquet").select("item_id", "text").collect()
    assert sorted(map(tuple, ranked_search.benchmark_matches(spark, tables).collect())) == sorted(best_documents(docs, items))


def test_word_search_in_odd_rows(spark):
    docs = [(5, "One two two three"), (3, "one two TWO three"), (4, None), (7, " -- "), (6, "two " * 50_000), (9, "Ünder one"), (9, "Ünder one")]
    items = [(1, "two"), (2, None), (3, "Ünder one, one"), (4, "absent"), (1, "zwei"), (None, "three")]
    table = spark.createDataFrame([(k, t, "?", 0) for k, t in docs], "doc_id long, text string, rank string, query int")
    found = ranked_search.search(table, spark.createDataFrame(items, "item_id long, text string"), k=3)
    want = best_documents(docs, [i for i in items if i != (1, "zwei")], k=3)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want))
    assert ranked_search.search(table.where("false"), table.select(F.col("doc_id").alias("item_id"), "text")).collect() == []
    assert ranked_search.search(table, spark.createDataFrame([], "item_id long, text string")).collect() == []


def test_no_new_document_once_it_cannot_be_among_the_best():
    rare, common = (np.array([0, 1]), np.array([90, 80])), (np.arange(5), np.full(5, 10))
    assert ranked_search.search_batch([rare, common], 5, 2, 0).tolist() == [100, 90, 0, 0, 0]
    assert ranked_search.search_batch([rare, common], 5, 3, 0).tolist() == [100, 90, 10, 10, 10]
    assert ranked_search.search_batch([rare, common], 5, 3, 11).tolist() == [100, 90, 0, 0, 0]




def nearest_by_comparing_all(rows, k):
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float64)
    for i in np.flatnonzero(ids % 20 == 0):
        scores = (vectors * vectors[i]).sum(axis=1)
        others = [(-s, j) for s, j in zip(scores.tolist(), ids.tolist(), strict=True) if j != ids[i]]
        yield from ((int(ids[i]), rank, j, -s) for rank, (s, j) in enumerate(sorted(others)[:k], 1))


def usable(vector):
    return vector and None not in vector and np.isfinite(vector).all() and any(vector)


def test_nearest_vectors_are_found(spark, tables):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect() if usable(r.embedding)]
    want = list(nearest_by_comparing_all(rows, 20))
    found = nearest_vectors.similar_embeddings(spark, tables).collect()
    pairs = {(a, b) for a, _, b, _ in want}
    assert len(found) == len(want)
    assert len(pairs & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(pairs)
    vectors = {i: np.array(v, np.float64) for i, v in rows}
    by_query = defaultdict(list)
    for r in found:
        assert r.score == pytest.approx(float(vectors[r.query_id] @ vectors[r.vec_id]), abs=1e-12)
        by_query[r.query_id].append((r.rank, -r.score, r.vec_id))
    for ranked in by_query.values():
        assert [rank for rank, *_ in sorted(ranked)] == list(range(1, len(ranked) + 1))
        assert [x[1:] for x in sorted(ranked)] == sorted(x[1:] for x in ranked)


def test_equal_and_odd_vectors(spark):
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(100)] + [(200, [2.0, 2.0, 3.0]), (200, [2.0, 2.0, 3.0]), (220, [0.0, 0.0, -1.0])]
    odd = [(300, None), (320, [0.0, 0.0, 0.0]), (340, [1.0, None, 1.0]), (360, [float("nan"), 1.0, 1.0]), (380, [float("inf"), 1.0, 1.0]), (400, [1.0]), (None, [1.0, 2.0, 3.0])]
    table = spark.createDataFrame([(i, v, "?", "?") for i, v in rows + odd], "vec_id long, embedding array<float>, id string, score string")
    found = nearest_vectors.nearest(table, table.where("vec_id % 20 = 0"), k=5)
    want = nearest_by_comparing_all(list({i: (i, v) for i, v in rows}.values()), 5)
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert len(nearest_vectors.nearest(table.where("vec_id in (0, 1, 200, 300)"), table.where("vec_id = 0")).collect()) == 2
    assert nearest_vectors.nearest(table.where("vec_id >= 300"), table).collect() == []


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root of some digests, and for each of them what stands left and right of it on every level."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 16, len(nodes))) for a in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    paths[leaf].append(("".join(nodes[run.start : i]), "".join(nodes[i + 1 : run.stop])))
        nodes, under = [sha(*nodes[r.start : r.stop]) for r in runs], [sum(under[r.start : r.stop], []) for r in runs]
    return nodes[0], paths


def test_manifest_equals_trees_built_by_hand(spark, tables):
    def leaf(r, text):
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r.doc_id, r.source, r.lang, r.n_chars, text)))

    groups = defaultdict(list)
    for r in sorted(spark.read.parquet(f"{tables}/documents.parquet").collect(), key=lambda r: r.doc_id):
        groups[r.source].append(r)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf(r, r.text) for r in groups[name]]) for name in names]
    root, tops = tree([subroot for subroot, _ in trees])
    want = {}
    for name, (subroot, paths), top in zip(names, trees, tops, strict=True):
        for r, path in zip(groups[name], paths, strict=True):
            changed = r.text and zlib.crc32(str(r.doc_id).encode()) % 5 == 0
            folded = leaf(r, r.text.translate(LOWER) if changed else r.text)
            for left, right in path + top:
                folded = sha(left, folded, right)
            want[r.doc_id] = (leaf(r, r.text), subroot, root, sha(*(a + b for a, b in path + top)), folded, folded == root)
    assert {r[0]: tuple(r[1:]) for r in manifest.tampered_documents(spark, tables).collect()} == want


def test_manifest_of_odd_rows(spark):
    keys = [-(2**63), -70_000, -1, 0, 5, 63, 64, 5_000_000_000, 2**63 - 1]
    rows = [(k, "a", f"{k:x}", "?", "?") for k in keys] + [(5, "a", "0", "?", "?"), (7, None, "lone", "?", "?"), (None, "a", "x", "?", "?"), (8, "b", None, "?", "?")]
    table = spark.createDataFrame(rows, "doc_id long, source string, leaf string, place string, path string")
    built = manifest.build_manifest(table).withColumn("folded", manifest.fold(F.col("leaf"), F.col("path"))).collect()
    group = sha(*("0" if k == 5 else f"{k:x}" for k in keys))
    root = sha("lone", group)
    assert len(built) == len(rows)
    for r in built:
        if r.doc_id is None or r.leaf is None:
            assert (r.subroot, r.root, r.folded) == (None, None, None)
        else:
            assert (r.subroot, r.root) == (group if r.source else "lone", root)
            assert (r.folded == root) == ((r.doc_id, r.leaf) != (5, "5"))
    assert manifest.build_manifest(table.where("false")).collect() == []
