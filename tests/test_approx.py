"""Approximate reports checked against exact brute-force answers."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from feedreel.functions.text import normalize_text
from feedreel.plans import approx as A
from feedreel.plans.catalog import catalog, movie_pages


def test_distinct_ids_per_fetch_day(spark, small):
    exact_ids, files = defaultdict(set), defaultdict(set)
    for r in movie_pages(spark, small).select("file_name", "results").collect():
        day = r.file_name.split("/")[-1][:8]
        files[day].add(r.file_name)
        for rec in r.results or []:
            if rec is not None and rec.id is not None:
                exact_ids[day].add(rec.id)
    got = {r.fetch_date.strftime("%Y%m%d"): r for r in A.approx_distinct_ids_per_fetch_day(spark, small).collect()}
    assert set(got) == set(exact_ids)
    for day, ids in exact_ids.items():
        assert abs(got[day].approx_ids - len(ids)) <= 0.05 * len(ids)
        assert got[day].files == len(files[day])


def test_distinct_titles_by_language(spark, small):
    exact, rows = defaultdict(set), Counter()
    for r in catalog(spark, small).select("original_language", "original_title").collect():
        if r.original_title is not None:
            exact[r.original_language].add(normalize_text(r.original_title))
            rows[r.original_language] += 1
    got = {r.original_language: r for r in A.approx_distinct_titles_by_language(spark, small).collect()}
    assert set(got) == set(exact)
    for lang, titles in exact.items():
        assert abs(got[lang].approx_titles - len(titles)) <= 0.05 * len(titles)
        assert got[lang].rows == rows[lang]


def test_heavy_genre_strings(spark, small):
    counts = Counter(r.genre for r in catalog(spark, small).select("genre").collect())
    n = sum(counts.values())
    got = {r.genre: r.approx_count for r in A.approx_heavy_genre_strings(spark, small).collect()}
    for g, c in counts.items():
        if c >= 0.01 * n:
            assert g in got
    for g, est in got.items():
        assert counts[g] >= 0.005 * n
        assert abs(est - counts[g]) <= 0.005 * n


def test_heavy_hitters_with_one_hot_value(spark):
    rows = [("hot",)] * 3000 + [(f"v{i % 500}",) for i in range(6000)] + [("warm",)] * 150
    got = {r.x: r.approx_count for r in A.heavy_hitters(spark.createDataFrame(rows, "x string").repartition(8), "x").collect()}
    assert set(got) == {"hot", "warm"}
    assert abs(got["hot"] - 3000) <= 0.005 * len(rows)


def test_popularity_quantiles(spark, small):
    values = defaultdict(list)
    for r in catalog(spark, small).select("original_language", "popularity").collect():
        if r.popularity is not None and not math.isnan(r.popularity):
            values[r.original_language].append(r.popularity)
    got = {r.original_language: r for r in A.approx_popularity_quantiles(spark, small).collect()}
    assert set(got) == set(values)
    for lang, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[lang].n == n
        for q, v in ((0.5, got[lang].p50), (0.9, got[lang].p90), (0.99, got[lang].p99)):
            assert v in vs
            exact_rank = max(1, math.ceil(q * n))
            assert min(abs(i + 1 - exact_rank) for i, x in enumerate(vs) if x == v) <= max(1, 0.01 * n)
