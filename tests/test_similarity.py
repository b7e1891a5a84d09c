"""Near-duplicate pairs and title clusters against brute force."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from itertools import combinations

from feedreel.functions.text import normalize_text, trigrams
from feedreel.plans import similarity as S
from feedreel.plans.catalog import catalog, deduped


def brute_pairs(rows, threshold=0.8):
    by_day = defaultdict(list)
    for r in rows:
        if r.original_title is None or r.release_date is None or r.release_date.strip() == "":
            continue
        by_day[r.release_date].append((r.id, set(trigrams(normalize_text(r.original_title)))))
    out = {}
    for items in by_day.values():
        for (ia, ga), (ib, gb) in combinations(sorted(items), 2):
            s = S.jaccard(ga, gb)
            if s >= threshold:
                out[(ia, ib)] = s
    return out


def test_near_duplicates_match_all_pairs(spark, small):
    rows = catalog(spark, small).select("id", "original_title", "release_date").collect()
    want = brute_pairs(rows)
    got = {(r.id_a, r.id_b): r.similarity for r in S.near_duplicate_titles(spark, small).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-12


def test_similar_pairs_on_made_up_titles(spark):
    titles = ["The Long Night", "the long  night", "The Long Nights", "Short", "Shorts", "ab", "ab", "Ｔｈｅ Ｌｏｎｇ Ｎｉｇｈｔ", "x"]
    rows = [(i, "2024-01-01", t) for i, t in enumerate(titles)] + [(100, "2024-01-02", "The Long Night")]
    df = spark.createDataFrame(rows, "id bigint, release_date string, original_title string")
    from feedreel.functions.text import char_trigrams, normalize_title

    normed = df.select("id", "release_date", normalize_title("original_title").alias("norm"))
    items = normed.select("id", "release_date", char_trigrams("norm").alias("grams"))
    got = {(r.id_a, r.id_b) for r in S.similar_pairs(items, "id", "release_date", "grams").collect()}

    class R:
        def __init__(self, id, release_date, original_title):
            self.id, self.release_date, self.original_title = id, release_date, original_title

    want = set(brute_pairs([R(*r) for r in rows]))
    assert got == want
    assert (0, 1) in got and (0, 7) in got and (5, 6) in got and (0, 100) not in got


def brute_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    groups = defaultdict(list)
    for r in rows:
        parent[r.id] = r.id
        norm = normalize_text(r.original_title) if r.original_title is not None else None
        valid = False
        if r.release_date is not None and len(r.release_date) == 10:
            try:
                dt.datetime.strptime(r.release_date, "%Y-%m-%d")
                valid = True
            except ValueError:
                pass
        if norm and valid:
            groups[("t", r.release_date[:4], norm)].append(r.id)
        if r.poster_path:
            groups[("p", r.poster_path)].append(r.id)
    for members in groups.values():
        for m in members[1:]:
            union(members[0], m)
    comp = {i: find(i) for i in parent}
    size = defaultdict(int)
    for c in comp.values():
        size[c] += 1
    return {i: (c, size[c]) for i, c in comp.items()}


def test_clusters_match_union_find(spark, small):
    rows = deduped(spark, small).select("id", "original_title", "release_date", "poster_path").collect()
    want = brute_clusters(rows)
    got = {r.id: (r.cluster_id, r.cluster_size) for r in S.title_cluster_components(spark, small).collect()}
    assert got == want


def test_components_follow_long_chains(spark):
    n = 600
    chain = [(i, f"g{i // 2}") for i in range(1, n)] + [(i, f"h{(i + 1) // 2}") for i in range(1, n)]
    df = spark.createDataFrame(chain, "id bigint, group string")
    got = {r.id: r.component for r in S.components(df, max_rounds=30).collect()}
    assert set(got.values()) == {1} and len(got) == n - 1
