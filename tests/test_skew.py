"""Hot keys: one id holding a third of all records, one poster shared by a third
of the titles. Results stay exact and whole."""

from __future__ import annotations

from test_edge_cases import page, pages_df, rec

from feedreel.operators.clean import curate_pages
from feedreel.plans.similarity import components
from feedreel.presets import MOVIE
from feedreel.sources.tables import inline_dimension


def test_hot_id_keeps_its_latest_copy(spark):
    rows = []
    for day in range(1, 29):
        for p in range(1, 6):
            recs = [rec(1, vote_count=day * 10 + p)] * 4 + [rec(1000 * day + 10 * p + i) for i in range(8)]
            rows.append(page(f"202402{day:02d}_000000", p, recs))
    df = pages_df(spark, rows).repartition(8)
    out = {r.id: r for r in curate_pages(df, inline_dimension(spark), MOVIE).collect()}
    assert len(out) == 1 + 28 * 5 * 8
    assert out[1].vote_count == 28 * 10 + 5


def test_hot_poster_cluster(spark):
    members = [(i, "p:/hot.jpg") for i in range(1, 301)] + [(i, f"i:{i}") for i in range(1, 901)] + [(i, f"t:{i // 2}") for i in range(301, 901)]
    df = spark.createDataFrame(members, "id bigint, group string").repartition(8)
    got = {r.id: r.component for r in components(df).collect()}
    assert len(got) == 900
    assert {got[i] for i in range(1, 301)} == {1}
    for i in range(302, 900, 2):
        assert got[i] == got[i + 1] == i
