"""Curation rules on small made-up pages, order and replay invariance, and plan shape."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedreel.operators.clean import curate_pages
from feedreel.operators.enrich import collect_labels
from feedreel.operators.reports import order_by_count, profile_missing, rollup_counts
from feedreel.operators.reshape import drop_columns, explode_records, filter_trailing_days, rename_columns
from feedreel.presets import IMAGE_PREFIX, MOVIE, MOVIE_RECORD
from feedreel.sources.tables import inline_dimension

PAGES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("page", T.LongType()),
        T.StructField("results", T.ArrayType(MOVIE_RECORD)),
        T.StructField("total_pages", T.LongType()),
        T.StructField("total_results", T.LongType()),
    ]
)


def rec(id, **kw):
    """A made-up record; unspecified fields take plain defaults."""
    base = dict(
        adult=False, backdrop_path=None, genre_ids=[18], id=id, original_language="en", original_title=f"Title {id}", overview="",
        popularity=1.0, poster_path="/p.jpg", release_date="2024-01-01", title=f"Title {id}", video=False, vote_average=5.0, vote_count=1,
    )
    base.update(kw)
    return tuple(base[f] for f in MOVIE_RECORD.fieldNames())


def page(stamp, number, records, total=1):
    return (f"raw/movie/{stamp}_{number}.json", dt.datetime(2024, 1, 1), number, records, total, len(records or []))


def pages_df(spark, rows):
    return spark.createDataFrame(rows, PAGES)


def curate(spark, rows):
    return {r.id: r for r in curate_pages(pages_df(spark, rows), inline_dimension(spark), MOVIE).collect()}


def test_genre_codes_to_names(spark):
    out = curate(spark, [page("20240101_000000", 1, [
        rec(1, genre_ids=[28, 53, 18]), rec(2, genre_ids=[]), rec(3, genre_ids=None), rec(4, genre_ids=[9999]), rec(5, genre_ids=[18, 9999, 18]),
    ])])
    assert (out[1].genre, out[1].genre_ids) == ("Action, Thriller, Drama", "28, 53, 18")
    assert (out[2].genre, out[2].genre_ids) == ("empty", "empty")
    assert (out[3].genre, out[3].genre_ids) == ("empty", "empty")
    assert (out[4].genre, out[4].genre_ids) == ("empty", "9999")
    assert out[5].genre == "Drama, Drama"


def test_paths_and_overview(spark):
    out = curate(spark, [page("20240101_000000", 1, [
        rec(1, poster_path=None, backdrop_path="", overview=None), rec(2, poster_path="/a.jpg", overview=""), rec(3, overview=" "),
    ])])
    assert out[1].poster_path == "empty" and out[1].backdrop_path == IMAGE_PREFIX and out[1].overview is None
    assert out[2].poster_path == IMAGE_PREFIX + "/a.jpg" and out[2].overview == "empty"
    assert out[3].overview == " "


def test_latest_fetch_then_page_then_position_wins(spark):
    out = curate(spark, [
        page("20240101_000000", 1, [rec(1, vote_count=1), rec(2, vote_count=1)]),
        page("20240201_000000", 1, [rec(1, vote_count=2)]),
        page("20240201_000000", 2, [rec(2, vote_count=3), rec(2, vote_count=4)]),
        page("20240115_000000", 5, [rec(1, vote_count=9)]),
    ])
    assert out[1].vote_count == 2
    assert out[2].vote_count == 4


def test_empty_and_null_results_and_null_ids(spark):
    rows = [page("20240101_000000", 1, []), page("20240101_000001", 2, None), page("20240101_000002", 3, [None, rec(None), rec(7)])]
    flat = explode_records(pages_df(spark, rows).select("file_name", "results"))
    assert flat.count() == 5
    assert flat.where(F.col("record").isNull()).count() == 3
    assert set(curate(spark, rows)) == {7}


def test_missing_tokens(spark):
    df = spark.createDataFrame([("None Shall Pass",), ("NaN",), (" nan ",), ("none",), ("empty",), ("",), (None,)], "t string")
    assert profile_missing(df).collect()[0].t == 5


def test_missing_by_type(spark):
    df = spark.createDataFrame([(1, float("nan"), True), (None, None, None), (3, 2.0, False)], "a bigint, b double, c boolean")
    row = profile_missing(df).collect()[0]
    assert (row.a, row.b, row.c) == (1, 2, 1)


def test_trailing_window_bounds(spark):
    df = spark.createDataFrame([("2024-02-28",), ("2024-02-29",), ("2024-03-01",), ("2024-03-02",), ("",), (None,), ("2024-02-30",)], "d string")
    kept = {r.d for r in filter_trailing_days(df, "d", 1, "2024-03-01").collect()}
    assert kept == {"2024-02-29", "2024-03-01"}


def test_rollup_total_counts_hidden_groups(spark):
    df = spark.createDataFrame([("A",), ("A",), ("B",), ("C",), ("C",), ("C",)], "genre string")
    got = [(r.genre, r.COUNT) for r in order_by_count(rollup_counts(df, ["genre"])).collect()]
    assert got == [(None, 6), ("C", 3), ("A", 2)]


record_ids = st.integers(min_value=1, max_value=6)
votes = st.integers(min_value=0, max_value=50)
codes = st.lists(st.sampled_from([28, 12, 18, 53, 9999]), max_size=3)


@st.composite
def feeds(draw):
    n_pages = draw(st.integers(min_value=1, max_value=5))
    rows = []
    for p in range(n_pages):
        stamp = f"202401{draw(st.integers(1, 28)):02d}_000000"
        recs = [rec(i, vote_count=draw(votes), genre_ids=draw(codes)) for i in draw(st.lists(record_ids, max_size=4, unique=True))]
        rows.append(page(stamp, p + 1, recs))
    return rows


@settings(max_examples=8, deadline=None)
@given(feeds(), st.randoms())
def test_curation_ignores_order_partitioning_and_replays(spark, rows, rnd):
    want = sorted(map(tuple, curate_pages(pages_df(spark, rows), inline_dimension(spark), MOVIE).collect()))
    shuffled = list(rows) + [rows[0]]
    rnd.shuffle(shuffled)
    df = pages_df(spark, shuffled).repartition(rnd.randint(1, 5))
    got = sorted(map(tuple, curate_pages(df, inline_dimension(spark), MOVIE).collect()))
    assert got == want
    by_join = sorted(map(tuple, curate_pages(df, inline_dimension(spark), MOVIE, strategy="join").collect()))
    assert by_join == want


def test_curation_plan_has_one_shuffle_and_no_python(spark, small):
    from feedreel.plans.catalog import catalog

    plan = catalog(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "WindowGroupLimit" in plan


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, small):
    from feedreel.plans.catalog import catalog
    from feedreel.plans.raw_zone import page_lineage

    assert "ReadSchema: struct<file_name:string,page:bigint>" in _plan(page_lineage(spark, small))
    plan = _plan(catalog(spark, small))
    assert "landed_at" not in plan and "total_results" not in plan


def test_filters_reach_the_scan(spark, small):
    from feedreel.plans.catalog import movie_pages
    from feedreel.plans.requests import requests

    since = movie_pages(spark, small).where(F.col("landed_at") > F.lit("2025-01-01").cast("timestamp"))
    assert "PushedFilters: [IsNotNull(landed_at), GreaterThan(landed_at," in _plan(since)
    saved = requests(spark, small, F.col("saved_as").isNotNull())
    assert "PushedFilters: [IsNotNull(saved_as)]" in _plan(saved)


def test_upsert_log_keeps_latest_rows(spark, tmp_path):
    from feedreel.streaming.state import read_upsert_log, upsert_log_writer

    log = str(tmp_path / "log")
    write = upsert_log_writer(log)
    batches = [[(k, batch * 10 + k) for k in range(batch % 3, 5)] for batch in range(6)] + [[(4, 999), (None, 7)], [(0, None)]]
    for batch, rows in enumerate(batches):
        for _ in range(1 + batch % 2):  # every other batch is replayed
            write(spark.createDataFrame(rows, "k bigint, v bigint"), batch)
    want = {k: v for rows in batches for k, v in rows}
    assert dict(map(tuple, read_upsert_log(spark, log, ["k"]).collect())) == want


def test_results_do_not_depend_on_session_zone(spark, small):
    from feedreel.plans import history, raw_zone, requests

    def epoch_rows(df):
        cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name) for f in df.schema.fields]
        return sorted(map(tuple, df.select(*cols).collect()), key=repr)

    jobs = [requests.request_error_rates, raw_zone.page_lineage, history.movie_first_last_seen]
    before = spark.conf.get("spark.sql.session.timeZone")
    in_utc = [epoch_rows(job(spark, small)) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        elsewhere = [epoch_rows(job(spark, small)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert in_utc == elsewhere


def test_trailing_content_is_not_json(spark):
    from feedreel.sources.pages import classify_bodies

    page = '{"page": 1, "results": []}'
    bodies = {page: None, f"﻿ {page} \n": None, page + "}": "not_json", f"{page} {page}": "not_json", "5 x": "not_json", "5": "wrong_shape", "": "not_json", page + ',"end"': "not_json"}
    rows = classify_bodies(spark.createDataFrame([(b,) for b in bodies], "body string")).select("body", "reason").collect()
    assert {r.body: r.reason for r in rows} == bodies


def test_objects_without_a_fetch_time_land_once(spark, tmp_path):
    from feedreel.sinks.raw_zone import land_objects, read_raw_zone

    objects = spark.createDataFrame([("raw/movie/unnamed.json", "movie", "{}"), ("raw/movie/20240101_000000_1.json", "movie", "{}")], "file_name string, kind string, body string")
    for _ in range(2):
        land_objects(objects, f"{tmp_path}/zone")
    assert read_raw_zone(spark, f"{tmp_path}/zone").count() == 2


def test_csv_keeps_null_markers_and_empty_text(spark, tmp_path):
    from feedreel.sinks.catalog import export_csv, read_csv

    rows = [(0, "\\\\N"), (1, "\\N"), (2, None), (3, ""), (4, '""'), (5, " a,\n\"b\" ")]
    df = spark.createDataFrame(rows, "id int, title string")
    assert sorted(map(tuple, read_csv(spark, export_csv(df, str(tmp_path), "out.csv"), df.schema).collect())) == rows


def test_repeated_lookup_code_has_one_name_in_both_strategies(spark):
    from feedreel.operators.enrich import decode_codes

    rows = spark.createDataFrame([(1, [18]), (2, None)], "id int, codes array<bigint>")
    lookup = spark.createDataFrame([(18, "Drama2"), (18, "Drama")], "id_cat bigint, category string")
    for strategy in ("map", "join"):
        got = {r.id: (r.labels, r.unknown) for r in decode_codes(rows, "codes", lookup, "id", unknown="unknown", strategy=strategy).collect()}
        assert got[1] == (["Drama"], 0) and got[2][1] == 0


def test_bridge_rows_fold_back_into_ordered_labels(spark):
    rows = spark.createDataFrame([(1, 1, "B", "x"), (1, 0, "A", "y"), (1, 2, None, "z"), (2, 0, None, "x")], "key int, place int, name string, extra string")
    bridge = rename_columns(drop_columns(rows, ["extra"]), {"key": "id"})
    assert {r.id: r.labels for r in collect_labels(bridge, ["id"], "name", "place").collect()} == {1: ["A", "B"], 2: []}


def test_a_single_csv_is_written_and_read_by_many_tasks(spark, tmp_path, monkeypatch):
    from feedreel.sinks import catalog

    # Made-up text: every mix of quotes, line breaks and commas, and one value longer than several splits.
    bits = ['a', '"', "\n", "\r\n", ",", "\\N", " ", "é"]
    rows = [(i, "".join(bits[(i >> k) % 8] for k in (0, 3, 6)), None if i % 7 else bits[i % 8]) for i in range(600)] + [(600, 'line "1"\n' * 300, "")]
    df = spark.createDataFrame(rows, "id long, a string, b string").repartition(4)
    monkeypatch.setattr(catalog, "STRETCH", 1000)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.input.fileinputformat.split.maxsize", "500")
    try:
        back = catalog.read_csv(spark, catalog.export_csv(df, str(tmp_path), "x.csv"), df.schema)
        assert back.rdd.getNumPartitions() > 10
        assert sorted(map(tuple, back.collect())) == rows
    finally:
        conf.unset("mapreduce.input.fileinputformat.split.maxsize")
    assert [f.name for f in tmp_path.iterdir()] == ["x.csv"]


def test_blank_cells_of_a_single_column_survive_csv(spark, tmp_path):
    from feedreel.sinks.catalog import export_csv, read_csv

    df = spark.createDataFrame([(" ",), ("",), (None,), ("a",)], "a string")
    assert {r.a for r in read_csv(spark, export_csv(df, str(tmp_path), "x.csv"), df.schema).collect()} == {" ", "", None, "a"}
