"""Monthly releases, changes of the feed's shape, joins with frequent keys, and facts that only odd logs show."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest
from compare import norm, spark_rows, tables_dir

from feedreel.operators.clean import curate_pages
from feedreel.operators.enrich import join_spread
from feedreel.plans import backfill, drift, releases
from feedreel.plans.catalog import genre_codes, movie_pages
from feedreel.plans.ingest import request_log
from feedreel.presets import MOVIE
from feedreel.sources.pages import classify_bodies


def next_month(day):
    return (day.replace(day=28) + dt.timedelta(days=4)).replace(day=1)


def test_releases_equal_the_catalog_of_each_month(spark, tmp_path):
    folder = tables_dir("odd")
    pages, dim = movie_pages(spark, folder), genre_codes(spark, folder)
    log = {r.release_month: r for r in releases.issue_releases(pages, dim, str(tmp_path), keep=3).collect()}
    before = {}
    for month in sorted({r[0].date().replace(day=1) for r in pages.select("landed_at").distinct().collect()}):
        rows = {r.id: norm(tuple(r)) for r in curate_pages(pages.where(f"landed_at < timestamp'{next_month(month)} 00:00:00'"), dim, MOVIE).collect()}
        r = log.pop(month)
        changed = sum(before[i] != row for i, row in rows.items() if i in before)
        assert (r.titles, r.added, r.changed, r.unchanged) == (len(rows), len(rows.keys() - before.keys()), changed, len(before) - changed)
        if r.retained:
            assert sorted(map(repr, rows.values())) == sorted(map(repr, spark_rows(releases.read_release(spark, str(tmp_path), month.isoformat()))))
        before = rows
    assert not log


def test_later_releases_build_on_earlier_ones(spark, tmp_path):
    folder = tables_dir("odd")
    pages, dim = movie_pages(spark, folder), genre_codes(spark, folder)
    first, second = (pages.where(f"landed_at < timestamp'{day} 00:00:00'") for day in ("2024-03-01", "2024-06-01"))
    releases.issue_releases(first, dim, str(tmp_path), keep=2)
    february = spark_rows(releases.read_release(spark, str(tmp_path), "2024-02-01"))
    for _ in range(2):
        log = releases.issue_releases(second, dim, str(tmp_path), keep=2).collect()
        assert sorted(r.release_month.month for r in log if r.retained) == [4, 5]
        may = releases.read_release(spark, str(tmp_path), "2024-05-01")
        assert sorted(map(repr, spark_rows(may))) == sorted(map(repr, spark_rows(curate_pages(second, dim, MOVIE))))
        assert spark_rows(releases.read_release(spark, str(tmp_path), "2024-02-01")) == february  # made by an earlier run: left to its owner


def test_a_release_is_stored_as_its_changes(spark, tmp_path):
    folder = tables_dir("odd")
    log = sorted(releases.issue_releases(movie_pages(spark, folder), genre_codes(spark, folder), str(tmp_path), keep=4).collect())
    first, *later = [r for r in log if r.retained]
    stored = spark.read.parquet(*map(str, (tmp_path / "data").glob("*/*"))).count()
    assert later and stored == first.titles + sum(r.added + r.changed for r in later)


def fields(value, path=""):
    kinds = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array"}
    for name, inner in value.items() if isinstance(value, dict) else [("[]", x) for x in value] if isinstance(value, list) else []:
        at = path + name if name == "[]" or not path else f"{path}.{name}"
        yield at, kinds.get(type(inner))
        yield from fields(inner, at)


def changes(batches):
    """Every batch compared with all before and after it."""
    for i, (day, now) in enumerate(batches[1:], 1):
        for field in {f for _, b in batches for f in b}:
            earlier = [b[field] for _, b in batches[:i] if field in b]
            known = set().union(*earlier) - {None}
            types = ",".join(sorted(now.get(field, set()) - known - {None}))
            if field in now and not earlier:
                yield day, field, "new", types
            elif types and known:
                yield day, field, "retyped", types
            elif field in batches[i - 1][1] and not any(field in b for _, b in batches[i:]):
                yield day, field, "gone", ""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_drift_equals_comparing_all_batches(spark, scale):
    folder = tables_dir(scale)
    batches = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
    for r in spark.read.parquet(f"{folder}/landed_pages.parquet").select("kind", "file_name", "body").collect():
        try:
            day = dt.datetime.strptime(r.file_name.split("/")[2].split("_")[0], "%Y%m%d").date()
            body = json.loads(r.body.removeprefix("﻿"))
        except (ValueError, IndexError):
            continue
        if isinstance(body, dict) and not ("status_code" in body and "results" not in body):
            batch = batches[r.kind][day]
            for field, kind in fields(body):
                batch[field].add(kind)
    want = {(kind, *change) for kind, by_day in batches.items() for change in changes(sorted(by_day.items()))}
    assert {tuple(r) for r in drift.feed_schema_drift(spark, folder).collect()} == want


def test_new_retyped_and_vanished_fields(spark):
    days = [dt.date(2024, 1, d) for d in (1, 2, 5)]
    bodies = [{"a": 1, "b": None, "old": [1]}, {"a": "x", "b": 2, "c": {"d": [True]}}, {"a": 2.5, "b": "y", "c": {}}]
    rows = spark.createDataFrame([("movie", day, json.dumps(body)) for day, body in zip(days, bodies, strict=True)], "kind string, fetch_date date, body string")
    found = sorted(tuple(r)[1:] for r in drift.schema_changes(drift.field_types(rows)).collect())
    assert found == [
        (days[1], "a", "retyped", "string"),
        (days[1], "c", "new", "object"),
        (days[1], "c.d", "new", "array"),
        (days[1], "c.d[]", "new", "boolean"),
        (days[1], "old", "gone", ""),
        (days[1], "old[]", "gone", ""),
        (days[2], "b", "retyped", "string"),
        (days[2], "c.d", "gone", ""),
        (days[2], "c.d[]", "gone", ""),
    ]


def test_frequent_keys_are_spread(spark):
    df = spark.range(3000).selectExpr("id", "case when id % 3 = 0 then 7 when id % 3 = 1 then null else id end AS code")
    dim = spark.createDataFrame([(7, "seven"), (8, "eight"), (9999, "none")], "code long, name string")
    joined = join_spread(df, dim, "code", salts=8)
    assert sorted((r.id, r.name) for r in joined.collect() if r.name) == sorted([(i, "seven") for i in range(0, 3000, 3)] + [(8, "eight")])
    assert joined.count() == 3000
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    old = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        tasks = join_spread(df, dim, "code", salts=64).where("code = 7").selectExpr("spark_partition_id() AS task").groupBy("task").count().collect()
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)
    assert max(r["count"] for r in tasks) < 700


def test_runs_without_a_page_count_cover_nothing(spark, tmp_path):
    columns = "request_id long, run_started_at timestamp, requested_at timestamp, page long, http_status int, total_pages long, saved_as string"
    start = [dt.datetime(2024, 1, d) for d in (1, 2)]
    runs = [(1, start[0], start[0], 1, 200, 1, "a", "2024-01-01", "2024-01-02"), (2, start[1], start[1], 1, 503, None, None, "2024-01-02", "2024-01-04")]
    spark.createDataFrame(runs, columns + ", release_date_gte string, release_date_lte string").write.parquet(f"{tmp_path}/page_requests.parquet")
    spark.createDataFrame([], columns + ", first_air_date_gte string, first_air_date_lte string").write.parquet(f"{tmp_path}/tv_page_requests.parquet")
    assert [(r.window_gte, r.window_lte, r.days) for r in backfill.backfill_release_windows(spark, str(tmp_path)).collect()] == [(dt.date(2024, 1, 3), dt.date(2024, 1, 4), 2)]


def test_pages_of_one_second_have_ids_of_their_own(spark):
    fetched = spark.range(1, 10_001).selectExpr("'movie' AS kind", "id AS page", "timestamp'2024-01-01 00:00:00' AS fetched_at", "200 AS http_status", "1 AS attempts", "5 AS elapsed_ms", "'{}' AS body", "'x' AS file_name")
    assert request_log(fetched, dt.datetime(2024, 1, 1), {}).select("request_id").distinct().count() == 10_000


def test_repeated_keys_are_read_and_decimal_pages_refused(spark):
    bodies = ['{"page": 1, "results": [{"id": 1, "id": 2}]}', '{"page": 1.0, "results": []}', '{"page": 100000000000000000000, "results": []}', '{"page": 1e0, "results": []}', '{"page": 2, "results": []} x']
    rows = classify_bodies(spark.createDataFrame([(b,) for b in bodies], "body string")).select("body", "reason").collect()
    assert [r.reason for r in rows] == [None, "wrong_shape", None, "wrong_shape", "not_json"]
