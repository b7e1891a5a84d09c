"""Streaming jobs on made-up landing files: batch boundaries and restarts do not
change the final state, which equals the batch job."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import assert_same_rows, spark_rows
from test_edge_cases import PAGES, page, rec

from feedreel.operators.clean import curate_pages
from feedreel.operators.enrich import MAP_LOOKUP_LIMIT
from feedreel.operators.reports import order_by_count, rollup_counts
from feedreel.presets import MOVIE, TV
from feedreel.sources.tables import inline_dimension
from feedreel.streaming import jobs


def made_up_files():
    # Made-up landed pages in arrival order: a later fetch, a late file with an
    # older fetch time, and a replay of the first file.
    first = page("20240101_000000", 1, [rec(1, vote_count=1, genre_ids=[28]), rec(2, genre_ids=[18, 53])])
    return [
        [first],
        [page("20240102_000000", 1, [rec(1, vote_count=2, genre_ids=[35]), rec(3, genre_ids=[])])],
        [page("20231231_000000", 2, [rec(1, vote_count=99, genre_ids=[99]), rec(4, genre_ids=[9999])])],
        [first],
        [page("20240103_000000", 1, [rec(2, vote_count=7, genre_ids=[53, 18]), rec(5)])],
    ]


def land(spark, folder, chunks):
    for i, rows in enumerate(chunks):
        landed = [(r[0], dt.datetime(2024, 2, 1, 0, 0, i), *r[2:]) for r in rows]
        spark.createDataFrame(landed, PAGES).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("files_per_batch", [1, 2])
def test_stream_catalog_equals_batch_after_restart(spark, tmp_path, files_per_batch):
    chunks = made_up_files()
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    dim = inline_dimension(spark)
    land(spark, landing, chunks[:2])
    jobs.stream_curate_catalog(spark, landing, dim, work, files_per_batch)
    land(spark, landing, chunks[2:])
    got = jobs.stream_curate_catalog(spark, landing, dim, work, files_per_batch)
    want = curate_pages(spark.read.parquet(landing), dim, MOVIE)
    assert_same_rows(spark_rows(got), spark_rows(want), "stream catalog")
    by_id = {r.id: r for r in got.collect()}
    assert by_id[1].vote_count == 2 and by_id[1].genre == "Comedy"

    rollup = jobs.stream_genre_rollup(spark, landing, dim, str(tmp_path / "rollup"), files_per_batch)
    assert_same_rows(spark_rows(rollup), spark_rows(order_by_count(rollup_counts(want.select("genre"), ["genre"]))), "stream rollup")


# What every job reads, in one made-up row per landed page.
WIDE = {
    "kind": "'tv'", "body": """'{"page": 1, "results": []}'""", "size_bytes": "26L", "saved_as": "file_name", "request_id": "unix_micros(landed_at)",
    "requested_at": "landed_at", "run_started_at": "landed_at", "http_status": "200", "elapsed_ms": "5",
}
ONE_BATCH = {
    "daily-log": jobs.stream_daily_fetch_counts,
    "first-log": jobs.stream_new_ids_by_hour,
    "bad-log": jobs.stream_bad_page_counts,
    "copies-log": jobs.stream_dedupe_landed_objects,
    "catalog-log": lambda spark, landing, work: jobs.stream_curate_catalog(spark, landing, inline_dimension(spark), work),
    "landings-log": lambda spark, landing, work: jobs.stream_late_landings(spark, [landing], [landing], work),
    "windows-log": jobs.stream_request_error_windows,
    "tv-log": lambda spark, landing, work: jobs.stream_curate_raw(spark, landing, inline_dimension(spark), work, TV),
    "genre-log": lambda spark, landing, work: jobs.stream_genre_rollup(spark, landing, inline_dimension(spark), work),
}


@pytest.mark.parametrize("log", ONE_BATCH)
def test_small_files_share_a_batch(spark, tmp_path, log):
    pages, landing, work = str(tmp_path / "pages"), str(tmp_path / "landing"), tmp_path / "work"
    land(spark, pages, made_up_files())
    rows = spark.read.parquet(pages).selectExpr("*", *[f"{value} as {name}" for name, value in WIDE.items()])
    rows.repartition(5).write.parquet(landing)
    ONE_BATCH[log](spark, landing, str(work))
    assert sorted(p.name for p in (work / log).iterdir() if p.is_dir()) == ["_batch=-1", "_batch=0"]


def test_lookup_size_changes_no_result(spark, tmp_path):
    # A made-up lookup above the size of a map literal; one code is listed twice.
    dim = spark.range(MAP_LOOKUP_LIMIT + 1).selectExpr("id as id_cat", "concat('name ', id) as category")
    dim = dim.unionByName(spark.createDataFrame([(18, "another name")], "id_cat bigint, category string"))
    landing = str(tmp_path / "landing")
    land(spark, landing, made_up_files())
    got = jobs.stream_curate_catalog(spark, landing, dim, str(tmp_path / "work"), files_per_batch=5)
    want = curate_pages(spark.read.parquet(landing), dim, MOVIE)
    assert_same_rows(spark_rows(got), spark_rows(want), "large lookup")
    small = curate_pages(spark.read.parquet(landing), dim.where("id_cat < 100 or id_cat = 9999"), MOVIE)
    assert_same_rows(spark_rows(want), spark_rows(small), "small lookup")
    rollup = jobs.stream_genre_rollup(spark, landing, dim, str(tmp_path / "rollup"), files_per_batch=5)
    assert_same_rows(spark_rows(rollup), spark_rows(order_by_count(rollup_counts(want.select("genre"), ["genre"]))), "rollup")


def test_stream_starts_on_an_empty_landing_folder(spark, tmp_path):
    from feedreel.presets import landed_page_files

    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    (tmp_path / "landing").mkdir()
    dim = inline_dimension(spark)
    schema = landed_page_files()
    assert jobs.stream_curate_catalog(spark, landing, dim, work, schema=schema).count() == 0
    land(spark, landing, made_up_files())
    got = jobs.stream_curate_catalog(spark, landing, dim, work, schema=schema)
    assert_same_rows(spark_rows(got), spark_rows(curate_pages(spark.read.parquet(landing), dim, MOVIE)), "from empty")


def test_stream_keeps_running_with_a_processing_time_trigger(spark, tmp_path):
    from feedreel.presets import landed_page_files

    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    (tmp_path / "landing").mkdir()
    dim = inline_dimension(spark)
    queries = jobs.stream_curate_catalog(spark, landing, dim, work, schema=landed_page_files(), trigger={"processingTime": "1 second"})
    try:
        land(spark, landing, made_up_files())
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    got = jobs.curate_catalog_report(spark, work)
    assert_same_rows(spark_rows(got), spark_rows(curate_pages(spark.read.parquet(landing), dim, MOVIE)), "continuous")
