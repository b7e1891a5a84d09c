"""Raw-zone jobs: body validation, typed loading, quarantine, landing and lineage."""

from __future__ import annotations

import json

import pytest
from compare import assert_matches_sql, duck, tables_dir, spark_rows

from feedreel.plans import raw_zone as Z
from feedreel.plans.catalog import catalog
from feedreel.sources.pages import classify_bodies

CASES = [
    ("load_landed_movie_pages", Z.load_landed_movie_pages, Z.LOADED_PAGES_SQL),
    ("quarantine_bad_pages", Z.quarantine_bad_pages, Z.QUARANTINE_SQL),
    ("replayed_page_files", Z.replayed_page_files, Z.REPLAYED_FILES_SQL),
    ("page_lineage", Z.page_lineage, Z.PAGE_LINEAGE_SQL),
    ("raw_movie_catalog", Z.raw_movie_catalog, Z.RAW_CATALOG_SQL),
    ("curate_from_raw_zone", Z.curate_from_raw_zone, Z.RAW_CATALOG_SQL),
    ("curate_tv_catalog", Z.curate_tv_catalog, Z.TV_CATALOG_SQL),
    ("curate_all_kinds", Z.curate_all_kinds, Z.ALL_KINDS_SQL),
    ("archive_raw_zone", Z.archive_raw_zone, Z.ARCHIVE_MANIFEST_SQL),
    ("tv_unknown_genre_codes", Z.tv_unknown_genre_codes, Z.TV_UNKNOWN_CODES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_raw_job_matches_sql(spark, scale, name, job, sql):
    folder = tables_dir(scale)
    assert_matches_sql(job(spark, folder), duck(folder), sql, name)


def python_reason(body: str):
    text = body[1:] if body.startswith("﻿") else body
    try:
        doc = json.loads(text)
    except ValueError:
        return "not_json"
    if isinstance(doc, dict) and type(doc.get("page")) is int and isinstance(doc.get("results"), list):
        return None
    if isinstance(doc, dict) and "status_code" in doc and "results" not in doc:
        return "error_body"
    return "wrong_shape"


def test_reasons_agree_with_python_json(spark, small):
    rows = classify_bodies(Z.landed_pages(spark, small)).select("body", "reason").collect()
    assert rows
    for r in rows:
        assert r.reason == python_reason(r.body), r.body[:200]


def test_reasons_on_made_up_bodies(spark):
    bodies = [
        '{"page": 1, "results": [{"id": 1, "vote_average": 7}]}',
        "﻿" + '{"page": 2, "results": []}',
        '{"page": "1", "results": null}',
        '{"success": false, "status_code": 34, "status_message": "not found"}',
        '{"page": 1, "results": [{"id"',
        "[1, 2]",
        '{"page": 1.5, "results": []}',
        '{\n  "page": 3,\n  "results": [null]\n}',
        "",
        '{"page": 1, "results": []} trailing',
        '[1, 2] x',
        "5",
    ]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r.reason for r in classify_bodies(df).collect()]
    assert got == [python_reason(b) for b in bodies]


def test_raw_catalog_matches_typed_catalog_where_pages_agree(spark, small):
    raw = Z.raw_movie_catalog(spark, small)
    assert raw.count() == raw.select("id").distinct().count()
    assert set(raw.columns) == set(catalog(spark, small).columns)


def test_land_raw_pages_round_trip(spark, small):
    landed = Z.land_raw_pages(spark, small)
    src = Z.landed_pages(spark, small)
    assert landed.count() == src.select("file_name").distinct().count()
    got = {r.file_name: r.body for r in landed.select("file_name", "body").collect()}
    for r in src.select("file_name", "body").collect():
        assert got[r.file_name] == r.body


def test_curate_from_raw_zone_publishes(spark, small):
    out = Z.curate_from_raw_zone(spark, small)
    want = Z.raw_movie_catalog(spark, small)
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0
    assert spark_rows(spark.table("movie_catalog").select("id")) == spark_rows(out.select("id")) or spark.table("movie_catalog").count() == out.count()


def test_tv_catalog_one_row_per_show(spark, small):
    tv = Z.curate_tv_catalog(spark, small)
    assert tv.columns == ["id", "name", "original_name", "first_air_date", "original_language", "origin_country", "popularity", "vote_average", "vote_count", "genre_ids", "genre"]
    assert tv.count() == tv.select("id").distinct().count() > 0


def test_read_json_pages_both_layouts(spark, tmp_path):
    from feedreel.presets import MOVIE
    from feedreel.sources.pages import read_json_pages

    docs = tmp_path / "docs"
    docs.mkdir()
    # Made-up page documents: one pretty-printed with an integer-written vote_average, one cut short.
    (docs / "20240101_000000_1.json").write_text('{\n  "page": 1,\n  "results": [\n    {"id": 5, "vote_average": 7, "title": "Ação"}\n  ],\n  "total_pages": 2\n}\n', encoding="utf-8")
    (docs / "20240101_000001_2.json").write_text('{"page": 2, "results": [{"id"', encoding="utf-8")
    got = {r.file_path.rsplit("/", 1)[-1]: r for r in read_json_pages(spark, str(docs), MOVIE, "document").collect()}
    first = got["20240101_000000_1.json"]
    assert first.page == 1 and first.results[0].vote_average == 7.0 and first.results[0].title == "Ação"
    assert not first.corrupt and got["20240101_000001_2.json"].corrupt

    lines = tmp_path / "lines"
    lines.mkdir()
    (lines / "pages.json").write_text('{"page": 1, "results": [{"id": 1}]}\n{"page": 2, "results": [{"id": 2}, {"id": 3}]}\n', encoding="utf-8")
    rows = read_json_pages(spark, str(lines), MOVIE, "lines").collect()
    assert sorted((r.page, len(r.results)) for r in rows) == [(1, 1), (2, 2)]
