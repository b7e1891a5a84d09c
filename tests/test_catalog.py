"""Catalog jobs against their equivalent SQL on the stored sample tables."""

from __future__ import annotations

import pytest
from compare import assert_matches_sql, duck, tables_dir

from feedreel.plans import catalog as C

CASES = [
    ("curate_movie_catalog", C.curate_movie_catalog, C.CURATED_CATALOG_SQL),
    ("flatten_page_records", C.flatten_page_records, C.FLAT_RECORDS_SQL),
    ("dedupe_latest_record", C.dedupe_latest_record, C.DEDUPED_RECORDS_SQL),
    ("explode_genre_codes", C.explode_genre_codes, C.GENRE_BRIDGE_SQL),
    ("join_genre_names", C.join_genre_names, C.GENRE_NAMES_SQL),
    ("decode_genre_codes", C.decode_genre_codes, C.GENRE_TEXT_SQL),
    ("collect_genre_labels", C.collect_genre_labels, C.GENRE_LABELS_SQL),
    ("filter_catalog_scope", C.filter_catalog_scope, C.SCOPED_RECORDS_SQL),
    ("lookup_title_rows", C.lookup_title_rows, C.TITLE_ROWS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, scale, name, job, sql):
    folder = tables_dir(scale)
    assert_matches_sql(job(spark, folder), duck(folder), sql, name)


def test_join_strategy_agrees_with_map(spark, small):
    by_map = C.catalog(spark, small, strategy="map")
    by_join = C.catalog(spark, small, strategy="join")
    assert by_map.exceptAll(by_join).count() == 0
    assert by_join.exceptAll(by_map).count() == 0
    assert by_map.count() == by_join.count()
