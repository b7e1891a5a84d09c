"""Catalog reports against their equivalent SQL on the stored sample tables."""

from __future__ import annotations

import pytest
from compare import assert_matches_sql, duck, tables_dir, spark_rows

from feedreel.functions.text import normalize_text
from feedreel.plans import reports as R
from feedreel.plans.catalog import catalog

CASES = [
    ("profile_missing_values", R.profile_missing_values, R.PROFILE_MISSING_SQL),
    ("profile_missing_long", R.profile_missing_long, R.PROFILE_MISSING_LONG_SQL),
    ("repeated_titles", R.repeated_titles, R.REPEATED_TITLES_SQL),
    ("distinct_movie_ids", R.distinct_movie_ids, R.DISTINCT_IDS_SQL),
    ("genre_rollup_counts", R.genre_rollup_counts, R.GENRE_ROLLUP_SQL),
    ("genre_name_counts", R.genre_name_counts, R.GENRE_NAME_COUNTS_SQL),
    ("genre_pair_counts", R.genre_pair_counts, R.GENRE_PAIR_COUNTS_SQL),
    ("unknown_genre_codes", R.unknown_genre_codes, R.UNKNOWN_CODES_SQL),
    ("language_title_counts", R.language_title_counts, R.LANGUAGE_COUNTS_SQL),
    ("release_day_counts", R.release_day_counts, R.RELEASE_DAY_COUNTS_SQL),
    ("release_date_issues", R.release_date_issues, R.RELEASE_DATE_ISSUES_SQL),
    ("path_format_issues", R.path_format_issues, R.PATH_ISSUES_SQL),
    ("genre_share_by_release_month", R.genre_share_by_release_month, R.GENRE_MONTH_SHARE_SQL),
    ("top_popular_per_genre", R.top_popular_per_genre, R.TOP_POPULAR_SQL),
    ("vote_summary_by_genre", R.vote_summary_by_genre, R.VOTE_SUMMARY_SQL),
    ("trailing_release_window", R.trailing_release_window, R.TRAILING_WINDOW_SQL),
    ("profile_missing_by_fetch_day", R.profile_missing_by_fetch_day, R.PROFILE_BY_DAY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, scale, name, job, sql):
    folder = tables_dir(scale)
    assert_matches_sql(job(spark, folder), duck(folder), sql, name)


def test_rollup_is_ordered_by_count(spark, small):
    counts = [r["COUNT"] for r in R.genre_rollup_counts(spark, small).collect()]
    assert counts == sorted(counts, reverse=True)
    assert counts[0] == catalog(spark, small).count()


def test_localized_title_diffs_by_brute_force(spark, small):
    got = spark_rows(R.localized_title_diffs(spark, small))
    want = []
    for r in catalog(spark, small).select("id", "original_title", "title").collect():
        if r.title is not None and r.original_title is not None and r.title != r.original_title:
            want.append((r.id, r.original_title, r.title, normalize_text(r.title) == normalize_text(r.original_title)))
    assert sorted(got) == sorted(want)


def test_title_normalized_groups_by_brute_force(spark, small):
    import datetime as dt

    groups = {}
    for r in catalog(spark, small).select("id", "original_title", "release_date").collect():
        if r.original_title is None or r.release_date is None:
            continue
        try:
            dt.datetime.strptime(r.release_date, "%Y-%m-%d")
        except ValueError:
            continue
        if len(r.release_date) != 10:
            continue
        groups.setdefault((normalize_text(r.original_title), int(r.release_date[:4])), []).append(r.id)
    want = sorted((k[0], k[1], tuple(sorted(v)), len(v)) for k, v in groups.items() if len(v) >= 2)
    got = sorted(spark_rows(R.title_normalized_groups(spark, small)))
    assert got == want


@pytest.mark.parametrize("name,job,sql", CASES[:6], ids=[c[0] for c in CASES[:6]])
def test_report_matches_sql_with_ansi_off(spark, name, job, sql):
    folder = tables_dir("odd")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert_matches_sql(job(spark, folder), duck(folder), sql, name)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
