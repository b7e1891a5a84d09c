"""Audited publishing and the profile kept in daily states."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import assert_matches_sql, assert_same_rows, duck, spark_rows, tables_dir
from pyspark.sql import functions as F

from feedreel.plans import audit
from feedreel.plans.catalog import catalog, movie_pages
from feedreel.plans.publish import published_table, run_space


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_matches_sql(spark, scale):
    folder = tables_dir(scale)
    assert_matches_sql(audit.audited_catalog_publish(spark, folder), duck(folder), audit.AUDIT_SQL, "audit")


def test_only_a_sound_catalog_is_published(spark, small):
    space, db = run_space(spark, "audit_test")
    table = published_table(spark, small, db)
    before, new = spark_rows(spark.table(table)), catalog(spark, small)
    # Made up: the published rows again, with half of their titles lost.
    broken = spark.table(table).where("id is not null").withColumn("title", F.when(F.col("id") % 2 == 0, F.col("title")))
    report = audit.publish_if_sound(broken, table, space)
    assert [r.column_name for r in report.where("not passed").collect()] == ["title"]
    assert_same_rows(spark_rows(spark.table(table)), before, "untouched")
    assert audit.publish_if_sound(new.limit(0), table, space).where("passed").isEmpty()
    assert_same_rows(spark_rows(spark.table(table)), before, "untouched by an empty catalog")
    assert audit.publish_if_sound(new, table, space, max_rise=1.0).where("not passed").isEmpty()
    assert_same_rows(spark_rows(spark.table(table)), spark_rows(new), "replaced")


def test_profile_reads_only_new_days(spark, small, tmp_path):
    pages, folder = movie_pages(spark, small), str(tmp_path / "days")
    days = [r.d for r in pages.select(F.to_date("landed_at").alias("d")).distinct().orderBy("d").collect() if r.d]
    middle = dt.datetime.combine(days[len(days) // 2], dt.time(12), dt.UTC)  # the first run stops in the middle of a day
    audit.extend_profile(pages.where(F.col("landed_at") < F.lit(middle)), folder)
    kept = spark.read.parquet(folder).agg(F.max("day")).first()[0]
    assert kept < middle.date()
    # Pages of kept days are replaced by pages without records: reading them again would lose their counts.
    old = F.to_date("landed_at") <= F.lit(kept)
    later = pages.withColumn("results", F.when(~old, F.col("results")))
    columns = ("day", "column_name", "data_type", "rows", "missing", F.hll_sketch_estimate("cells").alias("different"))
    got = audit.extend_profile(later, folder).select(*columns)
    assert_same_rows(spark_rows(got), spark_rows(audit.day_states(pages.where("landed_at is not null")).select(*columns)), "two runs")
    assert_same_rows(spark_rows(audit.extend_profile(later, folder).select(*columns)), spark_rows(got), "nothing new")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_monthly_profile(spark, scale):
    folder = tables_dir(scale)
    got = {(r.month, r.column_name): r for r in audit.feed_profile_by_month(spark, folder).collect()}
    records = "SELECT CAST(date_trunc('month', landed_at) AS DATE) AS month, r FROM (SELECT landed_at, unnest(results) AS r FROM movie_pages WHERE landed_at IS NOT NULL) WHERE r IS NOT NULL"
    sql = f"SELECT month, count(*), count(*) FILTER (WHERE r.vote_count IS NULL), count(DISTINCT r.id) FROM ({records}) GROUP BY month"
    want = duck(folder).execute(sql).fetchall()
    assert len(got) == 14 * len(want)
    for month, rows, missing, ids in want:
        assert (got[month, "vote_count"].rows, got[month, "vote_count"].missing) == (rows, missing)
        assert abs(got[month, "id"].distinct_values - ids) <= max(1, 0.06 * ids)


def test_profile_of_an_empty_table(spark, small, tmp_path):
    assert audit.extend_profile(movie_pages(spark, small).limit(0), str(tmp_path / "days")).isEmpty()
