"""History, diff, upsert and publishing jobs."""

from __future__ import annotations

import pytest
from compare import assert_matches_sql, assert_same_rows, duck, spark_rows, tables_dir

from feedreel.plans import history as H
from feedreel.plans import publish as P
from feedreel.plans.catalog import catalog, genre_codes, movie_pages
from feedreel.sinks.catalog import list_files

CASES = [
    ("record_version_history", H.record_version_history, H.VERSION_HISTORY_SQL),
    ("catalog_scd2_history", H.catalog_scd2_history, H.SCD2_SQL),
    ("movie_first_last_seen", H.movie_first_last_seen, H.FIRST_LAST_SEEN_SQL),
    ("catalog_diff_vs_published", H.catalog_diff_vs_published, H.CATALOG_DIFF_SQL),
    ("weekly_vote_gainers", H.weekly_vote_gainers, H.VOTE_GAINERS_SQL),
    ("repair_published_catalog", P.repair_published_catalog, P.REPAIRED_CATALOG_SQL),
    ("merge_catalog_upsert", P.merge_catalog_upsert, P.MERGED_CATALOG_SQL),
    ("incremental_catalog_refresh", P.incremental_catalog_refresh, P.MERGED_CATALOG_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_history_job_matches_sql(spark, scale, name, job, sql):
    folder = tables_dir(scale)
    assert_matches_sql(job(spark, folder), duck(folder), sql, name)


def same(a, b):
    assert_same_rows(spark_rows(a), spark_rows(b))


@pytest.mark.parametrize(
    "job",
    [P.publish_movie_catalog, P.register_catalog_view, P.save_catalog_table, P.export_catalog_csv, P.save_external_catalog, P.create_table_as_select],
)
def test_published_forms_equal_catalog(spark, small, job):
    out = job(spark, small)
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in catalog(spark, small).schema]
    same(out, catalog(spark, small))


def test_publish_replaces_and_csv_is_single_file(spark, small, tmp_path):
    from feedreel.sinks.catalog import export_csv, list_files, publish_catalog, read_csv

    c = catalog(spark, small)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS pubtest LOCATION '{tmp_path}/wh'")
    for _ in range(2):
        out = publish_catalog(c, "pub_view", "pubtest.cat", f"{tmp_path}/csv", "cat.csv")
    assert list_files(spark, f"{tmp_path}/csv") == ["cat.csv"]
    same(out, c)
    same(spark.table("pub_view"), c)
    same(read_csv(spark, f"{tmp_path}/csv/cat.csv", c.schema), c)
    header = open(f"{tmp_path}/csv/cat.csv", encoding="utf-8").readline().strip()
    assert header == ",".join(c.columns)
    export_csv(c, f"{tmp_path}/csv", "cat.csv")
    assert list_files(spark, f"{tmp_path}/csv") == ["cat.csv"]


def test_csv_round_trips_awkward_text(spark, tmp_path):
    from feedreel.sinks.catalog import export_csv, read_csv

    rows = [(1, 'a, "quoted"\nline', "  padded  "), (2, None, "empty"), (3, "", "Ação"), (4, "ｆｕｌｌ", "")]
    df = spark.createDataFrame(rows, "id bigint, overview string, title string")
    path = export_csv(df, str(tmp_path), "x.csv")
    same(read_csv(spark, path, df.schema), df)


def test_save_table_fails_when_it_exists(spark, tmp_path):
    from feedreel.sinks.catalog import save_table

    spark.sql(f"CREATE DATABASE IF NOT EXISTS savetest LOCATION '{tmp_path}/wh'")
    df = spark.range(3)
    save_table(df, "savetest.t")
    with pytest.raises(Exception):
        save_table(df, "savetest.t")
    assert spark.table("savetest.t").count() == 3
    save_table(df, "savetest.t", "append")
    assert spark.table("savetest.t").count() == 6
    save_table(df, "savetest.t", "overwrite")
    assert spark.table("savetest.t").count() == 3


def test_refresh_in_batches_equals_one_run(spark, small, tmp_path):
    pages, dim, published = movie_pages(spark, small), genre_codes(spark, small), H.published_catalog(spark, small)
    cuts = list(pages.selectExpr("percentile_approx(landed_at, array(0.25, 0.5, 0.75))").collect()[0][0])
    one = P.refresh_catalog(spark, pages, dim, published, f"{tmp_path}/one")
    for cut in [*cuts, cuts[-1], None, None]:
        many = P.refresh_catalog(spark, pages, dim, published, f"{tmp_path}/many", until=cut)
    same(many, one)


def test_refresh_goes_on_after_a_stop_between_its_tables(spark, small, tmp_path, monkeypatch):
    pages, dim, published = movie_pages(spark, small), genre_codes(spark, small), H.published_catalog(spark, small)
    cut = pages.selectExpr("percentile_approx(landed_at, 0.5)").first()[0]
    P.refresh_catalog(spark, pages, dim, published, f"{tmp_path}/work", until=cut)

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(P, "curate_records", stop)
        P.refresh_catalog(spark, pages, dim, published, f"{tmp_path}/work")
    assert_matches_sql(P.refresh_catalog(spark, pages, dim, published, f"{tmp_path}/work"), duck(small), P.MERGED_CATALOG_SQL, "refresh")


def test_publishing_again_replaces(spark, small, tmp_path):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS again LOCATION '{tmp_path}/wh'")
    for _ in range(2):
        out = P.publish_movie_catalog(spark, small, table="again.movies", folder=f"{tmp_path}/csv", file_name="movies.csv")
    same(out, catalog(spark, small))
    assert list_files(spark, f"{tmp_path}/csv") == ["movies.csv"]
    assert P.create_table_as_select(spark, small, "again.ids", "SELECT id FROM titles", view="titles").count() == out.count()
    assert P.create_table_as_select(spark, small, "again.blank", columns=[("id", "bigint")]).collect() == []
    with pytest.raises(Exception):
        P.create_table_as_select(spark, small, "again.ids")


def test_external_table_files_outlive_the_table(spark, tmp_path):
    from feedreel.sinks.catalog import save_external_table

    spark.sql(f"CREATE DATABASE IF NOT EXISTS exttest LOCATION '{tmp_path}/wh'")
    df = spark.range(5)
    save_external_table(df, "exttest.t", str(tmp_path / "files"))
    spark.sql("DROP TABLE exttest.t")
    assert spark.read.parquet(str(tmp_path / "files")).count() == 5


def test_create_table_fails_when_name_is_taken(spark, tmp_path):
    from feedreel.sinks.catalog import create_table

    spark.sql(f"CREATE DATABASE IF NOT EXISTS ctastest LOCATION '{tmp_path}/wh'")
    spark.range(3).createOrReplaceTempView("ctas_src")
    assert create_table(spark, "ctastest.copy", query="SELECT * FROM ctas_src").count() == 3
    empty = create_table(spark, "ctastest.cols", columns=[("id", "bigint"), ("title", "string")])
    assert empty.count() == 0 and [(f.name, f.dataType.simpleString()) for f in empty.schema] == [("id", "bigint"), ("title", "string")]
    with pytest.raises(Exception):
        create_table(spark, "ctastest.copy", query="SELECT * FROM ctas_src")
    assert spark.table("ctastest.copy").count() == 3


def test_published_csv_is_written_in_parts(spark, tmp_path, monkeypatch):
    from feedreel.sinks import catalog

    joined = []
    join = catalog._join_local_files
    monkeypatch.setattr(catalog, "_join_local_files", lambda spark, parts, target: joined.append(len(parts)) or join(spark, parts, target))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS parted LOCATION '{tmp_path}/wh'")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        out = catalog.publish_catalog(spark.range(0, 4000, 1, 4), "parted_view", "parted.ids", f"{tmp_path}/csv", "ids.csv")
        assert joined[0] > 4  # the header and the rows of several tasks
        assert catalog.read_csv(spark, f"{tmp_path}/csv/ids.csv", out.schema).distinct().count() == 4000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.sql("DROP DATABASE parted CASCADE")
