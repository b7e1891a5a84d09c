"""Publishing jobs: views, tables, CSV export, and upserts into a published table.

The jobs that write take their destination from the session: each run gets its
own folder under the shared checkpoint folder, and a database located there for
its managed tables, so reruns and concurrent runs never collide.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedreel.operators.clean import curate_records, dedupe_by_key, latest_first
from feedreel.operators.enrich import decode_codes, label_text
from feedreel.operators.reshape import page_records
from feedreel.plans.catalog import CURATED_CATALOG_SQL, catalog, genre_codes, movie_pages
from feedreel.plans.history import published_catalog
from feedreel.presets import LIST_SEP, MOVIE
from feedreel.session import new_work_dir
from feedreel.sinks.catalog import (
    create_database,
    create_table,
    export_csv,
    publish_catalog,
    read_csv,
    register_view,
    save_external_table,
    save_table,
)
from feedreel.sinks.versions import VersionedTable, buckets_for

# Where the image links of earlier publications point.
OLD_IMAGE_PREFIX = "img.catalog-cdn.invalid/t/p/w600_and_h900_bestv2"
MAX_TEXT = 2**31 - 1
FIRST_VERSION = "0" * 20


def run_space(spark: SparkSession, purpose: str) -> tuple[str, str]:
    """A fresh folder and a database located in it, for one run of a job."""
    folder = new_work_dir(spark, purpose)
    db = create_database(spark, f"{purpose}_{uuid.uuid4().hex[:10]}", f"{folder}/warehouse")
    return folder, db


def publish_movie_catalog(spark: SparkSession, tables: str, view: str = "movie_catalog", table: str | None = None, folder: str | None = None, file_name: str = "movie_catalog.csv") -> DataFrame:
    """Curate once; publish as a view, a Parquet table and the CSV file ``folder/file_name``.

    Publishing to the same names again replaces all three. Without a table or
    folder, new ones are made below the session's shared folder.
    """
    space, db = run_space(spark, "publish") if not (table and folder) else ("", "")
    return publish_catalog(catalog(spark, tables), view, table or f"{db}.movie_catalog", folder or f"{space}/export", file_name)


def register_catalog_view(spark: SparkSession, tables: str, name: str = "catalog") -> DataFrame:
    """The catalog as a session view; ``SELECT * FROM <name>`` returns it."""
    register_view(catalog(spark, tables), name)
    return spark.sql(f"SELECT * FROM {name}")


def save_catalog_table(spark: SparkSession, tables: str, mode: str = "errorifexists", name: str | None = None) -> DataFrame:
    """The catalog saved as the managed Parquet table ``name`` and read back.

    Without a name it goes into a new database of its own.
    """
    name = name or f"{run_space(spark, 'table')[1]}.movie_catalog"
    return save_table(catalog(spark, tables), name, mode)


def export_catalog_csv(spark: SparkSession, tables: str, folder: str | None = None, file_name: str = "movie_catalog.csv") -> DataFrame:
    """The catalog exported as one CSV file with a header, and read back with the catalog's types.

    Without a folder it goes into a new one below the session's shared folder.
    """
    c = catalog(spark, tables)
    path = export_csv(c, folder or f"{new_work_dir(spark, 'export')}/csv", file_name)
    return read_csv(spark, path, c.schema)


def save_external_catalog(spark: SparkSession, tables: str, name: str | None = None, path: str | None = None) -> DataFrame:
    """The catalog as the table ``name`` whose Parquet files live under ``path``; by default both are new."""
    folder, db = run_space(spark, "external") if not (name and path) else ("", "")
    return save_external_table(catalog(spark, tables), name or f"{db}.movie_catalog", path or f"{folder}/files/movie_catalog")


def create_table_as_select(spark: SparkSession, tables: str, name: str | None = None, query: str | None = None, columns: Sequence[tuple[str, str]] | None = None, view: str = "catalog") -> DataFrame:
    """The new table ``name`` from a SQL query over the catalog, which it finds as ``view``, or empty from (name, type) pairs.

    Fails if the name is taken. By default a table in a new database copies the catalog.
    """
    name = name or f"{run_space(spark, 'ctas')[1]}.catalog_copy"
    if columns is None:
        register_view(catalog(spark, tables), view)
        query = query or f"SELECT * FROM {view}"
    return create_table(spark, name, query, columns)


def replace_rows(spark: SparkSession, table: str, rows: DataFrame, folder: str) -> DataFrame:
    """Put ``rows`` in place of an external table's content: written in full first, then swapped in."""
    version = f"{folder.rstrip('/')}/v-{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(version)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def published_table(spark: SparkSession, tables: str, db: str) -> str:
    """Register the previously published catalog as an external table of this run."""
    name = f"{db}.published_catalog"
    src = published_catalog(spark, tables)
    spark.sql(f"CREATE TABLE {name} ({', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in src.schema.fields)}) USING parquet LOCATION '{tables.rstrip('/')}/published_catalog.parquet'")
    return name


def versioned_catalog(spark: SparkSession, folder: str, published: DataFrame) -> VersionedTable:
    """The catalog's versions below ``folder``; without any, the published rows become the first."""
    table = VersionedTable(spark, folder, T.StructType([T.StructField(f.name, f.dataType) for f in published.schema]), MOVIE.key)
    if not table.names():
        table.buckets = buckets_for(published.count())
        table.upsert(FIRST_VERSION, published, stored=True)
    return table


def merge_catalog_upsert(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Upsert the newly curated catalog into the published one and return its new version.

    Only the buckets that new rows fall into are rewritten. ``folder`` holds the
    versions; without one, the published catalog starts in a new folder.
    """
    table = versioned_catalog(spark, folder or new_work_dir(spark, "merge"), published_catalog(spark, tables))
    table.upsert(f"{int(table.names()[-1]) + 1:020d}", catalog(spark, tables))
    return table.read()


def repaired(published: DataFrame, dim: DataFrame, old_prefix: str) -> DataFrame:
    """Published rows with genres decoded anew from their codes and image links at the current address.

    Rows without an id are dropped. Repaired rows repair to themselves.
    """
    codes = F.transform(F.split("genre_ids", LIST_SEP), lambda c: c.try_cast("bigint"))  # 'empty' is no number
    rows = decode_codes(published.where(F.col("id").isNotNull()).withColumn("_codes", codes), "_codes", dim, "id", output="_labels")

    def moved(c: str) -> Column:
        return F.when(F.col(c).startswith(old_prefix), F.concat(F.lit(MOVIE.image_prefix), F.substring(c, len(old_prefix) + 1, MAX_TEXT))).otherwise(F.col(c))

    links = {c: moved(c) for c in MOVIE.image_columns}
    return rows.withColumns({MOVIE.label: label_text(F.col("_labels")), **links}).select(*published.columns)


def repair_published_catalog(spark: SparkSession, tables: str, old_prefix: str = OLD_IMAGE_PREFIX) -> DataFrame:
    """Repair the published catalog table in place and return it; readers see the old rows or the new ones."""
    folder, db = run_space(spark, "repair")
    table = published_table(spark, tables, db)
    return replace_rows(spark, table, repaired(spark.table(table), genre_codes(spark, tables), old_prefix), f"{folder}/versions")


STATE_COLUMNS = ("fetched_at", "file_name", "page", "position")


def refresh_catalog(spark: SparkSession, pages: DataFrame, dim: DataFrame, published: DataFrame, folder: str, since=None, until=None) -> DataFrame:
    """Restartable incremental refresh of the published catalog, kept in versions below ``folder``.

    A batch takes the pages landed after the position reached (at first, after
    ``since``) up to ``until``, both included from there on; everything when None.
    Beside the catalog lies one latest record per id with its fetch-order key, so a
    sequence of batches, stopped and restarted anywhere, gives the catalog of one
    uninterrupted run. Versions are named by the position they reach: a batch is
    recorded by the same file that makes its catalog readable. Only buckets with
    titles of the batch are rewritten.
    """
    table = versioned_catalog(spark, f"{folder}/catalog", published)
    done = table.names()[-1]
    low = F.timestamp_micros(F.lit(int(done))) if done != FIRST_VERSION else F.lit(since).cast("timestamp")
    batch = pages if done == FIRST_VERSION and since is None else pages.where(F.col("landed_at") > low)
    if until is not None:
        batch = batch.where(F.col("landed_at") <= F.lit(until).cast("timestamp"))
    reached = batch.agg(F.unix_micros(F.max("landed_at"))).first()[0]
    if reached is None:
        return table.read()
    fields = MOVIE.record.fieldNames()
    records = page_records(batch.select("file_name", "page", "results"), fields).select(*fields, *STATE_COLUMNS)
    state = VersionedTable(spark, f"{folder}/records", records.schema, MOVIE.key, table.buckets)
    version = f"{reached:020d}"
    touched = None
    if version not in state.names():  # else the last run stopped between the two tables
        touched = state.upsert(version, dedupe_by_key(records, [MOVIE.key], latest_first()), latest_first())
    ids = records.select(MOVIE.key).distinct()
    table.upsert(version, curate_records(state.read(version, touched).join(ids, MOVIE.key, "left_semi"), dim, MOVIE))
    return table.read()


def incremental_catalog_refresh(spark: SparkSession, tables: str, since=None, until=None, folder: str | None = None) -> DataFrame:
    """Curate only files landed after the position reached and upsert them into the published catalog.

    Run again with the same ``folder``, it goes on from where it was. Without one it
    starts in a new folder, after ``since`` or with every file.
    """
    return refresh_catalog(spark, movie_pages(spark, tables), genre_codes(spark, tables), published_catalog(spark, tables), folder or new_work_dir(spark, "refresh"), since, until)


# Equivalent SQL (DuckDB).

MERGED_CATALOG_SQL = f"""
WITH n AS ({CURATED_CATALOG_SQL})
SELECT * FROM n
UNION ALL
SELECT * FROM published_catalog p WHERE p.id IS NULL OR p.id NOT IN (SELECT id FROM n)
"""

REPAIRED_CATALOG_SQL = f"""
WITH p AS (SELECT * FROM published_catalog WHERE id IS NOT NULL),
codes AS (SELECT id, unnest(string_split(genre_ids, ', ')) AS code, generate_subscripts(string_split(genre_ids, ', '), 1) AS i FROM p),
names AS (SELECT c.id, string_agg(category, ', ' ORDER BY i) AS genre FROM codes c JOIN genre_codes g ON CAST(g.id_cat AS VARCHAR) = c.code GROUP BY c.id)
SELECT p.* REPLACE (
  CASE WHEN starts_with(backdrop_path, '{OLD_IMAGE_PREFIX}') THEN '{MOVIE.image_prefix}' || substr(backdrop_path, {len(OLD_IMAGE_PREFIX) + 1}) ELSE backdrop_path END AS backdrop_path,
  CASE WHEN starts_with(poster_path, '{OLD_IMAGE_PREFIX}') THEN '{MOVIE.image_prefix}' || substr(poster_path, {len(OLD_IMAGE_PREFIX) + 1}) ELSE poster_path END AS poster_path,
  coalesce((SELECT n.genre FROM names n WHERE n.id = p.id), 'empty') AS genre)
FROM p
"""
