"""Checks between curation and publication, and a profile of the feed that grows by the day."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedreel.functions.columns import is_missing, utc_date
from feedreel.operators.reports import profile_missing
from feedreel.plans.catalog import CURATED_CATALOG_SQL, catalog, movie_pages
from feedreel.plans.publish import published_table, run_space
from feedreel.plans.reports import missing_sql
from feedreel.presets import EMPTY, MOVIE
from feedreel.session import new_work_dir, shared_dir

MAX_RISE = 0.01
DAY_STATE = "day date, column_name string, data_type string, rows bigint, missing bigint, cells binary"


def compare_missing(new: DataFrame, old: DataFrame, max_rise: float = MAX_RISE) -> DataFrame:
    """Per column, missing cells and rows of both tables, and whether the missing share rose by at most ``max_rise``.

    The filler text of curated columns counts as missing. A new table without rows
    fails; any other passes against an old one without rows.
    """

    def profile(df: DataFrame, name: str) -> DataFrame:
        texts = [f.name for f in df.schema if f.dataType.simpleString() == "string"]
        unfilled = df.withColumns({c: F.nullif(F.col(c), F.lit(EMPTY)) for c in texts})
        return profile_missing(unfilled, new.columns, long=True).select("column_name", F.col("missing").alias(f"{name}_missing"), F.col("rows").alias(f"{name}_rows"))

    both = profile(new, "new").join(profile(old, "old"), "column_name")
    limit = F.try_divide("old_missing", "old_rows") + max_rise
    passed = (F.col("new_rows") > 0) & ((F.col("old_rows") == 0) | F.coalesce(F.try_divide("new_missing", "new_rows") <= limit, F.lit(False)))
    return both.select("column_name", "new_missing", "new_rows", "old_missing", "old_rows", passed.alias("passed"))


def publish_if_sound(new: DataFrame, table: str, folder: str, max_rise: float = MAX_RISE, key: str = MOVIE.key) -> DataFrame:
    """Put ``new`` in place of an external table's rows if no column has clearly more missing cells; return the comparison.

    The rows are written and checked first, so readers only ever see the old table
    or a new one that passed. Old rows without a key aren't compared.
    """
    spark = new.sparkSession
    version = f"{folder.rstrip('/')}/v-{uuid.uuid4().hex}"
    new.write.parquet(f"{version}/rows")
    staged = spark.read.schema(new.schema).parquet(f"{version}/rows")
    compare_missing(staged, spark.table(table).where(F.col(key).isNotNull()), max_rise).write.parquet(f"{version}/audit")
    audit = spark.read.parquet(f"{version}/audit")
    if audit.where(~F.col("passed")).isEmpty():
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}/rows'")
        spark.catalog.refreshTable(table)
    return audit


def audited_catalog_publish(spark: SparkSession, tables: str, max_rise: float = MAX_RISE, table: str | None = None) -> DataFrame:
    """Publish the new catalog only if no column misses clearly more than in the published one.

    ``table`` names an external table to replace; by default the stored publication
    is registered as a new one.
    """
    folder, db = run_space(spark, "audit")
    return publish_if_sound(catalog(spark, tables), table or published_table(spark, tables, db), folder, max_rise)


def day_states(pages: DataFrame) -> DataFrame:
    """Per landing day (UTC) and record field: records, missing cells, and a sketch of the different values.

    States of any days merge: counts add up and sketches unite.
    """
    fields = MOVIE.record.fields
    records = pages.select(utc_date("landed_at").alias("day"), F.explode("results").alias("r")).where("r is not null").select("day", "r.*")
    cells = [F.struct(F.count_if(is_missing(f.name, f.dataType)).alias("missing"), F.hll_sketch_agg(F.col(f.name).cast("string")).alias("cells")).alias(f.name) for f in fields]
    each = F.array(*(F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), "rows", f"{f.name}.missing", f"{f.name}.cells") for f in fields))
    return records.groupBy("day").agg(F.count("*").alias("rows"), *cells).select("day", F.inline(each))


def extend_profile(pages: DataFrame, folder: str) -> DataFrame:
    """The states of all landing days, of which ``folder`` keeps those that are over.

    Only pages landed after the last kept day are read. The latest day may still
    grow, so it isn't kept until pages of a later one are there. Pages without a
    landing time are left out.
    """
    spark = pages.sparkSession
    shared_dir(spark)
    spark.createDataFrame([], DAY_STATE).write.mode("ignore").parquet(folder)
    last = spark.read.schema(DAY_STATE).parquet(folder).agg(F.max("day")).first()[0]
    fresh = pages.where(F.col("landed_at").isNotNull())
    if last is not None:
        fresh = fresh.where(F.col("landed_at") >= F.lit(dt.datetime.combine(last + dt.timedelta(days=1), dt.time(), dt.UTC)))
    states = day_states(fresh).checkpoint()
    latest = states.agg(F.max("day")).first()[0]
    states.where(F.col("day") < F.lit(latest)).write.mode("append").parquet(folder)
    return spark.read.schema(DAY_STATE).parquet(folder).unionByName(states.where(F.col("day") == F.lit(latest)))


def feed_profile_by_month(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Per month of landing and record field: records, missing cells and about how many different values.

    Merged from daily states. Run again with the same ``folder``, it reads only the days since.
    """
    states = extend_profile(movie_pages(spark, tables), folder or f"{new_work_dir(spark, 'profile')}/days")
    month = F.trunc("day", "month").alias("month")
    merged = states.groupBy(month, "column_name", "data_type").agg(
        F.sum("rows").alias("rows"), F.sum("missing").alias("missing"), F.hll_sketch_estimate(F.hll_union_agg("cells")).alias("distinct_values")
    )
    return merged


# Equivalent SQL (DuckDB).


def _missing_counts(name: str, rows: str) -> str:
    counts = " UNION ALL ".join(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {missing_sql(c)} OR CAST({c} AS VARCHAR) = '{EMPTY}') AS {name}_missing, count(*) AS {name}_rows FROM {name}_rows_" for c in MOVIE.output)
    return f"WITH {name}_rows_ AS ({rows}) {counts}"


AUDIT_SQL = f"""
SELECT column_name, new_missing, new_rows, old_missing, old_rows,
       CASE WHEN new_rows = 0 THEN false WHEN old_rows = 0 THEN true ELSE new_missing / new_rows <= old_missing / old_rows + {MAX_RISE} END AS passed
FROM ({_missing_counts("new", CURATED_CATALOG_SQL)}) JOIN ({_missing_counts("old", "SELECT * FROM published_catalog WHERE id IS NOT NULL")}) USING (column_name)
"""
