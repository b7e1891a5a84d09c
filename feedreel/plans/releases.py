"""Monthly releases of the catalog: what each one changed, and the latest ones to read."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedreel.functions.columns import utc_date
from feedreel.operators.clean import curate_records, dedupe_by_key, latest_first
from feedreel.operators.reshape import page_records
from feedreel.plans.catalog import genre_codes, movie_pages
from feedreel.presets import MOVIE
from feedreel.session import new_work_dir
from feedreel.sinks.versions import LayeredTable

FETCH_ORDER = ("fetched_at", "page", "position", "file_name")
KEEP = 12


def landing_month(column: str):
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(column), "month")


def monthly_changes(pages: DataFrame, dim: DataFrame) -> DataFrame:
    """Catalog rows as of each month's end in which they are new or differ from the month before.

    Columns: those of the catalog, ``release_month`` and ``added``. A month's
    copies of a title shrink to one before anything is compared, so a title has at
    most one row per month in the ordered part.
    """
    fields = MOVIE.record.fieldNames()
    records = page_records(pages, fields, keep=("file_name", "page", "landed_at")).withColumn("release_month", landing_month("landed_at"))
    latest = dedupe_by_key(records, [MOVIE.key, "release_month"], latest_first())
    months = Window.partitionBy(MOVIE.key).orderBy("release_month")
    # A file that landed late may be older than what is known: the latest fetch so far counts.
    known = F.max(F.struct(*FETCH_ORDER, F.struct(*fields).alias("record"))).over(months)["record"]
    # The key stays the column that the rows are partitioned by: the second window needs no shuffle.
    others = [F.col("r")[f].alias(f) for f in fields if f != MOVIE.key]
    as_of = latest.select(MOVIE.key, "release_month", known.alias("r")).select(MOVIE.key, "release_month", *others).withColumn("_row", F.concat_ws(":", MOVIE.key, "release_month"))
    rows = curate_records(as_of, dim, replace(MOVIE, key="_row", output=(*MOVIE.output, "release_month")))
    before = F.lag(F.struct(*MOVIE.output)).over(months)
    compared = rows.withColumns({"added": before.isNull(), "same": before.eqNullSafe(F.struct(*MOVIE.output))})
    return compared.where("not same").drop("same")


def issue_releases(pages: DataFrame, dim: DataFrame, folder: str, keep: int = KEEP) -> DataFrame:
    """One row per month with its release's size and changes; the latest ``keep`` releases can be read by :func:`read_release`.

    Releases lie below ``folder``. The first one is written whole, each later one
    only with its changes. Months that were issued before stay as they are; those too
    old to be kept aren't written.
    """
    spark = pages.sparkSession
    changes_at = new_work_dir(spark, "monthly-changes")
    monthly_changes(pages, dim).write.partitionBy("release_month").parquet(changes_at)
    changes = spark.read.parquet(changes_at)
    landed = pages.select(landing_month("landed_at").alias("release_month")).distinct()
    counts = changes.groupBy("release_month").agg(F.count_if("added").alias("added"), F.count_if(~F.col("added")).alias("changed"))
    log = landed.join(counts, "release_month", "left").fillna(0, ["added", "changed"])
    months = sorted(r.release_month for r in landed.collect())
    releases = LayeredTable(spark, folder, changes.select(*MOVIE.output).schema, MOVIE.key)
    issued = releases.names()[-1:]
    for month in months[-keep:]:
        # The first release takes over all that changed since the one before, or since the beginning.
        since = [m for m in months if m <= month and (not issued or m.isoformat() > issued[0])]
        if since:
            new = changes.where(F.col("release_month").between(since[0], since[-1]))
            if len(since) > 1:
                new = dedupe_by_key(new, [MOVIE.key], [F.desc("release_month")])
            releases.upsert(month.isoformat(), new.select(*MOVIE.output), stored=True)
            issued = [month.isoformat()]
    releases.retain(keep)
    titles = F.sum("added").over(Window.orderBy("release_month"))  # as many rows as months
    return log.withColumn("titles", titles).select(
        "release_month", "titles", "added", "changed", (F.col("titles") - F.col("added") - F.col("changed")).alias("unchanged"), F.col("release_month").isin(months[-keep:]).alias("retained")
    )


def read_release(spark: SparkSession, folder: str, month: str) -> DataFrame:
    """The catalog as issued for a month, named by its first day (yyyy-MM-dd)."""
    pages_to_rows = curate_records(spark.createDataFrame([], MOVIE.record), spark.createDataFrame([], "id_cat long, category string"), MOVIE)
    return LayeredTable(spark, folder, pages_to_rows.schema, MOVIE.key).read(month)


def monthly_catalog_releases(spark: SparkSession, tables: str, keep: int = KEEP, folder: str | None = None) -> DataFrame:
    """Issue the catalog of every month's end and log what changed; without a folder, in a new one."""
    return issue_releases(movie_pages(spark, tables), genre_codes(spark, tables), folder or new_work_dir(spark, "releases"), keep)
