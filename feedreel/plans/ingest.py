"""Ingestion: fetch a trailing release-date window from the discovery API and
land every response page in the raw zone."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedreel.plans.requests import pages_to_refetch
from feedreel.session import new_work_dir
from feedreel.sinks.raw_zone import land_objects, read_raw_zone
from feedreel.sources.api import discover_params, read_discover, trailing_window


def landed_name(kind: F.Column, fetched_at: F.Column, page: F.Column) -> F.Column:
    """raw/{kind}/{yyyyMMdd_HHmmss}_{page}.json, the fetch time written in UTC."""
    stamp = F.date_format(F.to_utc_timestamp(fetched_at, F.current_timezone()), "yyyyMMdd_HHmmss")
    return F.concat(F.lit("raw/"), kind, F.lit("/"), stamp, F.lit("_"), page.cast("string"), F.lit(".json"))


def request_log(fetched: DataFrame, run_started_at: dt.datetime, params: dict) -> DataFrame:
    """One row per fetched page in the layout of the ingestion request log.

    ``request_id`` grows with time: it is made of the second of the request, the page
    and some bits for its kind and microsecond, so the pages of a run never share one.
    ``attempts`` counts the tries of the page.
    """
    second, page = F.unix_seconds("fetched_at"), F.pmod("page", F.lit(1 << 20))
    request_id = second * (1 << 31) + page * (1 << 11) + F.pmod(F.xxhash64("kind", F.unix_micros("fetched_at")), F.lit(1 << 11))
    total = F.get_json_object(F.col("body"), "$.total_pages").try_cast("bigint")
    started = F.lit(run_started_at).cast("timestamp")
    return fetched.select(
        request_id.alias("request_id"),
        started.alias("run_started_at"),
        F.col("fetched_at").alias("requested_at"),
        "kind",
        "page",
        F.lit(params.get("language")).cast("string").alias("language"),
        F.lit(params.get("with_original_language")).cast("string").alias("with_original_language"),
        F.lit(params.get("air_date.gte")).cast("string").alias("release_date_gte"),
        F.lit(params.get("air_date.lte")).cast("string").alias("release_date_lte"),
        F.lit(params.get("include_adult") == "true").alias("include_adult"),
        F.lit(params.get("include_video") == "true").alias("include_video"),
        "http_status",
        F.when(F.col("http_status") == 200, total).alias("total_pages"),
        "attempts",
        "elapsed_ms",
        F.when(F.col("http_status") == 200, F.col("file_name")).alias("saved_as"),
    )


def ingest_window(
    spark: SparkSession,
    zone: str,
    kind: str = "movie",
    as_of: dt.date | None = None,
    days: int = 1,
    log: str | None = None,
    window: tuple[str, str] | None = None,
    pages: list[int] | None = None,
    run_started_at: dt.datetime | None = None,
    **source_options,
) -> DataFrame:
    """Fetch the ``days``-day window ending ``as_of`` (today by default) and land it.

    Each page is fetched once: the responses are staged under the session's
    shared folder, and both the landing and the request log (``log``, the Parquet
    table that the request-log reports read) use that copy.
    Successful responses are landed whole in the raw zone; the others are left
    out and show up in the log for a refetch. ``window`` (gte, lte) and
    ``pages`` fetch given pages of a given window instead, logged under the
    given ``run_started_at``, as :func:`resume_run` does. Returns the zone read
    back.
    """
    run_started_at = run_started_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    gte, lte = window or trailing_window(as_of or dt.datetime.now(dt.timezone.utc).date(), days)
    params = discover_params(kind, gte=gte, lte=lte)
    if pages is not None:
        source_options["pages"] = json.dumps(sorted(set(int(p) for p in pages)))
    pages = read_discover(spark, kind, params, **source_options)
    named = pages.withColumn("file_name", landed_name(F.col("kind"), F.col("fetched_at"), F.col("page")))
    staged = new_work_dir(spark, "responses")
    named.write.mode("errorifexists").parquet(staged)
    named = spark.read.parquet(staged)
    if log is not None:
        request_log(named, run_started_at, params).write.mode("append").parquet(log)
    land_objects(named.where(F.col("http_status") == 200).select("file_name", "kind", "body", F.col("fetched_at").alias("landed_at")), zone)
    return read_raw_zone(spark, zone).where(F.col("kind") == kind)


def resume_run(spark: SparkSession, tables: str, zone: str, run_started_at=None, kind: str = "movie", log: str | None = None, **source_options) -> DataFrame:
    """Refetch exactly the pages a stopped or failed run still needs.

    The plan comes from ``pages_to_refetch`` over ``tables`` (its request log),
    for the given run or, by default, the latest run with pages left. The page
    list of one run is bounded by that run's reported page count, so it is
    brought to the driver to plan the fetch; the run's own window is asked for
    again. Returns the zone read back (unchanged when nothing is left).
    """
    plan = pages_to_refetch(spark, tables)
    if run_started_at is not None:
        plan = plan.where(F.col("run_started_at") == F.lit(run_started_at).cast("timestamp"))
    else:
        plan = plan.where(F.col("run_started_at") == plan.select(F.max("run_started_at")).scalar())
    rows = plan.select("run_started_at", "page", "release_date_gte", "release_date_lte").collect()
    if not rows:
        return read_raw_zone(spark, zone).where(F.col("kind") == kind)
    window = (rows[0].release_date_gte, rows[0].release_date_lte)
    started = rows[0].run_started_at
    return ingest_window(spark, zone, kind, log=log, window=window, pages=[r.page for r in rows], run_started_at=started, **source_options)
