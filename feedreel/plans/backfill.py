"""Fetch plans over the request logs of every kind of feed.

A run is one kind's requests that share ``run_started_at``. Requests are first
aggregated per page of a run, so a run of any size is spread over its pages, and
per-run facts are a second aggregation joined back, never a window over a run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedreel.functions.columns import parse_date
from feedreel.plans.requests import OK, REQUESTS_SQL
from feedreel.sources.tables import read_table

# Per kind: its log, the log's window columns and the request parameter that takes the window.
LOGS = {
    "movie": ("page_requests", "release_date_gte", "release_date_lte", "primary_release_date"),
    "tv": ("tv_page_requests", "first_air_date_gte", "first_air_date_lte", "first_air_date"),
}
RUN = ("kind", "run_started_at")


def requested_pages(spark: SparkSession, tables: str) -> DataFrame:
    """One row per kind, run and requested page: attempts, last status, whether it was saved."""

    def log(kind: str) -> DataFrame:
        table, gte, lte, parameter = LOGS[kind]
        return (
            read_table(spark, tables, table)
            .select("request_id", "run_started_at", "requested_at", "page", "http_status", "total_pages", "saved_as", F.col(gte).alias("gte"), F.col(lte).alias("lte"))
            .dropDuplicates(["request_id"])
            .select(F.lit(kind).alias("kind"), F.lit(parameter).alias("date_parameter"), "*")
        )

    ok = F.col("http_status") == OK
    return (
        reduce(DataFrame.unionByName, [log(kind) for kind in LOGS])
        .groupBy(*RUN, "date_parameter", "page")
        .agg(
            F.count("*").alias("attempts"),
            F.max_by("http_status", F.struct("requested_at", "request_id")).alias("last_status"),
            F.coalesce(F.bool_or(ok & F.col("saved_as").isNotNull()), F.lit(False)).alias("saved"),
            F.max(F.when(ok, F.col("total_pages"))).alias("reported_pages"),
            F.min("gte").alias("window_gte"),
            F.min("lte").alias("window_lte"),
        )
    )


def run_windows(pages: DataFrame) -> DataFrame:
    """One row per run: its window and the page count that the API reported."""
    return pages.groupBy(*RUN, "date_parameter").agg(
        F.max("reported_pages").alias("reported_pages"), F.min("window_gte").alias("window_gte"), F.min("window_lte").alias("window_lte")
    )


def run_resume_plan_by_kind(spark: SparkSession, tables: str) -> DataFrame:
    """The pages that each movie or tv run still needs, with the window to ask for."""
    pages = requested_pages(spark, tables)
    numbers = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("reported_pages"))).alias("page")
    wanted = run_windows(pages).where(F.col("reported_pages") >= 1).select(*RUN, "date_parameter", "window_gte", "window_lte", numbers)
    known = pages.select(*RUN, "page", "saved", "last_status", "attempts")
    todo = wanted.join(known, [*RUN, "page"], "left").where(~F.coalesce("saved", F.lit(False)))
    return todo.select(*RUN, "page", "date_parameter", "window_gte", "window_lte", "last_status", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"))


def backfill_release_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Per kind, the unbroken stretches of days that no complete run covers, as windows to fetch.

    Every window opens on its first day and closes after its last. The openings
    and closings are summed per day before they are put in order, so the ordered
    part grows with the calendar and not with the number of runs.
    """
    pages = requested_pages(spark, tables)
    runs = run_windows(pages).withColumns({"first": parse_date("window_gte"), "last": parse_date("window_lte")}).where(F.col("first") <= F.col("last"))
    in_range = pages.where("saved and page >= 1").join(runs.select(*RUN, F.col("reported_pages").alias("n")), list(RUN)).where("page <= n")
    saved = in_range.groupBy(*RUN).agg(F.count("*").alias("saved_pages"))
    missing = F.greatest("reported_pages", F.lit(0)) - F.coalesce("saved_pages", F.lit(0))
    complete = F.col("reported_pages").isNotNull() & (missing == 0)
    runs = runs.join(saved, list(RUN), "left").withColumn("open", F.when(complete, 1).otherwise(0))  # an unfinished run only widens the calendar
    edges = F.explode(F.array(F.struct(F.col("first").alias("day"), F.col("open").alias("change")), F.struct(F.date_add("last", 1).alias("day"), (-F.col("open")).alias("change"))))
    days = runs.select("kind", "date_parameter", edges.alias("edge")).groupBy("kind", "date_parameter", "edge.day").agg(F.sum("edge.change").alias("change"))
    calendar = Window.partitionBy("kind", "date_parameter")
    ordered = calendar.orderBy("day")
    # Days on which nothing changes would cut a stretch in two; the ends of the calendar stay.
    turns = days.withColumns({"begin": F.min("day").over(calendar), "end": F.max("day").over(calendar)}).where("change <> 0 or day = begin or day = end")
    stretches = turns.select("kind", "date_parameter", "day", F.sum("change").over(ordered).alias("covering"), F.lead("day").over(ordered).alias("next"))
    gaps = stretches.where("covering = 0 and next is not null")
    return gaps.select(
        "kind", F.col("day").alias("window_gte"), F.date_sub("next", 1).alias("window_lte"), F.date_diff("next", "day").cast("bigint").alias("days"), "date_parameter"
    )


# Equivalent SQL (DuckDB).

_TV_REQUESTS_SQL = REQUESTS_SQL.replace("page_requests", "tv_page_requests")

_LOGGED_RUNS_SQL = f"""
r AS (
  SELECT 'movie' AS kind, 'primary_release_date' AS date_parameter, run_started_at, requested_at, request_id, page, http_status, total_pages, saved_as,
         release_date_gte AS gte, release_date_lte AS lte FROM {REQUESTS_SQL}
  UNION ALL
  SELECT 'tv', 'first_air_date', run_started_at, requested_at, request_id, page, http_status, total_pages, saved_as, first_air_date_gte, first_air_date_lte FROM {_TV_REQUESTS_SQL}
),
runs AS (
  SELECT kind, date_parameter, run_started_at, max(total_pages) FILTER (WHERE http_status = 200) AS reported, min(gte) AS window_gte, min(lte) AS window_lte
  FROM r GROUP BY ALL
),
saved AS (SELECT DISTINCT kind, run_started_at, page FROM r WHERE http_status = 200 AND saved_as IS NOT NULL)
"""

RESUME_PLAN_SQL = f"""
WITH {_LOGGED_RUNS_SQL},
wanted AS (SELECT * EXCLUDE (reported), unnest(range(1, reported + 1)) AS page FROM runs WHERE reported >= 1),
tried AS (SELECT kind, run_started_at, page, arg_max(http_status, (requested_at, request_id)) AS last_status, count(*) AS attempts FROM r GROUP BY ALL)
SELECT w.kind, w.run_started_at, w.page, w.date_parameter, w.window_gte, w.window_lte, t.last_status, coalesce(t.attempts, 0) AS attempts
FROM wanted w LEFT JOIN tried t USING (kind, run_started_at, page) ANTI JOIN saved s USING (kind, run_started_at, page)
"""

BACKFILL_WINDOWS_SQL = f"""
WITH {_LOGGED_RUNS_SQL},
dated AS (
  SELECT *, CAST(try_strptime(window_gte, '%Y-%m-%d') AS DATE) AS lo, CAST(try_strptime(window_lte, '%Y-%m-%d') AS DATE) AS hi,
         reported IS NOT NULL AND (SELECT count(*) FROM saved s WHERE s.kind = runs.kind AND s.run_started_at = runs.run_started_at AND s.page BETWEEN 1 AND reported) >= reported AS complete
  FROM runs
),
valid AS (SELECT * FROM dated WHERE lo <= hi),
calendar AS (SELECT kind, date_parameter, CAST(unnest(generate_series(min(lo), max(hi), INTERVAL 1 DAY)) AS DATE) AS day FROM valid GROUP BY kind, date_parameter),
uncovered AS (SELECT * FROM calendar c WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.complete AND v.kind = c.kind AND c.day BETWEEN v.lo AND v.hi)),
islands AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY kind ORDER BY day) AS INTEGER) AS island FROM uncovered)
SELECT kind, min(day) AS window_gte, max(day) AS window_lte, count(*) AS days, date_parameter FROM islands GROUP BY kind, date_parameter, island
"""
