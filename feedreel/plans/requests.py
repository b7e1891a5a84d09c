"""Jobs over the ingestion request log: run completeness, refetch plans, API
health, window coverage and reconciliation of saved files with landed ones.

``page_requests`` has one row per API request; repeated log lines share a
``request_id`` and are collapsed first. A run is the set of requests sharing
``run_started_at``. Every job aggregates per run or per page of a run after that
one hash-partitioned collapse, so a run of any size is pre-aggregated map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedreel.functions.columns import parse_date, utc_date, utc_floor
from feedreel.plans.catalog import movie_pages
from feedreel.sources.tables import read_table

OK = 200


def requests(spark: SparkSession, tables: str, where: Column | None = None) -> DataFrame:
    """The request log with repeated log lines (same ``request_id``) collapsed.

    Repeated lines are identical copies, so a row filter may run before the
    collapse; passing it as ``where`` lets it reach the Parquet scan.
    """
    log = read_table(spark, tables, "page_requests")
    if where is not None:
        log = log.where(where)
    return log.dropDuplicates(["request_id"])


def _saved() -> Column:
    return (F.col("http_status") == OK) & F.col("saved_as").isNotNull()


def page_status(reqs: DataFrame) -> DataFrame:
    """One row per run and requested page, with what the run learnt about it."""
    latest = F.struct(F.col("requested_at"), F.col("request_id"))
    return reqs.groupBy("run_started_at", "page").agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("http_status") != OK).alias("failures"),
        F.bool_or(_saved()).alias("saved"),
        F.bool_or(F.col("http_status") == OK).alias("ok"),
        F.max(F.when(F.col("http_status") == OK, F.col("total_pages"))).alias("reported"),
        F.max_by("http_status", latest).alias("last_status"),
        F.min("release_date_gte").alias("gte"),
        F.min("release_date_lte").alias("lte"),
    )


def run_pages(reqs: DataFrame) -> DataFrame:
    """Page rows of each run with the run's reported page count and window beside them."""
    run = Window.partitionBy("run_started_at")
    return page_status(reqs).withColumns(
        {
            "reported_pages": F.max("reported").over(run),
            "release_date_gte": F.min("gte").over(run),
            "release_date_lte": F.min("lte").over(run),
        }
    )


def run_completeness_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per run: pages the API reported versus pages saved, requests, failures, and
    whether the run closed with its one-past-the-end request."""
    p = run_pages(requests(spark, tables))
    in_range = (F.col("page") >= 1) & (F.col("page") <= F.col("reported_pages"))
    agg = p.groupBy("run_started_at").agg(
        F.first("release_date_gte").alias("release_date_gte"),
        F.first("release_date_lte").alias("release_date_lte"),
        F.first("reported_pages").alias("reported_pages"),
        F.count_if(F.col("saved") & in_range).alias("saved_pages"),
        F.sum("attempts").alias("requests"),
        F.sum("failures").alias("failed"),
        F.coalesce(F.bool_or(F.col("ok") & (F.col("page") == F.col("reported_pages") + 1)), F.lit(False)).alias("closed"),
    )
    return agg.select(
        "run_started_at",
        "release_date_gte",
        "release_date_lte",
        "reported_pages",
        "saved_pages",
        (F.col("reported_pages") - F.col("saved_pages")).alias("missing_pages"),
        "requests",
        "failed",
        "closed",
    )


def pages_to_refetch(spark: SparkSession, tables: str) -> DataFrame:
    """Per run, every page from 1 to the reported count that was never saved, with
    its last status and attempts: the resume point of a stopped run."""
    p = run_pages(requests(spark, tables))
    runs = p.where(F.col("reported_pages") >= 1).groupBy("run_started_at").agg(
        F.first("reported_pages").alias("reported_pages"),
        F.first("release_date_gte").alias("release_date_gte"),
        F.first("release_date_lte").alias("release_date_lte"),
    )
    wanted = runs.select(
        "run_started_at", "release_date_gte", "release_date_lte", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("reported_pages"))).alias("page")
    )
    known = p.select("run_started_at", "page", "saved", "last_status", "attempts")
    todo = wanted.join(known, ["run_started_at", "page"], "left").where(~F.coalesce(F.col("saved"), F.lit(False)))
    return todo.select(
        "run_started_at", "page", "release_date_gte", "release_date_lte", "last_status", F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts")
    )


def request_error_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Requests per UTC day and HTTP status, with their share of the day."""
    r = requests(spark, tables).select(utc_date("requested_at").alias("request_date"), "http_status")
    counts = r.groupBy("request_date", "http_status").agg(F.count("*").alias("requests"))
    day = F.sum("requests").over(Window.partitionBy("request_date"))
    return counts.select("request_date", "http_status", "requests", (F.col("requests") / day).alias("share"))


def request_latency_quantiles(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily response-time percentiles (rank error about 1/accuracy of n),
    from mergeable per-partition sketches; n is exact."""
    r = requests(spark, tables).select(utc_date("requested_at").alias("request_date"), "elapsed_ms")
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], accuracy)
    agg = r.groupBy("request_date").agg(F.count("*").alias("n"), q.alias("q"))
    return agg.select("request_date", "n", *[F.col("q")[i].cast("int").alias(name) for i, name in enumerate(("p50", "p95", "p99"))])


def fetch_window_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per release day, how many runs asked for it and how many of them saved a page.

    A run's window is bounded by the request parameters, so exploding it into
    days is bounded per run.
    """
    r = requests(spark, tables)
    runs = r.groupBy("run_started_at").agg(
        F.min("release_date_gte").alias("gte"), F.min("release_date_lte").alias("lte"), F.bool_or(_saved()).alias("saved")
    )
    # A window that ends before it starts holds no day; sequence() would count it backwards.
    span = F.when(parse_date("gte") <= parse_date("lte"), F.sequence(parse_date("gte"), parse_date("lte")))
    days = runs.select(F.explode(span).alias("release_day"), "saved")
    return days.groupBy("release_day").agg(F.count("*").alias("runs"), F.count_if("saved").alias("saved_runs"))


def reconcile_files_with_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Landed files against saved responses: in both, only landed, or only logged."""
    files = movie_pages(spark, tables).select("file_name").distinct().withColumn("_file", F.lit(True))
    saved = (
        requests(spark, tables, F.col("saved_as").isNotNull())
        .groupBy(F.col("saved_as").alias("file_name"))
        .agg(F.max_by("http_status", F.struct("requested_at", "request_id")).alias("http_status"), F.lit(True).alias("_req"))
    )
    both = files.join(saved, "file_name", "full")
    status = F.when(F.col("_file") & F.col("_req"), "both").when(F.col("_file"), "file_only").otherwise("request_only")
    return both.select("file_name", status.alias("status"), "http_status")


def run_files(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct landed movie files of each run (files named by its saved responses).

    Each file is cut down to its small facts (page, promised total, record
    count, ids) where it is read, so the join and the collapse of repeated
    listings shuffle ids, never page text.
    """
    saved = requests(spark, tables, F.col("saved_as").isNotNull()).select("run_started_at", F.col("saved_as").alias("file_name")).distinct()
    recs = F.filter("results", lambda r: r.isNotNull())
    files = movie_pages(spark, tables).select(
        "file_name",
        "page",
        "total_results",
        F.when(F.col("results").isNull(), 0).otherwise(F.size(recs)).cast("bigint").alias("n"),
        F.filter(F.transform(recs, lambda r: r["id"]), lambda x: x.isNotNull()).alias("ids"),
    ).dropDuplicates(["file_name"])
    return saved.join(files, "file_name")


def lost_results_by_run(spark: SparkSession, tables: str) -> DataFrame:
    """Per run: results the API promised against distinct titles its saved pages hold."""
    f = run_files(spark, tables)
    runs = f.groupBy("run_started_at").agg(F.max("total_results").alias("total_results"), F.sum("n").cast("bigint").alias("records"))
    ids = f.select("run_started_at", F.explode("ids").alias("id")).distinct()
    distinct_ids = ids.groupBy("run_started_at").agg(F.count("*").alias("distinct_ids"))
    out = runs.join(distinct_ids, "run_started_at", "left").withColumn("distinct_ids", F.coalesce("distinct_ids", F.lit(0)).cast("bigint"))
    return out.select("run_started_at", "total_results", "records", "distinct_ids", (F.col("total_results") - F.col("distinct_ids")).alias("missing"))


def pagination_drift_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Ids found on two or more page numbers within one run's saved files."""
    f = run_files(spark, tables).where(F.col("page").isNotNull())
    ids = f.select("run_started_at", "page", F.explode("ids").alias("id"))
    per_id = ids.groupBy("run_started_at", "id").agg(
        F.size(F.collect_set("page")).cast("bigint").alias("pages"), F.min("page").alias("first_page"), F.max("page").alias("last_page")
    )
    return per_id.where(F.col("pages") >= 2)


def request_windows(reqs: DataFrame, minutes: int = 10) -> DataFrame:
    """Tumbling windows aligned to the UTC hour over collapsed requests."""
    w = reqs.withColumn("window_start", utc_floor("requested_at", minutes * 60_000_000))
    return w.groupBy("window_start").agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("http_status") != OK).alias("failed"),
        F.count_if(F.col("http_status") == 429).alias("throttled"),
        F.max("elapsed_ms").alias("max_elapsed_ms"),
    )


# Equivalent SQL (DuckDB).

# Timestamps are compared and returned as naive UTC, whatever the DuckDB session zone.
REQUESTS_SQL = (
    "(SELECT DISTINCT ON (request_id) * REPLACE (timezone('UTC', run_started_at) AS run_started_at, timezone('UTC', requested_at) AS requested_at)"
    " FROM page_requests ORDER BY request_id)"
)

_RUNS_SQL = f"""
runs AS (
  SELECT run_started_at, min(release_date_gte) AS release_date_gte, min(release_date_lte) AS release_date_lte,
         max(total_pages) FILTER (WHERE http_status = 200) AS reported_pages
  FROM {REQUESTS_SQL} GROUP BY 1
),
saved AS (SELECT DISTINCT run_started_at, page FROM {REQUESTS_SQL} WHERE http_status = 200 AND saved_as IS NOT NULL)
"""

RUN_COMPLETENESS_SQL = f"""
WITH {_RUNS_SQL}
SELECT r.run_started_at, r.release_date_gte, r.release_date_lte, r.reported_pages,
       (SELECT count(*) FROM saved s WHERE s.run_started_at = r.run_started_at AND s.page BETWEEN 1 AND r.reported_pages) AS saved_pages,
       r.reported_pages - (SELECT count(*) FROM saved s WHERE s.run_started_at = r.run_started_at AND s.page BETWEEN 1 AND r.reported_pages) AS missing_pages,
       (SELECT count(*) FROM {REQUESTS_SQL} q WHERE q.run_started_at = r.run_started_at) AS requests,
       (SELECT count(*) FROM {REQUESTS_SQL} q WHERE q.run_started_at = r.run_started_at AND q.http_status <> 200) AS failed,
       EXISTS (SELECT 1 FROM {REQUESTS_SQL} q WHERE q.run_started_at = r.run_started_at AND q.http_status = 200 AND q.page = r.reported_pages + 1) AS closed
FROM runs r
"""

PAGES_TO_REFETCH_SQL = f"""
WITH {_RUNS_SQL},
wanted AS (SELECT run_started_at, release_date_gte, release_date_lte, unnest(range(1, reported_pages + 1)) AS page FROM runs WHERE reported_pages IS NOT NULL)
SELECT w.run_started_at, w.page, w.release_date_gte, w.release_date_lte,
       (SELECT q.http_status FROM {REQUESTS_SQL} q WHERE q.run_started_at = w.run_started_at AND q.page = w.page ORDER BY q.requested_at DESC, q.request_id DESC LIMIT 1) AS last_status,
       (SELECT count(*) FROM {REQUESTS_SQL} q WHERE q.run_started_at = w.run_started_at AND q.page = w.page) AS attempts
FROM wanted w
WHERE NOT EXISTS (SELECT 1 FROM saved s WHERE s.run_started_at = w.run_started_at AND s.page = w.page)
"""

ERROR_RATES_SQL = f"""
SELECT CAST(requested_at AS DATE) AS request_date, http_status, count(*) AS requests,
       count(*) / sum(count(*)) OVER (PARTITION BY CAST(requested_at AS DATE)) AS share
FROM {REQUESTS_SQL} GROUP BY 1, 2
"""

WINDOW_COVERAGE_SQL = f"""
WITH {_RUNS_SQL},
ok AS (SELECT run_started_at, bool_or(http_status = 200 AND saved_as IS NOT NULL) AS saved FROM {REQUESTS_SQL} GROUP BY 1),
days AS (
  SELECT r.run_started_at, unnest(range(CAST(r.release_date_gte AS DATE), CAST(r.release_date_lte AS DATE) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS d
  FROM runs r
  WHERE regexp_full_match(r.release_date_gte, '\\d{{4}}-\\d{{2}}-\\d{{2}}') AND regexp_full_match(r.release_date_lte, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
)
SELECT CAST(d AS DATE) AS release_day, count(*) AS runs, count(*) FILTER (WHERE ok.saved) AS saved_runs
FROM days JOIN ok USING (run_started_at) GROUP BY 1
"""

RECONCILE_SQL = f"""
WITH f AS (SELECT DISTINCT file_name FROM movie_pages),
s AS (SELECT saved_as AS file_name, arg_max(http_status, (requested_at, request_id)) AS http_status
      FROM {REQUESTS_SQL} WHERE saved_as IS NOT NULL GROUP BY 1)
SELECT coalesce(f.file_name, s.file_name) AS file_name,
       CASE WHEN f.file_name IS NOT NULL AND s.file_name IS NOT NULL THEN 'both' WHEN f.file_name IS NOT NULL THEN 'file_only' ELSE 'request_only' END AS status,
       s.http_status
FROM f FULL JOIN s ON f.file_name = s.file_name
"""

_RUN_FILES_SQL = f"""
rf AS (
  SELECT DISTINCT q.run_started_at, p.file_name FROM {REQUESTS_SQL} q JOIN (SELECT DISTINCT file_name FROM movie_pages) p ON p.file_name = q.saved_as
),
files AS (SELECT DISTINCT ON (file_name) file_name, page, total_results, results FROM movie_pages ORDER BY file_name)
"""

LOST_RESULTS_SQL = f"""
WITH {_RUN_FILES_SQL},
recs AS (SELECT rf.run_started_at, f.file_name, f.total_results, unnest(f.results) AS r FROM rf JOIN files f USING (file_name))
SELECT run_started_at, max(total_results) AS total_results,
       (SELECT count(*) FROM recs x WHERE x.run_started_at = g.run_started_at AND x.r IS NOT NULL) AS records,
       (SELECT count(DISTINCT x.r.id) FROM recs x WHERE x.run_started_at = g.run_started_at) AS distinct_ids,
       max(total_results) - (SELECT count(DISTINCT x.r.id) FROM recs x WHERE x.run_started_at = g.run_started_at) AS missing
FROM (SELECT rf.run_started_at, f.total_results FROM rf JOIN files f USING (file_name)) g
GROUP BY run_started_at
"""

DRIFT_IDS_SQL = f"""
WITH {_RUN_FILES_SQL},
recs AS (SELECT rf.run_started_at, f.page, unnest(f.results) AS r FROM rf JOIN files f USING (file_name))
SELECT run_started_at, r.id AS id, count(DISTINCT page) AS pages, min(page) AS first_page, max(page) AS last_page
FROM recs WHERE r IS NOT NULL AND r.id IS NOT NULL AND page IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT page) >= 2
"""

REQUEST_WINDOWS_SQL = f"""
SELECT time_bucket(INTERVAL 10 MINUTE, requested_at) AS window_start, count(*) AS requests,
       count(*) FILTER (WHERE http_status <> 200) AS failed, count(*) FILTER (WHERE http_status = 429) AS throttled,
       max(elapsed_ms) AS max_elapsed_ms
FROM {REQUESTS_SQL} GROUP BY 1
"""
