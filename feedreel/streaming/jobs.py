"""Streaming jobs over landing folders, restartable from their checkpoints.

Each job takes the folder the objects land in and a work folder holding its
checkpoints, state logs and outputs. By default a job runs its streaming
queries until the files present at start are consumed, then returns its
report; calling it again with the same work folder resumes from the
checkpoints and only reads files that arrived since. With a processing-time
``trigger`` (for example ``{"processingTime": "1 minute"}``) the queries keep
running and are returned instead; the matching ``*_report`` function reads the
current state at any time. Results do not depend on how files fall into
micro-batches or where a run was stopped.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedreel.functions.columns import fetch_time, utc_date, utc_floor, utc_hour
from feedreel.operators.clean import curate_records
from feedreel.operators.enrich import decode_codes, label_text
from feedreel.operators.reports import order_by_count, rollup_counts
from feedreel.operators.reshape import page_records
from feedreel.presets import MOVIE
from feedreel.sources.pages import ERROR_BODY, NOT_JSON, WRONG_SHAPE, classify_bodies, parse_pages
from feedreel.streaming.state import append_once, keyed_state, landing_stream, read_upsert_log, run_all, runs_to_end

ORDER_KEY = ("fetched_at", "page", "position", "file_name")
LATE_AFTER_HOURS = 24
BAD_COUNTS = ("objects", "bad", "not_json", "error_body", "wrong_shape")


def _source(spark: SparkSession, folder: str, files_per_batch: int | None, schema=None) -> DataFrame:
    """The landing folder as a stream; without a schema it is read from the files
    already there (give one when the folder may start empty)."""
    if schema is None:
        schema = spark.read.parquet(folder).schema
    return landing_stream(spark, folder, schema, files_per_batch)


def _finish(queries, trigger, report):
    if not runs_to_end(trigger):
        return queries
    run_all(queries)
    return report()


def stream_curate_catalog(spark: SparkSession, pages_folder: str, dim: DataFrame, work: str, files_per_batch: int | None = None, schema=None, trigger=None):
    """Keep the curated movie catalog current as page files land.

    State: the best copy per id under the fetch order (a late file with an
    older fetch time never wins; a replayed file changes nothing). Each batch
    curates only the ids it changed and logs them.
    """
    fields = [f for f in MOVIE.record.fieldNames() if f != "id"]
    recs = page_records(_source(spark, pages_folder, files_per_batch, schema).select("file_name", "page", "results"), MOVIE.record.fieldNames())
    best = F.max(F.struct(*ORDER_KEY, F.struct(*fields).alias("rec"))).alias("best")

    def curate(changed: DataFrame) -> DataFrame:
        flat = changed.select("id", *[F.col(f"best.rec.{f}").alias(f) for f in fields])
        return curate_records(flat, dim, MOVIE)

    q = keyed_state(recs, ["id"], [best], f"{work}/catalog-log", f"{work}/checkpoints/catalog", "curate_catalog", transform=curate, trigger=trigger)
    return _finish([q], trigger, lambda: curate_catalog_report(spark, work))


def curate_catalog_report(spark: SparkSession, work: str) -> DataFrame:
    return read_upsert_log(spark, f"{work}/catalog-log", ["id"]).select(*MOVIE.output)


def stream_genre_rollup(spark: SparkSession, pages_folder: str, dim: DataFrame, work: str, files_per_batch: int | None = None, schema=None, trigger=None):
    """The genre rollup kept current as files land: per id the genre string of its
    best copy is state; the rollup is counted over that state."""
    recs = page_records(_source(spark, pages_folder, files_per_batch, schema).select("file_name", "page", "results"), ["id", "genre_ids"])
    best = F.max(F.struct(*ORDER_KEY, F.col("genre_ids"))).alias("best")

    def genre(changed: DataFrame) -> DataFrame:
        named = decode_codes(changed.select("id", "best.genre_ids"), "genre_ids", dim, "id")
        return named.select("id", label_text(F.col("labels")).alias("genre"))

    q = keyed_state(recs, ["id"], [best], f"{work}/genre-log", f"{work}/checkpoints/genre", "genre_rollup", transform=genre, trigger=trigger)
    return _finish([q], trigger, lambda: genre_rollup_report(spark, work))


def genre_rollup_report(spark: SparkSession, work: str) -> DataFrame:
    state = read_upsert_log(spark, f"{work}/genre-log", ["id"])
    return order_by_count(rollup_counts(state.select("genre"), ["genre"]))


def stream_bad_page_counts(spark: SparkSession, objects_folder: str, work: str, files_per_batch: int | None = None, schema=None, trigger=None):
    """Objects and unusable objects per kind and landing hour, counted as objects arrive.

    Exact repeats (same name and landing time) are dropped before the counts are
    updated. One state row for each object keeps this right however late it comes.
    """
    src = _source(spark, objects_folder, files_per_batch, schema).select("file_name", "landed_at", "kind", "body")
    rows = (
        classify_bodies(src)
        .select("file_name", "landed_at", "kind", "reason")
        .dropDuplicates(["file_name", "landed_at"])
    )
    aggs = [
        F.count("*").alias("objects"),
        F.count_if(F.col("reason").isNotNull()).alias("bad"),
        F.count_if(F.col("reason") == NOT_JSON).alias("not_json"),
        F.count_if(F.col("reason") == ERROR_BODY).alias("error_body"),
        F.count_if(F.col("reason") == WRONG_SHAPE).alias("wrong_shape"),
    ]
    q = keyed_state(rows, ["kind", utc_hour("landed_at").alias("landed_hour")], aggs, f"{work}/bad-log", f"{work}/checkpoints/bad", "bad_pages", trigger=trigger)
    return _finish([q], trigger, lambda: bad_page_counts_report(spark, work))


def bad_page_counts_report(spark: SparkSession, work: str) -> DataFrame:
    return read_upsert_log(spark, f"{work}/bad-log", ["kind", "landed_hour"]).select("kind", "landed_hour", *BAD_COUNTS)


def stream_new_ids_by_hour(spark: SparkSession, pages_folder: str, work: str, files_per_batch: int | None = None, schema=None, trigger=None):
    """Never-seen ids per landing hour: the first landing time of each id is
    state; files per hour are counted after a streaming deduplication by name."""
    src = _source(spark, pages_folder, files_per_batch, schema)
    ids = src.select("landed_at", F.explode("results").alias("r")).where(F.col("r").isNotNull() & F.col("r.id").isNotNull()).select(F.col("r.id").alias("id"), "landed_at")
    first = keyed_state(ids, ["id"], [F.min("landed_at").alias("first_landed")], f"{work}/first-log", f"{work}/checkpoints/first", "first_landing", trigger=trigger)
    files = src.select("file_name", "landed_at").dropDuplicates(["file_name"])
    per_hour = keyed_state(
        files, [utc_hour("landed_at").alias("landed_hour")], [F.count("*").alias("files")], f"{work}/files-log", f"{work}/checkpoints/files", "files_per_hour", trigger=trigger
    )
    return _finish([first, per_hour], trigger, lambda: new_ids_by_hour_report(spark, work))


def new_ids_by_hour_report(spark: SparkSession, work: str) -> DataFrame:
    new = read_upsert_log(spark, f"{work}/first-log", ["id"]).groupBy(utc_hour("first_landed").alias("landed_hour")).agg(F.count("*").alias("new_ids"))
    counts = read_upsert_log(spark, f"{work}/files-log", ["landed_hour"])
    return new.join(counts, "landed_hour", "left").select("landed_hour", "new_ids", "files")


def stream_daily_fetch_counts(spark: SparkSession, pages_folder: str, work: str, files_per_batch: int | None = None, schema=None, trigger=None):
    """Per UTC fetch date: on-time files, their records and distinct ids, and late files.

    A file is late when it landed more than 24 hours after its fetch time; late
    files are appended once to ``work/late-files`` and only counted.
    """
    src = _source(spark, pages_folder, files_per_batch, schema)
    files = src.select(
        "file_name",
        "landed_at",
        fetch_time("file_name").alias("fetched_at"),
        F.when(F.col("results").isNotNull(), F.size(F.filter("results", lambda r: r.isNotNull()))).alias("n"),
        F.filter(F.transform("results", lambda r: r["id"]), lambda x: x.isNotNull()).alias("ids"),
    ).withColumns(
        {
            "fetch_date": utc_date("fetched_at"),
            "late": F.unix_micros("landed_at") - F.unix_micros("fetched_at") > F.lit(LATE_AFTER_HOURS * 3_600_000_000),
        }
    ).where(F.col("fetch_date").isNotNull())
    once = files.dropDuplicates(["file_name"])
    daily = keyed_state(
        once,
        ["fetch_date"],
        [
            F.count_if(~F.col("late")).alias("files"),
            F.sum(F.when(~F.col("late"), F.coalesce("n", F.lit(0))).otherwise(0)).cast("bigint").alias("records"),
            F.count_if(F.col("late")).alias("late_files"),
        ],
        f"{work}/daily-log",
        f"{work}/checkpoints/daily",
        "daily_files",
        trigger=trigger,
    )
    ids = files.where(~F.col("late")).select("fetch_date", F.explode("ids").alias("id"))
    day_ids = keyed_state(ids, ["fetch_date", "id"], [F.count("*").alias("_seen")], f"{work}/ids-log", f"{work}/checkpoints/ids", "daily_ids", trigger=trigger)
    late = append_once(
        files.where(F.col("late")).select("file_name", "landed_at", "fetched_at", "fetch_date"), ["file_name"], f"{work}/late-files", f"{work}/checkpoints/late", "late_files", trigger=trigger
    )
    return _finish([daily, day_ids, late], trigger, lambda: daily_fetch_counts_report(spark, work))


def daily_fetch_counts_report(spark: SparkSession, work: str) -> DataFrame:
    distinct_ids = read_upsert_log(spark, f"{work}/ids-log", ["fetch_date", "id"]).groupBy("fetch_date").agg(F.count("*").alias("distinct_ids"))
    d = read_upsert_log(spark, f"{work}/daily-log", ["fetch_date"]).join(distinct_ids, "fetch_date", "left")
    return d.select("fetch_date", "files", "records", F.coalesce("distinct_ids", F.lit(0)).cast("bigint").alias("distinct_ids"), "late_files")


def stream_dedupe_landed_objects(spark: SparkSession, objects_folder: str, work: str, files_per_batch: int | None = None, schema=None, trigger=None):
    """The exactly-once landing table: each object name written once, with its
    first landing time and how many times it was listed."""
    src = _source(spark, objects_folder, files_per_batch, schema).select("file_name", "kind", "landed_at", "size_bytes", "body")
    table = append_once(src.select("file_name", "kind", "size_bytes", "body"), ["file_name"], f"{work}/landing-table", f"{work}/checkpoints/landing", "landing", trigger=trigger)
    stats = keyed_state(
        src, ["file_name"], [F.min("landed_at").alias("first_landed_at"), F.count("*").alias("copies")], f"{work}/copies-log", f"{work}/checkpoints/copies", "copies", trigger=trigger
    )
    return _finish([table, stats], trigger, lambda: dedupe_landed_objects_report(spark, work))


def dedupe_landed_objects_report(spark: SparkSession, work: str) -> DataFrame:
    landed = spark.read.schema("file_name string, kind string, size_bytes bigint, body string").parquet(f"{work}/landing-table")
    s = read_upsert_log(spark, f"{work}/copies-log", ["file_name"])
    return landed.join(s, "file_name").select("file_name", "kind", "first_landed_at", "copies", "size_bytes", "body")


def stream_request_error_windows(spark: SparkSession, requests_folder: str, work: str, files_per_batch: int | None = None, minutes: int = 10, schema=None, trigger=None):
    """Tumbling windows (aligned to the UTC hour) of requests, failures and throttling.

    Repeated request ids are dropped before the windows are updated, in whatever
    order the log arrives.
    """
    src = _source(spark, requests_folder, files_per_batch, schema).dropDuplicates(["request_id"])
    aggs = [
        F.count("*").alias("requests"),
        F.count_if(F.col("http_status") != 200).alias("failed"),
        F.count_if(F.col("http_status") == 429).alias("throttled"),
        F.max("elapsed_ms").alias("max_elapsed_ms"),
    ]
    key = utc_floor("requested_at", minutes * 60_000_000).alias("window_start")
    q = keyed_state(src, [key], aggs, f"{work}/windows-log", f"{work}/checkpoints/windows", "request_windows", trigger=trigger)
    return _finish([q], trigger, lambda: request_error_windows_report(spark, work))


def request_error_windows_report(spark: SparkSession, work: str) -> DataFrame:
    return read_upsert_log(spark, f"{work}/windows-log", ["window_start"]).select("window_start", "requests", "failed", "throttled", "max_elapsed_ms")


def stream_late_landings(spark: SparkSession, request_folders: Sequence[str], file_folders: Sequence[str], work: str, files_per_batch: int | None = None, trigger=None):
    """Saved responses whose file landed over a day after the request, or never.

    Request logs and landed files run into one stream with one state row per file
    name, its earliest request and first landing, so it doesn't matter which of them
    arrives first.
    """
    # The earliest request is the smallest struct; one without a time comes last.
    request = F.struct(F.col("requested_at").isNull().alias("undated"), "requested_at", "request_id", "kind", "run_started_at")
    asked = [_source(spark, f, files_per_batch).select(F.col("saved_as").alias("file_name"), request.alias("request"), F.lit(None).cast("timestamp").alias("landed_at")) for f in request_folders]
    landed = [_source(spark, f, files_per_batch).select("file_name", F.lit(None).cast(asked[0].schema["request"].dataType).alias("request"), "landed_at") for f in file_folders]
    rows = reduce(DataFrame.unionByName, asked + landed).where(F.col("file_name").isNotNull())
    aggs = [F.min("request").alias("request"), F.min("landed_at").alias("landed_at")]
    q = keyed_state(rows, ["file_name"], aggs, f"{work}/landings-log", f"{work}/checkpoints/landings", "late_landings", trigger=trigger)
    return _finish([q], trigger, lambda: late_landings_report(spark, work))


def late_landings_report(spark: SparkSession, work: str) -> DataFrame:
    waited = F.unix_micros("landed_at") - F.unix_micros("request.requested_at")
    late = F.col("landed_at").isNull() | (waited > LATE_AFTER_HOURS * 3_600_000_000)
    state = read_upsert_log(spark, f"{work}/landings-log", ["file_name"]).where(F.col("request").isNotNull() & late)
    return state.select("file_name", "request.kind", "request.run_started_at", "request.requested_at", "landed_at")


def stream_curate_raw(spark: SparkSession, objects_folder: str, dim: DataFrame, work: str, preset=MOVIE, files_per_batch: int | None = None, schema=None, trigger=None):
    """Keep a preset's curated table current from raw landed objects (text bodies).

    Each arriving body is parsed once; usable pages of the preset's kind feed
    the same best-copy-per-id state as :func:`stream_curate_catalog`, and each
    batch curates only the ids it changed.
    """
    fields = [f for f in preset.record.fieldNames() if f != preset.key]
    pages = parse_pages(_source(spark, objects_folder, files_per_batch, schema), preset, keep=("file_name",))
    recs = page_records(pages.select("file_name", "page", "results"), preset.record.fieldNames())
    best = F.max(F.struct(*ORDER_KEY, F.struct(*fields).alias("rec"))).alias("best")

    def curate(changed: DataFrame) -> DataFrame:
        flat = changed.select(preset.key, *[F.col(f"best.rec.{f}").alias(f) for f in fields])
        return curate_records(flat, dim, preset)

    q = keyed_state(recs, [preset.key], [best], f"{work}/{preset.kind}-log", f"{work}/checkpoints/{preset.kind}", f"curate_raw_{preset.kind}", transform=curate, trigger=trigger)
    return _finish([q], trigger, lambda: curate_raw_report(spark, work, preset))


def curate_raw_report(spark: SparkSession, work: str, preset=MOVIE) -> DataFrame:
    return read_upsert_log(spark, f"{work}/{preset.kind}-log", [preset.key]).select(*preset.output)
