"""Run a job from the command line.

    python -m feedreel list
    python -m feedreel run curate_movie_catalog /data/tables --out /data/out/catalog
    python -m feedreel run lookup_title_rows /data/tables --param value="Some Title" --show 20
    python -m feedreel stream stream_curate_catalog /data/landing /data/work --lookup /data/tables
    python -m feedreel stream stream_bad_page_counts /data/landing /data/work --every "1 minute"

``run`` writes the job's result as Parquet to ``--out`` (replacing it) or shows
rows; ``stream`` resumes a streaming job from its work folder and, with
``--every``, keeps it running.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from feedreel.plans import approx, backfill, catalog, history, publish, raw_zone, reports, requests, search, similarity, tagger
from feedreel.session import local_session
from feedreel.streaming import jobs as stream_jobs

MODULES = (catalog, reports, raw_zone, requests, history, publish, approx, similarity, tagger, backfill, search)


def batch_jobs() -> dict:
    """Public job functions taking (spark, tables) first, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables"]:
                found[name] = fn
    return found


def stream_job_names() -> list[str]:
    return [n for n, f in inspect.getmembers(stream_jobs, inspect.isfunction) if n.startswith("stream_") and f.__module__ == stream_jobs.__name__]


def parse_value(value: str):
    """'true'/'false' become booleans and whole numbers ints; anything else stays text."""
    if value.lower() in ("true", "false"):
        return value.lower() == "true"
    if value.lstrip("-").isdigit():
        return int(value)
    return value


def parse_params(items: list[str], job=None) -> dict:
    """Parameters from ``key=value`` items; those that ``job`` declares as text stay text."""
    declared = {k: str(p.annotation) for k, p in inspect.signature(job).parameters.items()} if job else {}
    out = {}
    for item in items:
        key, _, value = item.partition("=")
        out[key] = value if declared.get(key, "").startswith("str") else parse_value(value)
    return out


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="feedreel")
    sub = ap.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("tables")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=0)
    run.add_argument("--param", action="append", default=[])
    run.add_argument("--cores", default="*", help="local cores, or 'cluster' to use the submitted session")
    stream = sub.add_parser("stream")
    stream.add_argument("job")
    stream.add_argument("landing")
    stream.add_argument("work")
    stream.add_argument("--lookup", help="tables folder holding genre_codes (catalog and rollup streams)")
    stream.add_argument("--every", help="keep running, one micro-batch per interval (for example '1 minute')")
    stream.add_argument("--cores", default="*")
    args = ap.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(batch_jobs())))
        print("\n".join(stream_job_names()))
        return
    # "--cores cluster" takes the session spark-submit configured (master, checkpoint dir).
    spark = SparkSession.builder.getOrCreate() if args.cores == "cluster" else local_session(cores=args.cores)
    if args.command == "run":
        job = batch_jobs()[args.job]
        df = job(spark, args.tables, **parse_params(args.param, job))
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        if args.show or not args.out:
            df.show(args.show or 20, truncate=False)
        return
    fn = getattr(stream_jobs, args.job)
    trigger = {"processingTime": args.every} if args.every else None
    if "dim" in inspect.signature(fn).parameters:
        out = fn(spark, args.landing, catalog.genre_codes(spark, args.lookup), args.work, trigger=trigger)
    else:
        out = fn(spark, args.landing, args.work, trigger=trigger)
    if trigger is None:
        out.show(20, truncate=False)
        return
    for q in out:
        q.awaitTermination()


if __name__ == "__main__":
    main()
