"""Paged discovery API as a Spark data source.

``spark.read.format("discover")`` fetches every page of one discovery query on
the executors. The page count is fixed once per run (from the ``total_pages``
option, else from page 1, fetched once on the driver), or a ``pages`` option
(a JSON list) names exactly the pages to fetch, as when a run resumes; the pages are split
into partitions of ``pages_per_partition`` pages, and each task fetches its
pages with a timeout and bounded retries with backoff. Each row is one
response: ``kind, page, fetched_at, http_status, attempts, elapsed_ms, body``
with the body kept as the exact text returned.

The bearer token is read from the environment variable named by ``token_env``
on whichever machine makes the request, never from an option.

At most ``max_concurrency`` tasks ask at a time, each for one page after the
other. A run whose first page can't be read fails instead of returning no rows.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterable, Iterator
from email.utils import parsedate_to_datetime

import pyarrow as pa
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "kind string, page bigint, fetched_at timestamp, http_status int, attempts int, elapsed_ms int, body string"
COLUMNS = pa.schema(
    {"kind": pa.string(), "page": pa.int64(), "fetched_at": pa.timestamp("us", "UTC"), "http_status": pa.int32(), "attempts": pa.int32(), "elapsed_ms": pa.int32(), "body": pa.string()}
)
BATCH_CHARS = 4 * 1024**2
RETRY_STATUSES = (429, 500, 502, 503, 504)


# Per kind, the request parameters that take the window of days.
WINDOW_PARAMS = {"movie": ("primary_release_date", "air_date"), "tv": ("first_air_date", "air_date")}


def discover_params(kind="movie", language="pt-BR", with_original_language="en", gte=None, lte=None, include_adult=False, include_video=False, sort_by="") -> dict:
    """Request parameters of a discovery query over a window of release or first air dates."""
    p = {
        "language": language,
        "sort_by": sort_by,
        "include_adult": str(bool(include_adult)).lower(),
        "include_video": str(bool(include_video)).lower(),
        "with_original_language": with_original_language,
    }
    if gte:
        p.update({f"{name}.gte": gte for name in WINDOW_PARAMS[kind]})
    if lte:
        p.update({f"{name}.lte": lte for name in WINDOW_PARAMS[kind]})
    return {k: v for k, v in p.items() if v is not None}


def trailing_window(as_of: dt.date, days: int) -> tuple[str, str]:
    """(gte, lte) of the trailing window of ``days`` days ending on ``as_of``, both included."""
    return (as_of - dt.timedelta(days=days)).isoformat(), as_of.isoformat()


class Transport:
    wait = 0.0
    """Seconds that the API asked to wait in its last answer."""

    def get(self, page: int) -> tuple[int, str]:
        raise NotImplementedError


def seconds_to_wait(header: str | None, now: dt.datetime) -> float:
    """A Retry-After header, a number of seconds or a date, as seconds from now; 0 if it says neither."""
    try:
        return max(0.0, float(header))
    except (TypeError, ValueError):
        pass
    try:
        return max(0.0, (parsedate_to_datetime(header) - now).total_seconds())
    except (TypeError, ValueError):
        return 0.0


class HttpTransport(Transport):
    def __init__(self, base_url: str, kind: str, params: dict, token_env: str, timeout: float):
        self.url = f"{base_url.rstrip('/')}/discover/{kind}"
        self.params = params
        self.token_env = token_env
        self.timeout = timeout

    def get(self, page: int) -> tuple[int, str]:
        query = urllib.parse.urlencode({**self.params, "page": page})
        req = urllib.request.Request(f"{self.url}?{query}", headers={"accept": "application/json"})
        token = os.environ.get(self.token_env, "")
        if token:
            req.add_header("Authorization", f"Bearer {token}")
        self.wait = 0.0
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            self.wait = seconds_to_wait(err.headers.get("Retry-After"), dt.datetime.now(dt.timezone.utc))
            return err.code, err.read().decode("utf-8", errors="replace")


def fetch_with_stats(transport: Transport, page: int, retries: int, backoff: float) -> tuple[int, str, int, int]:
    """One page, retried on network errors and throttling or server errors, never before the time that the API named.

    Returns (status, body, attempts, elapsed milliseconds of the last attempt).
    """
    status, body, elapsed = 0, "", 0
    for attempt in range(retries + 1):
        started = time.perf_counter()
        try:
            status, body = transport.get(page)
        except (urllib.error.URLError, TimeoutError, OSError) as err:
            status, body = 0, json.dumps({"success": False, "status_code": 0, "status_message": str(err)})
        elapsed = int((time.perf_counter() - started) * 1000)
        if status not in RETRY_STATUSES and status != 0:
            return status, body, attempt + 1, elapsed
        if attempt < retries:
            time.sleep(max(backoff * (2**attempt), transport.wait))
    return status, body, retries + 1, elapsed


def fetch(transport: Transport, page: int, retries: int, backoff: float) -> tuple[int, str]:
    """One page's final (status, body), retried as :func:`fetch_with_stats` does."""
    status, body, _, _ = fetch_with_stats(transport, page, retries, backoff)
    return status, body


def in_batches(rows: Iterable[tuple], columns: pa.Schema = COLUMNS) -> Iterator[pa.RecordBatch]:
    """The rows in Arrow batches whose bodies, the last column, hold about ``BATCH_CHARS``.

    Single rows would be gathered by their number, however large the bodies are.
    """

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(values, c.type) for values, c in zip(zip(*waiting), columns, strict=True)], schema=columns)

    waiting, size = [], 0
    for row in rows:
        waiting.append(row)
        size += len(row[-1])
        if size >= BATCH_CHARS:
            yield batch()
            waiting, size = [], 0
    if waiting:
        yield batch()


class PageRange(InputPartition):
    """Pages ``first..last`` of the run, or exactly ``pages`` when given."""

    def __init__(self, first: int, last: int, pages: list[int] | None = None):
        self.first, self.last, self.pages = first, last, pages

    def numbers(self) -> list[int]:
        return self.pages if self.pages is not None else list(range(self.first, self.last + 1))


class DiscoverReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def total_pages(self) -> int:
        if "total_pages" in self.options:
            return int(self.options["total_pages"])
        status, body = fetch(self.transport(1, 1), 1, int(self.options.get("retries", "3")), float(self.options.get("backoff", "1")))
        try:
            return int(json.loads(body)["total_pages"]) if status == 200 else self.no_pages(status, body)
        except (ValueError, KeyError, TypeError):
            return self.no_pages(status, body)

    def no_pages(self, status: int, body: str) -> int:
        raise RuntimeError(f"the first page tells no page count: status {status}, {body[:200]}")

    def transport(self, first: int, last: int) -> Transport:
        """What answers requests for the pages ``first`` to ``last``."""
        o = self.options
        params = json.loads(o.get("params", "{}"))
        return HttpTransport(o.get("base_url", "https://api.example.invalid/3"), o.get("kind", "movie"), params, o.get("token_env", "CATALOG_API_TOKEN"), float(o.get("timeout", "30")))

    def size(self, pages: int) -> int:
        """Pages per task, so that there are no more tasks than requests allowed at a time."""
        return max(1, int(self.options.get("pages_per_partition", "10")), -(-pages // int(self.options.get("max_concurrency", "8"))))

    def partitions(self):
        if "pages" in self.options:
            wanted = sorted(set(int(p) for p in json.loads(self.options["pages"])))
            size = self.size(len(wanted))
            chunks = [wanted[i : i + size] for i in range(0, len(wanted), size)]
            return [PageRange(c[0], c[-1], c) for c in chunks]
        n = self.total_pages()
        size = self.size(n)
        return [PageRange(lo, min(n, lo + size - 1)) for lo in range(1, n + 1, size)]

    def read(self, partition: PageRange) -> Iterator[pa.RecordBatch]:
        return in_batches(self.answers(partition))

    def answers(self, partition: PageRange) -> Iterator[tuple]:
        transport = self.transport(partition.first, partition.last)
        kind = self.options.get("kind", "movie")
        retries, backoff = int(self.options.get("retries", "3")), float(self.options.get("backoff", "1"))
        for page in partition.numbers():
            fetched_at = dt.datetime.now(dt.timezone.utc)
            status, body, attempts, elapsed = fetch_with_stats(transport, page, retries, backoff)
            yield (kind, page, fetched_at, status, attempts, elapsed, body)


class DiscoverSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "discover"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DiscoverReader:
        return DiscoverReader(dict(self.options))


def read_discover(spark, kind: str = "movie", params: dict | None = None, source: type[DiscoverSource] = DiscoverSource, **options):
    """All pages of one discovery query as a DataFrame (see the module notes).

    ``source`` may name a subclass that reaches the API in another way.
    """
    spark.dataSource.register(source)
    opts = {"kind": kind, "params": json.dumps(params or {}), **{k: str(v) for k, v in options.items()}}
    return spark.read.format(source.name()).options(**opts).load()
