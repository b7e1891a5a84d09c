"""The discovery feed day by day, as a table to filter and as a stream to follow.

``discover_feed`` asks for one release day after the other, each with its own
pages. As a table it takes filters on ``day`` and ``page`` into its requests. As a
stream its offset is the next day to ask for, so a stopped query goes on with the
day where its checkpoint ends; a day counts only when every page of it was answered.
"""

from __future__ import annotations

import datetime as dt
import json
import operator
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.streaming import StreamingQuery

from feedreel.sources.api import COLUMNS, SCHEMA, DiscoverReader, DiscoverSource, Transport, discover_params, fetch_with_stats, in_batches

COMPARISONS = {ds.EqualTo: operator.eq, ds.GreaterThan: operator.gt, ds.GreaterThanOrEqual: operator.ge, ds.LessThan: operator.lt, ds.LessThanOrEqual: operator.le}
FEED_COLUMNS = pa.schema([pa.field("day", pa.date32()), *COLUMNS])
ONE_DAY = dt.timedelta(days=1)


class Days(ds.InputPartition):
    """The days that one task asks for; ``pages`` names the only pages wanted, None all."""

    def __init__(self, days: list[dt.date], pages: list[int] | None = None):
        self.days, self.pages = days, pages


class FeedPages:
    """Asking for the pages of given days, with the options of the source."""

    def __init__(self, options: dict):
        self.options = options

    def day(self, name: str, default: dt.date) -> dt.date:
        return dt.date.fromisoformat(self.options[name]) if name in self.options else default

    def first_day(self) -> dt.date:
        return self.day("start", self.last_day())

    def last_day(self) -> dt.date:
        """Yesterday unless told otherwise: the present day still changes."""
        return self.day("end", dt.datetime.now(dt.timezone.utc).date() - ONE_DAY)

    def split(self, days: list[dt.date], pages: list[int] | None = None) -> list[Days]:
        """At most ``max_concurrency`` tasks, each with neighbouring days."""
        size = max(1, -(-len(days) // int(self.options.get("max_concurrency", "8"))))
        return [Days(days[i : i + size], pages) for i in range(0, len(days), size)]

    def transport(self, day: dt.date) -> Transport:
        """What answers requests for the pages of a day."""
        asked = discover_params(self.options.get("kind", "movie"), gte=day.isoformat(), lte=day.isoformat())
        params = json.dumps(json.loads(self.options.get("params", "{}")) | asked)
        return DiscoverReader({**self.options, "params": params}).transport(1, 1)

    def read(self, partition: Days) -> Iterator[pa.RecordBatch]:
        return in_batches(self.answers(partition), FEED_COLUMNS)

    def answers(self, partition: Days) -> Iterator[tuple]:
        """Rows of every wanted page; the first answer of a day tells how many there are. Fails if a page stays unanswered."""
        kind, retries, backoff = self.options.get("kind", "movie"), int(self.options.get("retries", "3")), float(self.options.get("backoff", "1"))
        for day in partition.days:
            transport = self.transport(day)
            waiting = list(partition.pages or [1])
            while waiting:
                page = waiting.pop(0)
                fetched_at = dt.datetime.now(dt.timezone.utc)
                status, body, attempts, elapsed = fetch_with_stats(transport, page, retries, backoff)
                if status != 200:
                    raise RuntimeError(f"page {page} of {day} was not answered: status {status}, {body[:200]}")
                if partition.pages is None and page == 1:
                    waiting = list(range(2, int(json.loads(body)["total_pages"]) + 1))
                yield (day, kind, page, fetched_at, status, attempts, elapsed, body)


class FeedReader(FeedPages, ds.DataSourceReader):
    """Days and pages of a table, less those that a filter rules out."""

    def __init__(self, options: dict):
        super().__init__(options)
        self.tests: dict[str, list] = {"day": [], "page": []}
        self.pages: list[int] | None = None

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        for f in filters:
            column = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if column == "page" and isinstance(f, ds.EqualTo | ds.In):
                values = {f.value} if isinstance(f, ds.EqualTo) else set(f.value)
                self.pages = sorted(p for p in (values if self.pages is None else values & set(self.pages)) if p)
            elif column == "day" and isinstance(f, ds.In):
                self.tests["day"].append((operator.contains, tuple(f.value)))
            elif column == "day" and type(f) in COMPARISONS:
                self.tests["day"].append((COMPARISONS[type(f)], f.value))
            elif not (column in self.tests and isinstance(f, ds.IsNotNull)):
                yield f

    def wanted(self, day: dt.date) -> bool:
        return all(test(value, day) if test is operator.contains else test(day, value) for test, value in self.tests["day"])

    def partitions(self) -> list[Days]:
        span = (self.last_day() - self.first_day()).days + 1
        days = [day for day in (self.first_day() + i * ONE_DAY for i in range(span)) if self.wanted(day)]
        return [] if self.pages == [] else self.split(days, self.pages)


class FeedStreamReader(FeedPages, ds.DataSourceStreamReader):
    """All days from ``start`` on, up to ``end`` or yesterday. Offsets hold the next day to ask for."""

    def initialOffset(self) -> dict:
        return {"day": self.first_day().isoformat()}

    def latestOffset(self) -> dict:
        return {"day": (self.last_day() + ONE_DAY).isoformat()}

    def partitions(self, start: dict, end: dict) -> list[Days]:
        first, stop = (dt.date.fromisoformat(x["day"]) for x in (start, end))
        return self.split([first + i * ONE_DAY for i in range((stop - first).days)])


class FeedSource(DiscoverSource):
    @classmethod
    def name(cls) -> str:
        return "discover_feed"

    def schema(self) -> str:
        return f"day date, {SCHEMA}"

    def reader(self, schema) -> FeedReader:
        return FeedReader(dict(self.options))

    def streamReader(self, schema) -> FeedStreamReader:
        return FeedStreamReader(dict(self.options))


def read_feed(spark: SparkSession, start: dt.date, end: dt.date, source: type[FeedSource] = FeedSource, **options) -> DataFrame:
    """The feed's pages of the days from ``start`` to ``end``. Filters on day and page save requests."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(source)
    return spark.read.format(source.name()).options(start=start.isoformat(), end=end.isoformat(), **options).load()


def follow_feed(spark: SparkSession, target: str, start: dt.date, end: dt.date | None = None, source: type[FeedSource] = FeedSource, every: str | None = None, **options) -> StreamingQuery:
    """Adds the feed's new days to the Parquet table ``target/pages``, each page once; returns the running query.

    Without ``every`` (an interval such as '6 hours') it ends when it has caught up.
    Started again with the same target, it goes on from where it stopped.
    """
    spark.dataSource.register(source)
    stream = spark.readStream.format(source.name()).options(start=start.isoformat(), **({"end": end.isoformat()} if end else {}), **options).load()
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return stream.writeStream.format("parquet").option("path", f"{target}/pages").option("checkpointLocation", f"{target}/checkpoint").trigger(**trigger).start()
