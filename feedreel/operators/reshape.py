"""Projections, explodes and filters over pages and records.

All of these are narrow transformations (``Generate``, ``Project``, ``Filter``):
they never shuffle and keep whatever partitioning their input has.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedreel.functions.columns import fetch_time, parse_date


def explode_records(df: DataFrame, column: str = "results", alias: str = "record", position: str = "position") -> DataFrame:
    """One row per array element; a NULL or empty array keeps one row with NULLs.

    ``position`` is the 0-based index of the element, NULL when there is none.
    """
    return df.select("*", F.posexplode_outer(column).alias(position, alias)).drop(column)


def flatten_struct(df: DataFrame, column: str, fields: Iterable[str], keep: Iterable[str] = ()) -> DataFrame:
    """Lift the nested ``fields`` of a struct column beside the ``keep`` columns."""
    return df.select(*keep, *[F.col(column).getField(f).alias(f) for f in fields])


def explode_codes(df: DataFrame, column: str, alias: str, position: str = "position") -> DataFrame:
    """One row per code of an array column, keeping rows without codes once."""
    return df.select("*", F.posexplode_outer(column).alias(position, alias))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.drop(*columns)


def page_records(pages: DataFrame, record_fields: Iterable[str], keep: Iterable[str] = ("file_name", "page")) -> DataFrame:
    """Non-NULL records with a non-NULL id, with the page lineage beside them.

    Adds ``fetched_at`` (from the file name, UTC) and ``position`` (index in
    ``results``). The explode is inner: pages without records add nothing.
    """
    keep = list(keep)
    exploded = pages.select(*keep, F.posexplode("results").alias("position", "r"))
    return exploded.where(F.col("r").isNotNull() & F.col("r.id").isNotNull()).select(
        *keep,
        fetch_time("file_name").alias("fetched_at"),
        "position",
        *[F.col("r").getField(f).alias(f) for f in record_fields],
    )


def filter_trailing_days(df: DataFrame, column: str, days: int, as_of) -> DataFrame:
    """Rows whose date text lies in [as_of - days, as_of]; unparseable dates drop out."""
    d = parse_date(column)
    end = F.to_date(F.lit(str(as_of)))
    return df.where(d.between(F.date_sub(end, int(days)), end))


def filter_catalog(df: DataFrame, language: str = "en", include_adult: bool = False, include_video: bool = False) -> DataFrame:
    """The ingestion scope: one original language, adult and video items only if asked.

    A true flag means no restriction; NULL flags are kept.
    """
    cond = F.col("original_language") == F.lit(language)
    if not include_adult:
        cond = cond & ~F.coalesce(F.col("adult"), F.lit(False))
    if not include_video:
        cond = cond & ~F.coalesce(F.col("video"), F.lit(False))
    return df.where(cond)


def lookup_rows(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; NULL matches nothing."""
    return df.where(F.col(column) == F.lit(value))
