"""Approximate reports that stay cheap over the whole landing history.

Each uses a mergeable sketch aggregated map-side (HyperLogLog++ for distinct
counts, a quantile summary for percentiles, a frequent-items sketch for heavy
hitters), so memory per group is bounded whatever the group's size, and a hot
group costs no more shuffle than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedreel.functions.columns import fetch_time, utc_date
from feedreel.functions.text import normalize_title
from feedreel.plans.catalog import catalog, movie_pages

# Relative standard deviation of the distinct-count sketches (5% bound is 5 sigma).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error about n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_ids_per_fetch_day(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC fetch date: approximate distinct ids in its files, and the exact file count."""
    pages = movie_pages(spark, tables).select(utc_date(fetch_time("file_name")).alias("fetch_date"), "file_name", "results")
    ids = pages.select("fetch_date", "file_name", F.explode_outer(F.transform("results", lambda r: r["id"])).alias("id")).where(F.col("fetch_date").isNotNull())
    agg = ids.groupBy("fetch_date").agg(
        F.approx_count_distinct("id", DISTINCT_RSD).alias("approx_ids"),
        F.count_distinct("file_name").alias("files"),
        F.count_if(F.col("id").isNotNull()).alias("_ids"),
    )
    return agg.where(F.col("_ids") > 0).select("fetch_date", "approx_ids", "files")


def approx_distinct_titles_by_language(spark: SparkSession, tables: str) -> DataFrame:
    """Per original language: approximate distinct normalized titles, exact titled rows."""
    c = catalog(spark, tables).where(F.col("original_title").isNotNull()).select("original_language", normalize_title("original_title").alias("t"))
    return c.groupBy("original_language").agg(F.approx_count_distinct("t", DISTINCT_RSD).alias("approx_titles"), F.count("*").alias("rows"))


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01, slack: float = 0.005, tracked: int = 10_000) -> DataFrame:
    """Values holding at least ``share`` of the rows, none below ``share - slack``.

    One pass: the row count and a frequent-items sketch of ``tracked`` counters
    (count error about 3.5 / tracked of n, far below ``slack / 2``) are
    aggregated together; values are kept when their estimate reaches the
    middle of the band.
    """
    k = int(2 / (2 * share - slack)) + 1
    agg = df.agg(F.count("*").alias("n"), F.expr(f"approx_top_k(`{column}`, {k}, {tracked})").alias("top"))
    items = agg.select("n", F.explode("top").alias("t"))
    return items.where(F.col("t.count") >= F.col("n") * (share - slack / 2)).select(F.col("t.item").alias(column), F.col("t.count").alias("approx_count"))


def approx_heavy_genre_strings(spark: SparkSession, tables: str) -> DataFrame:
    """Genre strings making up at least 1% of the catalog, found in one bounded-memory pass."""
    return heavy_hitters(catalog(spark, tables).select("genre"), "genre")


def approx_popularity_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Per original language: exact count and approximate p50, p90, p99 of popularity."""
    c = catalog(spark, tables).where(F.col("popularity").isNotNull() & ~F.isnan("popularity"))
    q = F.percentile_approx("popularity", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = c.groupBy("original_language").agg(F.count("*").alias("n"), q.alias("q"))
    return agg.select("original_language", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
