"""Change history of catalog records across fetches.

A version is one fetch of an id: among the copies of an id fetched at the same
time, the one on the highest page and latest position is kept. Versions are
ordered per id by fetch time with window functions partitioned by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedreel.functions.columns import utc_date
from feedreel.operators.clean import dedupe_by_key
from feedreel.operators.reshape import page_records
from feedreel.plans.catalog import CURATED_CATALOG_SQL, catalog, movie_pages
from feedreel.presets import MOVIE
from feedreel.sources.tables import read_table

TRACKED = ("title", "original_title", "overview", "genre_ids", "backdrop_path", "poster_path", "release_date")
COMPARED = ("genre_ids", "original_language", "original_title", "overview", "popularity", "release_date", "title", "vote_average", "vote_count", "genre")


def versions(spark: SparkSession, tables: str) -> DataFrame:
    """One kept copy per id and fetch time, with all record fields."""
    recs = page_records(movie_pages(spark, tables).select("file_name", "page", "results"), MOVIE.record.fieldNames()).where(F.col("fetched_at").isNotNull())
    order = [F.col(c).desc_nulls_last() for c in ("page", "position", "file_name")]
    return dedupe_by_key(recs, ["id", "fetched_at"], order)


def record_version_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every fetched version of every id, numbered, with the vote change and title change."""
    v = versions(spark, tables)
    w = Window.partitionBy("id").orderBy("fetched_at")
    prev_title = F.lag("title").over(w)
    out = v.select(
        "id",
        "fetched_at",
        F.row_number().over(w).cast("int").alias("version"),
        "vote_count",
        "vote_average",
        "popularity",
        (F.col("vote_count") - F.lag("vote_count").over(w)).alias("votes_delta"),
        F.when(F.row_number().over(w) == 1, F.lit(False)).otherwise(~F.col("title").eqNullSafe(prev_title)).alias("title_changed"),
    )
    return out


def catalog_scd2_history(spark: SparkSession, tables: str) -> DataFrame:
    """One validity period per run of equal descriptive fields of an id."""
    v = versions(spark, tables).select("id", "fetched_at", *TRACKED)
    w = Window.partitionBy("id").orderBy("fetched_at")
    state = F.struct(*TRACKED)
    changed = F.coalesce(~state.eqNullSafe(F.lag(state).over(w)), F.lit(True))
    starts = v.withColumn("_start", changed).where(F.col("_start"))
    periods = starts.withColumn("valid_to", F.lead("fetched_at").over(w))
    return periods.select(
        "id",
        F.col("fetched_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *TRACKED,
    )


def movie_first_last_seen(spark: SparkSession, tables: str) -> DataFrame:
    """Per id: first and last fetch, number of fetches, and vote growth in between."""
    v = versions(spark, tables).select("id", "fetched_at", "vote_count")
    agg = v.groupBy("id").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count("*").alias("fetches"),
        F.min_by("vote_count", "fetched_at").alias("_first"),
        F.max_by("vote_count", "fetched_at").alias("_last"),
    )
    return agg.select("id", "first_seen", "last_seen", "fetches", (F.col("_last") - F.col("_first")).alias("vote_growth"))


def published_catalog(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "published_catalog")


def _same(c: str):
    a, b = F.col(f"n.{c}"), F.col(f"p.{c}")
    if c in ("popularity", "vote_average"):
        return a.eqNullSafe(b) | (F.isnan(a) & F.isnan(b))
    return a.eqNullSafe(b)


def catalog_diff_vs_published(spark: SparkSession, tables: str) -> DataFrame:
    """Per id of the new or the published catalog: added, removed, changed or
    unchanged, with the names of the changed columns."""
    new = catalog(spark, tables).alias("n")
    old = published_catalog(spark, tables).where(F.col("id").isNotNull()).alias("p")
    j = new.join(old, F.col("n.id") == F.col("p.id"), "full")
    diffs = F.array_compact(F.array(*[F.when(~_same(c), F.lit(c)) for c in COMPARED]))
    change = (
        F.when(F.col("p.id").isNull(), "added")
        .when(F.col("n.id").isNull(), "removed")
        .when(F.size(diffs) > 0, "changed")
        .otherwise("unchanged")
    )
    out = j.select(F.coalesce("n.id", "p.id").alias("id"), change.alias("change"), diffs.alias("_d"))
    return out.select("id", "change", F.when(F.col("change") == "changed", F.array_join("_d", ",")).otherwise("").alias("changed_columns"))


def weekly_vote_gainers(spark: SparkSession, tables: str, n: int = 20) -> DataFrame:
    """Per week (from Monday, UTC), the ``n`` titles that gained the most votes since their last copy before it."""
    counted = versions(spark, tables).where(F.col("vote_count").isNotNull())
    week = F.trunc(utc_date("fetched_at"), "week").cast("date").alias("week_start")
    last = counted.groupBy("id", week).agg(F.max_by(F.struct("vote_count", "title"), "fetched_at").alias("last"))
    before = F.lag("last.vote_count").over(Window.partitionBy("id").orderBy("week_start"))
    gains = last.select("week_start", "id", "last.title", (F.col("last.vote_count") - before).alias("votes_gained")).where(F.col("votes_gained") > 0)
    chart = Window.partitionBy("week_start").orderBy(F.col("votes_gained").desc(), "id")
    return gains.withColumn("rank", F.row_number().over(chart)).where(F.col("rank") <= n).select("week_start", "rank", "id", "title", "votes_gained")


# Equivalent SQL (DuckDB).

VERSIONS_SQL = r"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id, fetched_at ORDER BY page DESC NULLS LAST, position DESC NULLS LAST, file_name DESC) AS rn
  FROM (
    SELECT file_name, page, position, fetched_at, unnest(r)
    FROM (
      SELECT file_name, page, i - 1 AS position, results[i] AS r,
             try_strptime(regexp_extract(file_name, '(\d{8}_\d{6})_\d+\.json$', 1), '%Y%m%d_%H%M%S') AS fetched_at
      FROM (SELECT file_name, page, results, generate_subscripts(results, 1) AS i FROM movie_pages)
    ) WHERE r IS NOT NULL AND r.id IS NOT NULL AND fetched_at IS NOT NULL
  )
) WHERE rn = 1
"""

VERSION_HISTORY_SQL = f"""
SELECT id, fetched_at, CAST(row_number() OVER w AS INTEGER) AS version, vote_count, vote_average, popularity,
       vote_count - lag(vote_count) OVER w AS votes_delta,
       CASE WHEN row_number() OVER w = 1 THEN false ELSE title IS DISTINCT FROM lag(title) OVER w END AS title_changed
FROM ({VERSIONS_SQL}) WINDOW w AS (PARTITION BY id ORDER BY fetched_at)
"""

SCD2_SQL = f"""
WITH v AS (SELECT id, fetched_at, {", ".join(TRACKED)},
                  coalesce(({", ".join(TRACKED)}) IS DISTINCT FROM lag(({", ".join(TRACKED)})) OVER (PARTITION BY id ORDER BY fetched_at), true) AS s
           FROM ({VERSIONS_SQL}))
SELECT id, fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at) AS valid_to,
       lead(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at) IS NULL AS is_current, {", ".join(TRACKED)}
FROM v WHERE s
"""

FIRST_LAST_SEEN_SQL = f"""
SELECT id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS fetches,
       arg_max(vote_count, fetched_at) - arg_min(vote_count, fetched_at) AS vote_growth
FROM ({VERSIONS_SQL}) GROUP BY id
"""

_DIFF_LIST = "concat_ws(',', " + ", ".join(
    f"CASE WHEN (n.{c} IS DISTINCT FROM p.{c} AND NOT coalesce(isnan(n.{c}) AND isnan(p.{c}), false)) THEN '{c}' END"
    if c in ("popularity", "vote_average")
    else f"CASE WHEN n.{c} IS DISTINCT FROM p.{c} THEN '{c}' END"
    for c in COMPARED
) + ")"

CATALOG_DIFF_SQL = f"""
WITH n AS ({CURATED_CATALOG_SQL}), p AS (SELECT * FROM published_catalog WHERE id IS NOT NULL)
SELECT coalesce(n.id, p.id) AS id,
       CASE WHEN p.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' WHEN {_DIFF_LIST} <> '' THEN 'changed' ELSE 'unchanged' END AS change,
       CASE WHEN p.id IS NOT NULL AND n.id IS NOT NULL THEN {_DIFF_LIST} ELSE '' END AS changed_columns
FROM n FULL JOIN p ON n.id = p.id
"""

VOTE_GAINERS_SQL = f"""
WITH v AS (SELECT *, CAST(date_trunc('week', fetched_at) AS DATE) AS week_start FROM ({VERSIONS_SQL}) WHERE vote_count IS NOT NULL),
w AS (SELECT id, week_start, max(fetched_at) AS last_fetch FROM v GROUP BY ALL),
g AS (
  SELECT w.week_start, id, v.title,
         v.vote_count - (SELECT arg_max(e.vote_count, e.fetched_at) FROM v e WHERE e.id = w.id AND e.week_start < w.week_start) AS votes_gained
  FROM w JOIN v USING (id) WHERE v.fetched_at = w.last_fetch
)
SELECT week_start, CAST(row_number() OVER (PARTITION BY week_start ORDER BY votes_gained DESC, id) AS INTEGER) AS rank, id, title, votes_gained
FROM g WHERE votes_gained > 0 QUALIFY rank <= 20
"""
