"""Reports over the curated catalog: quality profiles, duplicates, rollups and
genre statistics. Every job derives the catalog from the stored tables first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedreel.functions.columns import is_missing, parse_date, utc_date
from feedreel.functions.text import normalize_title
from feedreel.operators.clean import curate_records, dedupe_by_key, latest_first
from feedreel.operators.reports import (
    distinct_keys,
    distinct_labels,
    duplicate_values,
    label_counts,
    order_by_count,
    pair_counts,
    profile_missing,
    rollup_counts,
    top_n_per_group,
)
from feedreel.operators.reshape import filter_trailing_days, page_records
from feedreel.plans.catalog import CURATED_CATALOG_SQL, GENRE_LABELS_SQL, LATEST_RECORDS_SQL, catalog, deduped, genre_codes, genre_labels, movie_pages
from feedreel.presets import MOVIE
from feedreel.session import shared_dir


def catalog_with_labels(spark: SparkSession, tables: str) -> DataFrame:
    """The catalog plus ``labels``, the ordered genre names, from one decode."""
    return curate_records(deduped(spark, tables), genre_codes(spark, tables), MOVIE, labels="labels")


def profile_missing_values(spark: SparkSession, tables: str) -> DataFrame:
    """One row counting the missing cells of each catalog column."""
    return profile_missing(catalog(spark, tables))


def profile_missing_long(spark: SparkSession, tables: str) -> DataFrame:
    """One row per catalog column: its type, missing cells and the row count."""
    return profile_missing(catalog(spark, tables), long=True)


def repeated_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Original titles shared by more than one catalog row, with how many share it."""
    return duplicate_values(catalog(spark, tables).select("original_title"), "original_title")


def distinct_movie_ids(spark: SparkSession, tables: str) -> DataFrame:
    """The distinct ids of the catalog as ``unique_id``."""
    return distinct_keys(catalog(spark, tables), "id", "unique_id")


def genre_rollup_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per whole genre string (kept when above one) plus the grand total, largest first."""
    return order_by_count(rollup_counts(catalog(spark, tables).select("genre"), ["genre"]))


def genre_name_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Titles per single genre name and their share of all titles."""
    return label_counts(genre_labels(spark, tables), "labels")


def genre_pair_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Titles carrying each unordered pair of different genre names."""
    return pair_counts(genre_labels(spark, tables), "labels")


def unknown_genre_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Codes that titles carry but the lookup lacks, with how many titles and the smallest id."""
    codes = deduped(spark, tables).select("id", F.explode(F.array_distinct("genre_ids")).alias("genre_id")).where(F.col("genre_id").isNotNull())
    known = genre_codes(spark, tables).select(F.col("id_cat").alias("genre_id"))
    unknown = codes.join(known, "genre_id", "left_anti")
    return unknown.groupBy("genre_id").agg(F.count("*").alias("titles"), F.min("id").alias("example_id"))


def language_title_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Titles per original language, and how many carry a different localized title."""
    c = catalog(spark, tables)
    return c.groupBy("original_language").agg(F.count("*").alias("titles"), F.count_if(F.col("title") != F.col("original_title")).alias("localized"))


def release_day_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Titles per valid release day."""
    c = catalog(spark, tables).select(parse_date("release_date").alias("release_day"))
    return c.where(F.col("release_day").isNotNull()).groupBy("release_day").agg(F.count("*").alias("titles"))


def release_date_issues(spark: SparkSession, tables: str) -> DataFrame:
    """Titles whose release date is NULL, blank or not a real yyyy-MM-dd date."""
    c = catalog(spark, tables).select("id", "release_date")
    issue = (
        F.when(F.col("release_date").isNull(), "null")
        .when(F.col("release_date").rlike(r"^\s*\z"), "blank")
        .otherwise("invalid")
    )
    return c.where(parse_date("release_date").isNull()).select("id", "release_date", issue.alias("issue"))


def path_format_issues(spark: SparkSession, tables: str) -> DataFrame:
    """Raw image paths that would build broken links (not '/name.jpg')."""
    d = deduped(spark, tables)
    cols = ("backdrop_path", "poster_path")
    stacked = d.select("id", F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("s"))
    out = stacked.select("id", "s.column_name", "s.value")
    return out.where(F.col("value").isNotNull() & ~F.col("value").rlike(r"^/[^/]+\.jpg\z"))


def localized_title_diffs(spark: SparkSession, tables: str) -> DataFrame:
    """Titles whose localized title differs from the original; cosmetic when only case,
    spacing or Unicode form differ."""
    c = catalog(spark, tables).select("id", "original_title", "title")
    diff = c.where(F.col("title").isNotNull() & F.col("original_title").isNotNull() & (F.col("title") != F.col("original_title")))
    return diff.select("id", "original_title", "title", (normalize_title("title") == normalize_title("original_title")).alias("cosmetic"))


def genre_share_by_release_month(spark: SparkSession, tables: str) -> DataFrame:
    """Per release month and genre name, titles and their share of the month's titles.

    Each title adds one row per distinct name plus one month-total row (NULL
    name); a single aggregation counts both, and the month totals are spread to
    the names by a window over the small aggregated result.
    """
    c = catalog_with_labels(spark, tables).where(parse_date("release_date").isNotNull())
    rows = c.select(
        F.substring("release_date", 1, 7).alias("release_month"),
        F.explode(F.concat(F.array(F.lit(None).cast("string")), F.array_distinct("labels"))).alias("category"),
    )
    counts = rows.groupBy("release_month", "category").agg(F.count("*").alias("titles"))
    month_total = F.max(F.when(F.col("category").isNull(), F.col("titles"))).over(Window.partitionBy("release_month"))
    return counts.withColumn("_month", month_total).where(F.col("category").isNotNull()).select(
        "release_month", "category", "titles", (F.col("titles") / F.col("_month")).alias("share")
    )


def top_popular_per_genre(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The ``n`` most popular titles of each genre name (ties by id)."""
    c = catalog_with_labels(spark, tables).where(F.col("popularity").isNotNull() & ~F.isnan("popularity"))
    rows = distinct_labels(c, "labels", keep=("id", "title", "popularity"))
    ranked = top_n_per_group(rows, "category", [F.col("popularity").desc(), F.col("id").asc()], n)
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "id", "title", "popularity")


def vote_summary_by_genre(spark: SparkSession, tables: str) -> DataFrame:
    """Per genre name: titles, votes and the vote-weighted average rating."""
    c = catalog_with_labels(spark, tables)
    rows = distinct_labels(c, "labels", keep=("vote_count", "vote_average"))
    rated = (F.col("vote_count") > 0) & F.col("vote_average").isNotNull()
    agg = rows.groupBy("category").agg(
        F.count("*").alias("titles"),
        F.sum(F.coalesce("vote_count", F.lit(0))).alias("votes"),
        F.sum(F.when(rated, F.col("vote_average") * F.col("vote_count"))).alias("_num"),
        F.sum(F.when(rated, F.col("vote_count"))).alias("_den"),
    )
    return agg.select("category", "titles", "votes", F.when(F.col("_den") > 0, F.col("_num") / F.col("_den")).alias("weighted_rating"))


def trailing_release_window(spark: SparkSession, tables: str, as_of=None, days: int = 1) -> DataFrame:
    """Titles released in [as_of - days, as_of].

    Without ``as_of`` the window ends on the latest valid release date of the
    catalog, which is then curated once and kept for both steps.
    """
    c = catalog(spark, tables).select("id", "release_date", "title", "original_language", "genre")
    if as_of is None:
        shared_dir(spark)
        c = c.where(parse_date("release_date").isNotNull()).checkpoint()
        as_of = c.agg(F.max(parse_date("release_date"))).first()[0]
    return filter_trailing_days(c, "release_date", days, as_of)


def title_normalized_groups(spark: SparkSession, tables: str) -> DataFrame:
    """(normalized original title, release year) groups of two or more titles, with their ids."""
    c = catalog(spark, tables).where(F.col("original_title").isNotNull() & parse_date("release_date").isNotNull())
    keyed = c.select("id", normalize_title("original_title").alias("norm_title"), F.substring("release_date", 1, 4).cast("int").alias("release_year"))
    groups = keyed.groupBy("norm_title", "release_year").agg(F.array_sort(F.collect_list("id")).alias("ids"), F.count("*").alias("titles"))
    return groups.where(F.col("titles") >= 2)


# Equivalent SQL (DuckDB).

VALID_DATE = r"(regexp_matches({c}, '^\d{{4}}-\d{{2}}-\d{{2}}$') AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL)"


def _valid(c: str) -> str:
    return VALID_DATE.format(c=c)


def _missing_str(c: str) -> str:
    return (
        f"({c} IS NULL OR {c} = '' OR contains({c}, 'None') OR contains({c}, 'NULL') "
        f"OR upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) IN ('NAN', '+NAN', '-NAN'))"
    )


_STRING_COLS = ("backdrop_path", "genre_ids", "original_language", "original_title", "overview", "poster_path", "release_date", "title", "genre")
_CATALOG_TYPES = {c: "string" for c in _STRING_COLS} | {"id": "bigint", "popularity": "double", "vote_average": "double", "vote_count": "bigint"}


def missing_sql(c: str) -> str:
    t = _CATALOG_TYPES[c]
    if t == "string":
        return _missing_str(c)
    if t == "double":
        return f"({c} IS NULL OR isnan({c}))"
    return f"({c} IS NULL)"


PROFILE_MISSING_SQL = "SELECT " + ", ".join(f"count(*) FILTER (WHERE {missing_sql(c)}) AS {c}" for c in MOVIE.output) + f" FROM ({CURATED_CATALOG_SQL})"

PROFILE_MISSING_LONG_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{_CATALOG_TYPES[c]}' AS data_type, count(*) FILTER (WHERE {missing_sql(c)}) AS missing, count(*) AS rows FROM ({CURATED_CATALOG_SQL})"
    for c in MOVIE.output
)

REPEATED_TITLES_SQL = f"SELECT original_title, count(*) AS titles FROM ({CURATED_CATALOG_SQL}) GROUP BY original_title HAVING count(*) > 1"

DISTINCT_IDS_SQL = f"SELECT DISTINCT id AS unique_id FROM ({CURATED_CATALOG_SQL})"

GENRE_ROLLUP_SQL = f"SELECT genre, count(*) AS COUNT FROM ({CURATED_CATALOG_SQL}) GROUP BY ROLLUP (genre) HAVING count(*) > 1 ORDER BY COUNT DESC"

GENRE_NAME_COUNTS_SQL = f"""
WITH l AS ({GENRE_LABELS_SQL})
SELECT category, count(*) AS titles, count(*) / (SELECT count(*) FROM l) AS share
FROM (SELECT id, unnest(list_distinct(labels)) AS category FROM l) GROUP BY category
"""

GENRE_PAIR_COUNTS_SQL = f"""
WITH n AS (SELECT DISTINCT id, unnest(labels) AS category FROM ({GENRE_LABELS_SQL}))
SELECT a.category AS genre_a, b.category AS genre_b, count(*) AS titles
FROM n a JOIN n b ON a.id = b.id AND a.category < b.category
GROUP BY 1, 2
"""

UNKNOWN_CODES_SQL = f"""
SELECT genre_id, count(DISTINCT id) AS titles, min(id) AS example_id
FROM (SELECT id, unnest(genre_ids) AS genre_id FROM ({LATEST_RECORDS_SQL}))
WHERE genre_id IS NOT NULL AND genre_id NOT IN (SELECT id_cat FROM genre_codes)
GROUP BY genre_id
"""

LANGUAGE_COUNTS_SQL = f"""
SELECT original_language, count(*) AS titles, count(*) FILTER (WHERE title <> original_title) AS localized
FROM ({CURATED_CATALOG_SQL}) GROUP BY original_language
"""

RELEASE_DAY_COUNTS_SQL = f"""
SELECT try_cast(release_date AS DATE) AS release_day, count(*) AS titles
FROM ({CURATED_CATALOG_SQL}) WHERE {_valid('release_date')} GROUP BY 1
"""

RELEASE_DATE_ISSUES_SQL = f"""
SELECT id, release_date,
       CASE WHEN release_date IS NULL THEN 'null' WHEN regexp_matches(release_date, '^\\s*$') THEN 'blank' ELSE 'invalid' END AS issue
FROM ({CURATED_CATALOG_SQL}) WHERE NOT coalesce({_valid('release_date')}, false)
"""

PATH_ISSUES_SQL = f"""
SELECT id, column_name, value FROM (
  SELECT id, 'backdrop_path' AS column_name, backdrop_path AS value FROM ({LATEST_RECORDS_SQL})
  UNION ALL
  SELECT id, 'poster_path', poster_path FROM ({LATEST_RECORDS_SQL})
) WHERE value IS NOT NULL AND NOT regexp_full_match(value, '/[^/]+\\.jpg')
"""

GENRE_MONTH_SHARE_SQL = f"""
WITH c AS (
  SELECT c.id, substr(c.release_date, 1, 7) AS release_month, l.labels
  FROM ({CURATED_CATALOG_SQL}) c JOIN ({GENRE_LABELS_SQL}) l ON l.id = c.id
  WHERE {_valid('c.release_date')}
), m AS (SELECT release_month, count(*) AS n FROM c GROUP BY 1)
SELECT x.release_month, x.category, count(*) AS titles, count(*) / any_value(m.n) AS share
FROM (SELECT id, release_month, unnest(list_distinct(labels)) AS category FROM c) x JOIN m USING (release_month)
GROUP BY 1, 2
"""

TOP_POPULAR_SQL = f"""
SELECT category, CAST(rank AS INTEGER) AS rank, id, title, popularity FROM (
  SELECT category, row_number() OVER (PARTITION BY category ORDER BY popularity DESC, id) AS rank, id, title, popularity
  FROM (SELECT c.id, c.title, c.popularity, unnest(list_distinct(l.labels)) AS category
        FROM ({CURATED_CATALOG_SQL}) c JOIN ({GENRE_LABELS_SQL}) l ON l.id = c.id
        WHERE c.popularity IS NOT NULL AND NOT isnan(c.popularity))
) WHERE rank <= 10
"""

VOTE_SUMMARY_SQL = f"""
SELECT category, count(*) AS titles, CAST(sum(coalesce(vote_count, 0)) AS BIGINT) AS votes,
       CASE WHEN sum(vote_count) FILTER (WHERE vote_count > 0 AND vote_average IS NOT NULL) > 0
            THEN sum(vote_average * vote_count) FILTER (WHERE vote_count > 0 AND vote_average IS NOT NULL)
                 / sum(vote_count) FILTER (WHERE vote_count > 0 AND vote_average IS NOT NULL) END AS weighted_rating
FROM (SELECT c.vote_count, c.vote_average, unnest(list_distinct(l.labels)) AS category
      FROM ({CURATED_CATALOG_SQL}) c JOIN ({GENRE_LABELS_SQL}) l ON l.id = c.id)
GROUP BY category
"""

TRAILING_WINDOW_SQL = f"""
WITH c AS ({CURATED_CATALOG_SQL}),
e AS (SELECT max(try_cast(release_date AS DATE)) AS d FROM c WHERE {_valid('release_date')})
SELECT id, release_date, title, original_language, genre FROM c, e
WHERE {_valid('release_date')} AND try_cast(release_date AS DATE) BETWEEN e.d - 1 AND e.d
"""


def profile_missing_by_fetch_day(spark: SparkSession, tables: str) -> DataFrame:
    """Missing cells per record field and UTC fetch day, to follow data quality
    run over run.

    Per fetch day each id counts once (its latest copy that day); the missing
    tests are those of the catalog profile, applied to the raw record fields.
    One aggregation per day, then each day's counts unfold into one row per
    field.
    """
    fields = MOVIE.record.fieldNames()
    recs = page_records(movie_pages(spark, tables).select("file_name", "page", "results"), fields).withColumn("fetch_date", utc_date("fetched_at"))
    daily = dedupe_by_key(recs.where(F.col("fetch_date").isNotNull()), ["id", "fetch_date"], latest_first())
    types = {f.name: f.dataType for f in MOVIE.record.fields}
    counts = daily.groupBy("fetch_date").agg(F.count("*").alias("rows"), *[F.count_if(is_missing(c, types[c])).alias(c) for c in fields])
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(types[c].simpleString()).alias("data_type"), F.col(c).alias("missing")) for c in fields]))
    return counts.select("fetch_date", cells.alias("s"), "rows").select("fetch_date", "s.column_name", "s.data_type", "s.missing", "rows")


_RAW_TYPES = {f.name: f.dataType.simpleString() for f in MOVIE.record.fields}


def _raw_missing(c: str) -> str:
    t = _RAW_TYPES[c]
    if t == "string":
        return _missing_str(c)
    if t == "double":
        return f"({c} IS NULL OR isnan({c}))"
    return f"({c} IS NULL)"


DAILY_RECORDS_SQL = r"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id, fetch_date ORDER BY fetched_at DESC, page DESC NULLS LAST, position DESC NULLS LAST, file_name DESC) AS rn
  FROM (
    SELECT file_name, page, position, fetched_at, CAST(fetched_at AS DATE) AS fetch_date, unnest(r)
    FROM (
      SELECT file_name, page, i - 1 AS position, results[i] AS r,
             try_strptime(regexp_extract(file_name, '(\d{8}_\d{6})_\d+\.json$', 1), '%Y%m%d_%H%M%S') AS fetched_at
      FROM (SELECT file_name, page, results, generate_subscripts(results, 1) AS i FROM movie_pages)
    ) WHERE r IS NOT NULL AND r.id IS NOT NULL AND fetched_at IS NOT NULL
  )
) WHERE rn = 1
"""

PROFILE_BY_DAY_SQL = " UNION ALL ".join(
    f"SELECT fetch_date, '{c}' AS column_name, '{_RAW_TYPES[c]}' AS data_type, count(*) FILTER (WHERE {_raw_missing(c)}) AS missing, count(*) AS rows "
    f"FROM ({DAILY_RECORDS_SQL}) GROUP BY fetch_date"
    for c in MOVIE.record.fieldNames()
)
