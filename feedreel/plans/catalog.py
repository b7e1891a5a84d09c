"""Catalog jobs over landed, typed movie pages.

Each job takes a session and the folder holding the stored tables and returns
a lazy DataFrame. ``movie_pages`` holds one row per landed page file (typed
``results``); ``genre_codes`` is the genre lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedreel.operators.clean import curate_pages, latest_records
from feedreel.operators.enrich import decode_codes, join_dimension, label_text
from feedreel.operators.reshape import drop_columns, explode_codes, explode_records, filter_catalog, flatten_struct, lookup_rows
from feedreel.presets import MOVIE, MOVIE_RECORD
from feedreel.session import shared_dir
from feedreel.sources.tables import read_table


def movie_pages(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "movie_pages")


def genre_codes(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "genre_codes")


def catalog(spark: SparkSession, tables: str, strategy: str = "auto") -> DataFrame:
    """The curated movie catalog: one row per id, 13 columns."""
    return curate_pages(movie_pages(spark, tables), genre_codes(spark, tables), MOVIE, strategy)


def deduped(spark: SparkSession, tables: str) -> DataFrame:
    """One raw record per id (latest fetch) with its lineage."""
    return latest_records(movie_pages(spark, tables), MOVIE)


def curate_movie_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Landed movie pages to the curated catalog, latest fetch of each id kept."""
    return catalog(spark, tables)


def flatten_page_records(spark: SparkSession, tables: str) -> DataFrame:
    """One row per page and record (repeats kept), nested fields lifted beside the page's."""
    pages = movie_pages(spark, tables).select("file_name", "page", "total_pages", "total_results", "results")
    exploded = explode_records(pages, "results", "record", "position")
    return flatten_struct(
        exploded,
        "record",
        MOVIE_RECORD.fieldNames(),
        keep=("file_name", "page", "total_pages", "total_results", F.col("position").cast("int").alias("position")),
    )


def dedupe_latest_record(spark: SparkSession, tables: str) -> DataFrame:
    """One raw record per id: the copy of the latest fetch, then page, then position."""
    return drop_columns(deduped(spark, tables), ["position"])


def explode_genre_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Bridge rows (id, position, genre_id), one per code; ids without codes once."""
    d = deduped(spark, tables).select("id", "genre_ids")
    return explode_codes(d, "genre_ids", "genre_id", "position").select("id", F.col("position").cast("int").alias("position"), "genre_id")


def join_genre_names(spark: SparkSession, tables: str) -> DataFrame:
    """Bridge rows with the code's name; unknown and missing codes keep NULL."""
    bridge = explode_genre_codes(spark, tables)
    return join_dimension(bridge, genre_codes(spark, tables), "genre_id", "id_cat").select("id", "position", "genre_id", "category")


def decode_genre_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Per id, the names of its codes in code order as text, and how many codes are unknown."""
    d = deduped(spark, tables).select("id", "genre_ids")
    out = decode_codes(d, "genre_ids", genre_codes(spark, tables), "id", output="_labels", unknown="unknown_codes")
    return out.select("id", label_text(F.col("_labels")).alias("genre"), "unknown_codes")


def genre_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Per id, the ordered list of known genre names (``labels``)."""
    d = deduped(spark, tables).select("id", "genre_ids")
    return decode_codes(d, "genre_ids", genre_codes(spark, tables), "id", output="labels").select("id", "labels")


def collect_genre_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Per id, its genre names in code order as a list, with the list's length."""
    return genre_labels(spark, tables).select("id", "labels", F.size("labels").cast("int").alias("label_count"))


def filter_catalog_scope(spark: SparkSession, tables: str, language: str = "en", include_adult: bool = False, include_video: bool = False) -> DataFrame:
    """Deduplicated records inside the ingestion's language and adult/video scope."""
    d = deduped(spark, tables)
    return filter_catalog(d, language, include_adult, include_video).select("id", "original_language", "adult", "video", "title")


def lookup_title_rows(spark: SparkSession, tables: str, value: str | None = None) -> DataFrame:
    """Catalog rows whose original title equals ``value`` exactly.

    Without a value, the most repeated original title is inspected (ties go to
    the smallest title); the catalog is then curated once and kept for both steps.
    """
    c = catalog(spark, tables).select("id", "original_title", "title", "release_date", "genre")
    if value is None:
        shared_dir(spark)
        c = c.where(F.col("original_title").isNotNull()).checkpoint()
        top = c.groupBy("original_title").count().orderBy(F.col("count").desc(), "original_title").first()
        value = top and top.original_title
    return lookup_rows(c, "original_title", value)


# Equivalent SQL (DuckDB) over views named after the stored tables; tests compare
# the jobs above with it.

LATEST_RECORDS_SQL = r"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, page DESC NULLS LAST,
                                position DESC NULLS LAST, file_name DESC NULLS LAST) AS rn
  FROM (
    SELECT file_name, page, position, fetched_at, unnest(r)
    FROM (
      SELECT file_name, page, i - 1 AS position, results[i] AS r,
             try_strptime(regexp_extract(file_name, '(\d{8}_\d{6})_\d+\.json$', 1), '%Y%m%d_%H%M%S') AS fetched_at
      FROM (SELECT file_name, page, results, generate_subscripts(results, 1) AS i FROM movie_pages)
    ) WHERE r IS NOT NULL AND r.id IS NOT NULL
  )
) WHERE rn = 1
"""

GENRE_BRIDGE_SQL = f"""
SELECT l.id, b.position, b.genre_id
FROM ({LATEST_RECORDS_SQL}) l
LEFT JOIN (
  SELECT id, CAST(i - 1 AS INTEGER) AS position, genre_ids[i] AS genre_id
  FROM (SELECT id, genre_ids, generate_subscripts(genre_ids, 1) AS i FROM ({LATEST_RECORDS_SQL}))
) b ON b.id = l.id
"""

GENRE_NAMES_SQL = f"""
SELECT b.id, b.position, b.genre_id, g.category
FROM ({GENRE_BRIDGE_SQL}) b LEFT JOIN genre_codes g ON g.id_cat = b.genre_id
"""

GENRE_TEXT_SQL = f"""
SELECT id, coalesce(string_agg(category, ', ' ORDER BY position), 'empty') AS genre,
       CAST(count(*) FILTER (WHERE position IS NOT NULL AND category IS NULL) AS INTEGER) AS unknown_codes
FROM ({GENRE_NAMES_SQL}) GROUP BY id
"""

GENRE_LABELS_SQL = f"""
SELECT id, coalesce(list(category ORDER BY position) FILTER (WHERE category IS NOT NULL), []::VARCHAR[]) AS labels,
       CAST(count(category) AS INTEGER) AS label_count
FROM ({GENRE_NAMES_SQL}) GROUP BY id
"""

CURATED_CATALOG_SQL = f"""
SELECT CASE WHEN l.backdrop_path IS NULL THEN 'empty' ELSE 'www.themoviedb.org/t/p/w600_and_h900_bestv2' || l.backdrop_path END AS backdrop_path,
       coalesce(nullif(array_to_string(l.genre_ids, ', '), ''), 'empty') AS genre_ids,
       l.id, l.original_language, l.original_title,
       CASE WHEN l.overview = '' THEN 'empty' ELSE l.overview END AS overview,
       l.popularity,
       CASE WHEN l.poster_path IS NULL THEN 'empty' ELSE 'www.themoviedb.org/t/p/w600_and_h900_bestv2' || l.poster_path END AS poster_path,
       l.release_date, l.title, l.vote_average, l.vote_count, g.genre
FROM ({LATEST_RECORDS_SQL}) l JOIN ({GENRE_TEXT_SQL}) g ON g.id = l.id
"""

FLAT_RECORDS_SQL = r"""
SELECT file_name, page, total_pages, total_results, CAST(i - 1 AS INTEGER) AS position,
       r.adult, r.backdrop_path, r.genre_ids, r.id, r.original_language, r.original_title, r.overview,
       r.popularity, r.poster_path, r.release_date, r.title, r.video, r.vote_average, r.vote_count
FROM (
  SELECT file_name, page, total_pages, total_results, i, results[i] AS r
  FROM (SELECT *, unnest(CASE WHEN len(results) > 0 THEN generate_series(1, len(results)) ELSE [NULL::BIGINT] END) AS i
        FROM movie_pages)
)
"""

DEDUPED_RECORDS_SQL = f"""
SELECT adult, backdrop_path, genre_ids, id, original_language, original_title, overview, popularity, poster_path,
       release_date, title, video, vote_average, vote_count, fetched_at, file_name, page
FROM ({LATEST_RECORDS_SQL})
"""

SCOPED_RECORDS_SQL = f"""
SELECT id, original_language, adult, video, title FROM ({LATEST_RECORDS_SQL})
WHERE original_language = 'en' AND adult IS NOT TRUE AND video IS NOT TRUE
"""

TITLE_ROWS_SQL = f"""
WITH c AS ({CURATED_CATALOG_SQL})
SELECT id, original_title, title, release_date, genre FROM c
WHERE original_title = (SELECT original_title FROM c WHERE original_title IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, original_title LIMIT 1)
"""
