"""Jobs over the raw zone: typed loading with lineage, quarantine of unusable
objects, curation straight from raw documents, landing, and file-name lineage.

``landed_pages`` lists every object of the raw zone (any kind) with its body
text; ``movie_pages`` holds the landed movie pages already typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedreel.functions.columns import fetch_time, name_kind, name_page, names_a_page, utc_date
from feedreel.operators.clean import curate_pages, curate_records, latest_records
from feedreel.operators.reshape import rename_columns
from feedreel.plans.catalog import CURATED_CATALOG_SQL, LATEST_RECORDS_SQL, genre_codes, movie_pages
from feedreel.presets import LANDED_OBJECT, MOVIE, TV, FeedPreset
from feedreel.session import new_work_dir
from feedreel.sinks.catalog import create_database, publish_catalog, save_table
from feedreel.sinks.raw_zone import archive_objects, land_objects, read_archive, read_raw_zone
from feedreel.sources.pages import bad_objects, classify_bodies, parse_pages, typed_page
from feedreel.sources.tables import read_table


QUARANTINE_SCHEMA = "file_name string, landed_at timestamp, kind string, size_bytes bigint, body string, reason string"


def landed_pages(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "landed_pages")


def load_landed_movie_pages(spark: SparkSession, tables: str) -> DataFrame:
    """One row per usable movie page file: fetch time, page fields and per-page record stats.

    Unusable bodies go to the run's quarantine. The per-page measures are
    computed where a page is read, so only small rows are shuffled when repeated
    listings of a name collapse.
    """
    pages = usable_pages(landed_pages(spark, tables), MOVIE, new_work_dir(spark, "load"))
    ids = F.filter(F.transform("results", lambda r: r["id"]), lambda x: x.isNotNull())
    stats = pages.select(
        "file_name",
        fetch_time("file_name").alias("fetched_at"),
        "page",
        "total_pages",
        "total_results",
        F.size("results").cast("bigint").alias("record_count"),
        F.size(F.array_distinct(ids)).cast("bigint").alias("distinct_ids"),
        F.aggregate("results", F.lit(0).cast("bigint"), lambda acc, r: acc + F.coalesce(r["vote_count"], F.lit(0).cast("bigint"))).alias("vote_sum"),
    )
    return stats.dropDuplicates(["file_name"])


def quarantine_bad_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Objects of any kind whose body is not a usable page, with the reason.

    The quarantine (bodies included) is written to its own folder under the
    session's shared folder; the listing is read back from it.
    """
    bad = bad_objects(landed_pages(spark, tables), keep=("file_name", "landed_at", "kind", "size_bytes", "body"))
    once = bad.dropDuplicates(["file_name", "landed_at"])
    where = new_work_dir(spark, "quarantine")
    once.write.mode("errorifexists").partitionBy("reason").parquet(where)
    back = spark.read.schema(QUARANTINE_SCHEMA).parquet(where)
    return back.select("file_name", "landed_at", "kind", "size_bytes", "reason")


def raw_movie_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """The movie catalog curated straight from raw bodies (usable movie pages only)."""
    pages = parse_pages(landed_pages(spark, tables), MOVIE, keep=("file_name",))
    return curate_pages(pages, genre_codes(spark, tables), MOVIE)


def preset_objects(preset: FeedPreset) -> T.StructType:
    """Schema of validated objects, but for their status."""
    objects = [f for f in LANDED_OBJECT if f.name != "body"] + [LANDED_OBJECT["body"]]
    return T.StructType(objects + preset.page.fields)


def validate_objects(objects: DataFrame, preset: FeedPreset = MOVIE) -> DataFrame:
    """Every object parsed once: ``status`` is 'ok' or the rejection reason.

    Usable pages of the preset's kind carry their typed page fields; unusable
    objects (any kind) keep their body for inspection. Usable objects of
    other kinds are left for their own preset.
    """
    c = classify_bodies(objects.select("file_name", "landed_at", "kind", "size_bytes", "body"))
    status = F.coalesce(F.col("reason"), F.lit("ok"))
    ok = F.col("reason").isNull()
    page_cols = [F.when(ok, x) for x in typed_page(F.col("_doc"), preset.record)]
    typed = c.where(~ok | (F.col("kind") == preset.kind)).select(
        "file_name", "landed_at", "kind", "size_bytes", F.when(~ok, F.col("body")).alias("body"), *[pc.alias(n) for pc, n in zip(page_cols, ("page", "results", "total_pages", "total_results"))], status.alias("status")
    )
    return typed


def usable_pages(objects: DataFrame, preset: FeedPreset, out: str) -> DataFrame:
    """The usable pages of the preset's kind, read back from a table below ``out``.

    Each body is parsed once, into a validated table partitioned by status. The
    unusable ones are kept, with their reason, in the quarantine beside it.
    """
    spark = objects.sparkSession
    validate_objects(objects.where(F.col("kind") == preset.kind), preset).write.partitionBy("status").parquet(f"{out}/validated")
    # The status column is declared: a table without any object has no folder to tell it by.
    schema = T.StructType([*preset_objects(preset).fields, T.StructField("status", T.StringType())])
    validated = spark.read.schema(schema).parquet(f"{out}/validated")
    bad = validated.where(F.col("status") != "ok").select("file_name", "landed_at", "kind", "size_bytes", "body", F.col("status").alias("reason"))
    bad.dropDuplicates(["file_name", "landed_at"]).write.partitionBy("reason").parquet(f"{out}/quarantine")
    return validated.where(F.col("status") == "ok").select("file_name", *preset.page.fieldNames())


def curate_from_raw_zone(spark: SparkSession, tables: str) -> DataFrame:
    """The daily job: parse every raw movie body once, quarantine the unusable
    objects, curate the usable pages and publish the catalog as a view, a Parquet
    table and one CSV. Returns the published table read back."""
    out = new_work_dir(spark, "daily")
    pages = usable_pages(landed_pages(spark, tables), MOVIE, out)
    db = create_database(spark, "daily_" + out.rsplit("-", 1)[-1], f"{out}/warehouse")
    return publish_catalog(curate_pages(pages, genre_codes(spark, tables), MOVIE), "movie_catalog", f"{db}.movie_catalog", f"{out}/export", "movie_catalog.csv")


# Fields of tv records under the names that movie records give them.
SHOW_FIELDS = {"name": "title", "original_name": "original_title", "first_air_date": "release_date"}


def curate_all_kinds(spark: SparkSession, tables: str, name: str | None = None) -> DataFrame:
    """The daily job for movies and tv: one catalog with a ``kind`` column, saved as the table ``name``.

    Each kind is decoded with its own lookup; unusable bodies of both go to the
    run's quarantine. Running it again replaces the table. Without a name the
    table goes into a new database.
    """
    out = new_work_dir(spark, "daily-all")
    objects = landed_pages(spark, tables)
    movies = curate_pages(usable_pages(objects, MOVIE, f"{out}/movie"), genre_codes(spark, tables), MOVIE)
    shows = rename_columns(latest_records(usable_pages(objects, TV, f"{out}/tv"), TV), SHOW_FIELDS)
    shows = curate_records(shows, read_table(spark, tables, "tv_genre_codes"), MOVIE)
    both = movies.select(F.lit("movie").alias("kind"), "*").unionByName(shows.select(F.lit("tv").alias("kind"), "*"))
    name = name or f"{create_database(spark, 'daily_' + out.rsplit('-', 1)[-1], f'{out}/warehouse')}.catalog"
    return save_table(both, name, "overwrite")


def curate_tv_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """The tv catalog from raw tv bodies, with the movie catalog's cleaning rules."""
    pages = parse_pages(landed_pages(spark, tables), TV, keep=("file_name",))
    return curate_pages(pages, genre_codes(spark, tables), TV)


def page_lineage(spark: SparkSession, tables: str) -> DataFrame:
    """Kind, fetch time and page number from each landed movie file's name.

    Names that break raw/{kind}/{yyyyMMdd}_{HHmmss}_{page}.json, or carry an
    unreal time or a page below 1, get NULLs and ``name_valid`` false.
    """
    files = movie_pages(spark, tables).select("file_name", "page").dropDuplicates(["file_name"])
    valid = names_a_page("file_name")
    out = files.select(
        "file_name",
        F.when(valid, name_kind("file_name")).alias("kind"),
        F.when(valid, fetch_time("file_name")).alias("fetched_at"),
        F.when(valid, name_page("file_name")).alias("name_page"),
        valid.alias("name_valid"),
        "page",
    )
    return out.select("file_name", "kind", "fetched_at", "name_page", "name_valid", F.coalesce(F.col("name_page") == F.col("page"), F.lit(False)).alias("page_matches"))


def replayed_page_files(spark: SparkSession, tables: str) -> DataFrame:
    """Movie page files listed more than once, and whether all their rows are identical.

    Rows are compared by two independent 64-bit hashes of the whole row, so only
    24 bytes per row are shuffled, never the pages themselves.
    """
    pages = movie_pages(spark, tables)
    row = F.to_json(F.struct(*pages.columns), {"ignoreNullFields": "false"})  # hashes of the columns would skip NULLs
    hashed = pages.select("file_name", F.xxhash64(row).alias("h1"), F.xxhash64(F.lit("salt"), row).alias("h2"))
    agg = hashed.groupBy("file_name").agg(
        F.count("*").alias("copies"),
        ((F.min("h1") == F.max("h1")) & (F.min("h2") == F.max("h2"))).alias("identical"),
    )
    return agg.where(F.col("copies") > 1)


def land_raw_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Land every listed object once in a raw zone (text, partitioned by kind and
    fetch date) and read the zone back."""
    zone = new_work_dir(spark, "raw-zone")
    objs = landed_pages(spark, tables).select("file_name", "kind", "body", "landed_at")
    land_objects(objs, zone)
    return read_raw_zone(spark, zone).select("file_name", "kind", "fetched_at", "page", "body")


def archive_raw_zone(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Pack every landed object into the archive at ``folder`` and return its manifest.

    The manifest counts, per kind and fetch date, what the archive holds when
    read back, so that it can be checked before anyone deletes the originals.
    """
    folder = folder or new_work_dir(spark, "archive")
    archive_objects(landed_pages(spark, tables), folder)
    day = F.when(names_a_page("file_name"), utc_date(fetch_time("file_name"))).alias("fetch_date")
    held = read_archive(spark, folder).select("kind", day, "file_name", "landed_at", F.octet_length("body").cast("bigint").alias("bytes"))
    files = held.groupBy("kind", "fetch_date", "file_name").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"), F.min("landed_at").alias("landed_at"))
    return files.groupBy("kind", "fetch_date").agg(
        F.sum("n").alias("objects"), F.count("*").alias("files"), F.sum("bytes").alias("bytes"), F.min("landed_at").alias("first_landed_at")
    )


# Equivalent SQL (DuckDB).

_DOC = "CAST(regexp_replace(body, '^' || chr(65279), '') AS VARCHAR)"

VALID_BODY_SQL = f"""
SELECT *, CASE
  WHEN NOT json_valid(doc) THEN 'not_json'
  WHEN json_type(doc, '$.page') IN ('BIGINT', 'UBIGINT') AND json_type(doc, '$.results') = 'ARRAY' THEN NULL
  WHEN json_exists(doc, '$.status_code') AND NOT json_exists(doc, '$.results') THEN 'error_body'
  ELSE 'wrong_shape' END AS reason
FROM (SELECT * REPLACE (timezone('UTC', landed_at) AS landed_at), {_DOC} AS doc FROM landed_pages)
"""

QUARANTINE_SQL = f"""
SELECT DISTINCT file_name, landed_at, kind, size_bytes, reason FROM ({VALID_BODY_SQL}) WHERE reason IS NOT NULL
"""

LOADED_PAGES_SQL = f"""
SELECT DISTINCT file_name,
       try_strptime(regexp_extract(file_name, '(\\d{{8}}_\\d{{6}})_\\d+\\.json$', 1), '%Y%m%d_%H%M%S') AS fetched_at,
       CAST(doc ->> '$.page' AS BIGINT) AS page,
       CAST(doc ->> '$.total_pages' AS BIGINT) AS total_pages,
       CAST(doc ->> '$.total_results' AS BIGINT) AS total_results,
       CAST(json_array_length(doc, '$.results') AS BIGINT) AS record_count,
       CAST(len(list_distinct(list_filter(CAST(json_extract(doc, '$.results[*].id') AS BIGINT[]), lambda x: x IS NOT NULL))) AS BIGINT) AS distinct_ids,
       CAST(coalesce(list_sum(list_filter(CAST(json_extract(doc, '$.results[*].vote_count') AS BIGINT[]), lambda x: x IS NOT NULL)), 0) AS BIGINT) AS vote_sum
FROM ({VALID_BODY_SQL}) WHERE reason IS NULL AND kind = 'movie'
"""

REPLAYED_FILES_SQL = """
SELECT file_name, count(*) AS copies, count(DISTINCT md5(CAST(to_json(p) AS VARCHAR))) = 1 AS identical
FROM movie_pages p GROUP BY file_name HAVING count(*) > 1
"""

PAGE_LINEAGE_SQL = r"""
SELECT file_name,
       CASE WHEN ok THEN regexp_extract(file_name, '^raw/([^/]+)/', 1) END AS kind,
       CASE WHEN ok THEN ts END AS fetched_at,
       CASE WHEN ok THEN np END AS name_page,
       ok AS name_valid,
       coalesce(CASE WHEN ok THEN np END = page, false) AS page_matches
FROM (
  SELECT file_name, page, ts, np,
         coalesce(regexp_full_match(file_name, 'raw/[^/]+/\d{8}_\d{6}_\d+\.json') AND ts IS NOT NULL AND np >= 1, false) AS ok
  FROM (
    SELECT DISTINCT file_name, page,
           try_strptime(regexp_extract(file_name, '(\d{8}_\d{6})_\d+\.json$', 1), '%Y%m%d_%H%M%S') AS ts,
           try_cast(regexp_extract(file_name, '_(\d+)\.json$', 1) AS BIGINT) AS np
    FROM movie_pages
  )
)
"""

_MOVIE_JSON = (
    '[{"adult":"BOOLEAN","backdrop_path":"VARCHAR","genre_ids":["BIGINT"],"id":"BIGINT","original_language":"VARCHAR",'
    '"original_title":"VARCHAR","overview":"VARCHAR","popularity":"DOUBLE","poster_path":"VARCHAR","release_date":"VARCHAR",'
    '"title":"VARCHAR","video":"BOOLEAN","vote_average":"DOUBLE","vote_count":"BIGINT"}]'
)
_TV_JSON = (
    '[{"adult":"BOOLEAN","backdrop_path":"VARCHAR","first_air_date":"VARCHAR","genre_ids":["BIGINT"],"id":"BIGINT","name":"VARCHAR",'
    '"origin_country":["VARCHAR"],"original_language":"VARCHAR","original_name":"VARCHAR","overview":"VARCHAR","popularity":"DOUBLE",'
    '"poster_path":"VARCHAR","vote_average":"DOUBLE","vote_count":"BIGINT"}]'
)


def _raw_pages_sql(kind: str, structure: str) -> str:
    return (
        f"(SELECT file_name, CAST(doc ->> '$.page' AS BIGINT) AS page, from_json(json_extract(doc, '$.results'), '{structure}') AS results "
        f"FROM ({VALID_BODY_SQL}) WHERE reason IS NULL AND kind = '{kind}')"
    )


RAW_CATALOG_SQL = CURATED_CATALOG_SQL.replace("FROM movie_pages", f"FROM {_raw_pages_sql('movie', _MOVIE_JSON)}")

_TV_LATEST_SQL = LATEST_RECORDS_SQL.replace("FROM movie_pages", f"FROM {_raw_pages_sql('tv', _TV_JSON)}")

TV_CATALOG_SQL = f"""
WITH l AS ({_TV_LATEST_SQL}),
names AS (
  SELECT id, string_agg(category, ', ' ORDER BY i) AS genre
  FROM (SELECT id, i, genre_ids[i] AS code FROM (SELECT id, genre_ids, generate_subscripts(genre_ids, 1) AS i FROM l)) b
  JOIN genre_codes g ON g.id_cat = b.code GROUP BY id
)
SELECT l.id, l.name, l.original_name, l.first_air_date, l.original_language,
       coalesce(nullif(array_to_string(l.origin_country, ', '), ''), 'empty') AS origin_country,
       l.popularity, l.vote_average, l.vote_count,
       coalesce(nullif(array_to_string(l.genre_ids, ', '), ''), 'empty') AS genre_ids,
       coalesce(n.genre, 'empty') AS genre
FROM l LEFT JOIN names n USING (id)
"""


def tv_unknown_genre_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Genre codes that curated tv shows carry but the lookup lacks, with how many
    shows carry each and the smallest such id, so the lookup can be extended."""
    pages = parse_pages(landed_pages(spark, tables), TV, keep=("file_name",))
    shows = latest_records(pages, TV).select("id", F.explode(F.array_distinct("genre_ids")).alias("genre_id")).where(F.col("genre_id").isNotNull())
    known = genre_codes(spark, tables).select(F.col("id_cat").alias("genre_id"))
    return shows.join(known, "genre_id", "left_anti").groupBy("genre_id").agg(F.count("*").alias("titles"), F.min("id").alias("example_id"))


TV_UNKNOWN_CODES_SQL = f"""
SELECT genre_id, count(DISTINCT id) AS titles, min(id) AS example_id
FROM (SELECT id, unnest(genre_ids) AS genre_id FROM ({_TV_LATEST_SQL}))
WHERE genre_id IS NOT NULL AND genre_id NOT IN (SELECT id_cat FROM genre_codes)
GROUP BY genre_id
"""

ALL_KINDS_SQL = f"""
WITH l AS ({_TV_LATEST_SQL}),
names AS (
  SELECT id, string_agg(category, ', ' ORDER BY i) AS genre
  FROM (SELECT id, i, genre_ids[i] AS code FROM (SELECT id, genre_ids, generate_subscripts(genre_ids, 1) AS i FROM l)) b
  JOIN tv_genre_codes g ON g.id_cat = b.code GROUP BY id
)
SELECT 'movie' AS kind, * FROM ({RAW_CATALOG_SQL})
UNION ALL
SELECT 'tv', coalesce('{TV.image_prefix}' || backdrop_path, 'empty'), coalesce(nullif(array_to_string(genre_ids, ', '), ''), 'empty'), id,
       original_language, original_name, CASE WHEN overview = '' THEN 'empty' ELSE overview END, popularity,
       coalesce('{TV.image_prefix}' || poster_path, 'empty'), first_air_date, name, vote_average, vote_count, coalesce(genre, 'empty')
FROM l LEFT JOIN names USING (id)
"""

ARCHIVE_MANIFEST_SQL = r"""
WITH o AS (SELECT kind, file_name, body, min(timezone('UTC', landed_at)) AS landed_at FROM landed_pages GROUP BY ALL),
d AS (
  SELECT *, CASE WHEN regexp_full_match(file_name, 'raw/[^/]+/\d{8}_\d{6}_\d+\.json') AND try_cast(regexp_extract(file_name, '_(\d+)\.json$', 1) AS BIGINT) >= 1
            THEN CAST(try_strptime(regexp_extract(file_name, '(\d{8}_\d{6})_\d+\.json$', 1), '%Y%m%d_%H%M%S') AS DATE) END AS fetch_date
  FROM o
)
SELECT kind, fetch_date, count(*) AS objects, count(DISTINCT file_name) AS files, CAST(sum(strlen(body)) AS BIGINT) AS bytes, min(landed_at) AS first_landed_at
FROM d GROUP BY kind, fetch_date
"""
