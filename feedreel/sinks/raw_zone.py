"""Landing fetched documents in the raw zone.

The raw zone is a folder of JSON Lines text files, partitioned by ``kind`` and
UTC ``fetch_date``. Each line holds one object: its name, fetch time, page
number and the document text exactly as fetched (JSON string escaping keeps
pretty-printed and invalid documents intact). Landing is append-only and
idempotent: an object whose name is already in the zone is not written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedreel.functions.columns import fetch_time, name_page, utc_date
from feedreel.sinks.catalog import list_files

ZONE_SCHEMA = "file_name string, fetched_at timestamp, page bigint, landed_at timestamp, body string, kind string, fetch_date date"


def _zone_exists(spark: SparkSession, uri: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(uri)
    fs = p.getFileSystem(conf)
    return fs.exists(p) and any(s.getPath().getName().startswith("kind=") for s in fs.listStatus(p))


def read_raw_zone(spark: SparkSession, uri: str) -> DataFrame:
    """The landed objects; ``kind`` and ``fetch_date`` are partition columns, so
    filters on them prune folders."""
    return spark.read.schema(ZONE_SCHEMA).json(uri)


def land_objects(objects: DataFrame, uri: str) -> None:
    """Append objects (``file_name``, ``kind``, ``body``, optional ``landed_at``) not yet landed.

    Within the input, an object listed several times lands once, from its first
    arrival. Nothing is counted on the driver; read the zone back with
    :func:`read_raw_zone`.
    """
    spark = objects.sparkSession
    if "landed_at" not in objects.columns:
        objects = objects.withColumn("landed_at", F.current_timestamp())
    first = Window.partitionBy("file_name").orderBy(F.col("landed_at").asc_nulls_last())
    incoming = (
        objects.select("file_name", "kind", "body", "landed_at")
        .withColumn("_n", F.row_number().over(first))
        .where(F.col("_n") == 1)
        .drop("_n")
        .withColumns({"fetched_at": fetch_time("file_name"), "page": name_page("file_name")})
        .withColumn("fetch_date", utc_date("fetched_at"))
    )
    if _zone_exists(spark, uri):
        landed = read_raw_zone(spark, uri).select("file_name", "kind", "fetch_date")
        dates = incoming.select(F.col("kind").alias("k"), F.col("fetch_date").alias("d")).distinct()
        same_day = (F.col("kind") == F.col("k")) & F.col("fetch_date").eqNullSafe(F.col("d"))  # names without a real time have no date
        landed = landed.join(dates, same_day, "left_semi").select("file_name")
        incoming = incoming.join(landed, "file_name", "left_anti")
    (
        incoming.select("file_name", "fetched_at", "page", "landed_at", "body", "kind", "fetch_date")
        .write.mode("append")
        .partitionBy("kind", "fetch_date")
        .json(uri)
    )


ARCHIVE_SCHEMA = "kind string, file_name string, landed_at timestamp, digest string, body string"


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The archived objects, each with its first arrival and the SHA-256 of its body."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(folder)


def archive_objects(objects: DataFrame, folder: str) -> None:
    """Append to the Parquet archive at ``folder`` every object that it lacks.

    An object is a name of a kind with one body: other bodies under the name are
    objects of their own. Files are sized by their bytes, not by kind or day, and
    each holds a range of fetch times, so a reader of one day skips most of them.
    """
    spark = objects.sparkSession
    key = ["kind", "file_name", "digest"]
    first = Window.partitionBy(*key).orderBy(F.col("landed_at").asc_nulls_last())
    new = objects.select("kind", "file_name", "landed_at", F.sha2("body", 256).alias("digest"), "body")
    new = new.withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1).drop("_n")
    if list_files(spark, folder):
        new = new.join(read_archive(spark, folder).select(*key), key, "left_anti").select(*new.columns)
    new.repartitionByRange("kind", "file_name").sortWithinPartitions("kind", "file_name").write.mode("append").parquet(folder)
