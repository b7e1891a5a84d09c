"""Publishing a curated table: SQL views, Parquet tables and a single CSV file.

Paths are Hadoop URIs, so the same code writes to a local folder, HDFS or
object storage. Files are moved with Hadoop's FileSystem API on the driver
(metadata operations only; the data is written by the executors).
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# NULL is written as \N so that it stays distinct from '' (written as "") and
# from any text; quotes are doubled, padding is kept.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
STRETCH = 1 << 26
"""Bytes of a joined file that one task copies."""


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL as a session view, replacing one of the same name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def save_table(df: DataFrame, name: str, mode: str = "errorifexists") -> DataFrame:
    """Write a managed Parquet table. By default fail, untouched, if it exists."""
    df.write.format("parquet").mode(mode).saveAsTable(name)
    return df.sparkSession.table(name)


def save_external_table(df: DataFrame, name: str, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write Parquet files under ``path`` and register table ``name`` over them.

    Dropping the table later leaves the files in place.
    """
    df.write.format("parquet").mode(mode).option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def create_table(spark: SparkSession, name: str, query: str | None = None, columns: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Create a Parquet table from a SQL query, or an empty one from (name, type) pairs.

    Fails if the name is taken.
    """
    if (query is None) == (columns is None):
        raise ValueError("give exactly one of query or columns")
    if query is not None:
        spark.sql(f"CREATE TABLE {name} USING parquet AS {query}")
    else:
        cols = ", ".join(f"`{c}` {t}" for c, t in columns)
        spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet")
    return spark.table(name)


def create_database(spark: SparkSession, name: str, location: str) -> str:
    """A database whose managed tables live under ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def _hadoop(spark: SparkSession):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jvm, conf


def _fs(spark: SparkSession, path: str):
    jvm, conf = _hadoop(spark)
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the plain files directly under ``folder``."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly under ``folder``."""
    fs, p = _fs(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder with all it holds. Callers pass only folders that they made themselves."""
    fs, p = _fs(spark, folder)
    fs.delete(p, True)


def _marked_text(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    """Text cells that look like the NULL marker behind backslashes, rewritten."""
    texts = [f.name for f in df.schema if f.dataType.simpleString() == "string"]
    return df.withColumns({c: F.regexp_replace(F.col(f"`{c}`"), pattern, replacement) for c in texts})


def _join_local_files(spark: SparkSession, parts: list[tuple[str, int]], target: str) -> None:
    """Copy (path, size) files of a shared mount one after another into a new file; each task fills a stretch of it."""
    places = list(zip(parts, accumulate((size for _, size in parts), initial=0)))
    total = sum(size for _, size in parts)

    def fill(row) -> None:
        with open(os.open(target, os.O_WRONLY | os.O_CREAT, 0o644), "wb") as out:
            out.seek(row.id)
            for (path, size), first in places:
                at, end = max(first, row.id), min(first + size, row.id + STRETCH)
                if at < end:
                    with open(path, "rb") as part:
                        part.seek(at - first)
                        while at < end:
                            data = part.read(min(end - at, 1 << 20))
                            if not data:
                                raise OSError(f"{path} is shorter than {size} bytes")
                            out.write(data)
                            at += len(data)

    spark.range(0, total, STRETCH, -(-total // STRETCH)).foreach(fill)


def export_csv(df: DataFrame, folder: str, file_name: str, single_file: bool = True) -> str:
    """Write ``df`` as CSV with a header, quoting so every value round-trips.

    With ``single_file`` the parts are written in parallel into a staging folder
    made by this call and joined there: on a shared mount each task copies a
    stretch of the file, file systems that can join files do so themselves, and
    only on others a single task writes all rows. The file is renamed onto
    ``folder/file_name`` in a single overwrite-rename, so a previous export is
    replaced, never left beside the new one. Read it back with
    :func:`read_csv`. Without ``single_file`` the parts are written in parallel
    into ``folder/file_name`` as a directory.
    """
    spark = df.sparkSession
    df = _marked_text(df, r"^(\\+N)\z", r"\\$1")  # one more backslash tells text from the NULL marker
    target = f"{folder.rstrip('/')}/{file_name}"
    if not single_file:
        df.write.mode("overwrite").options(**CSV_OPTIONS).csv(target)
        return target
    staging = f"{folder.rstrip('/')}/.staging-{uuid.uuid4().hex}"
    fs, staging_path = _fs(spark, staging)
    jvm, conf = _hadoop(spark)
    local = fs.getScheme() == "file"
    if local or fs.hasPathCapability(staging_path, "fs.capability.paths.concat"):
        spark.createDataFrame([], df.schema).write.options(**CSV_OPTIONS).csv(staging)  # the header
        head = _parts(fs, staging_path)
        df.write.mode("append").options(**CSV_OPTIONS | {"header": "false"}).csv(staging)
        names = {s.getPath().getName() for s in head}
        rows = [s for s in _parts(fs, staging_path) if s.getPath().getName() not in names and s.getLen()]
        whole = head[0].getPath()
        if local:
            whole = jvm.org.apache.hadoop.fs.Path(staging_path, "joined")
            _join_local_files(spark, [(s.getPath().toUri().getPath(), s.getLen()) for s in head + rows], whole.toUri().getPath())
        elif rows:
            others = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(rows))
            for i, s in enumerate(rows):
                others[i] = s.getPath()
            fs.concat(whole, others)
    else:
        df.repartition(1).write.mode("errorifexists").options(**CSV_OPTIONS).csv(staging)
        whole = _parts(fs, staging_path)[0].getPath()
    target_path = jvm.org.apache.hadoop.fs.Path(target)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target_path.toUri(), conf)
    rename_opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    rename_opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(whole, target_path, rename_opts)
    fs.delete(staging_path, True)
    return target


def _parts(fs, folder) -> list:
    """The data files that Spark wrote into a folder."""
    return [s for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-")]


def _opens_or_closes(line: str) -> bool:
    """Whether quoted text that holds a line break begins or ends in this line."""
    return line.count('"') % 2 == 1


def _csv_records(lines: RDD) -> RDD:
    """Records, without the header, of a CSV file given as (offset, line) in partitions of its order.

    Whether a partition begins inside quoted text follows from the quotes before
    it. Its first lines then complete the last record of a partition before.
    """

    def until_closed(rows: Iterable) -> Iterator[list[str]]:
        found = []
        for _, line in rows:
            found.append(line)
            if _opens_or_closes(line):
                break
        yield found

    turns = lines.mapPartitions(lambda rows: [sum(_opens_or_closes(line) for _, line in rows)]).collect()
    inside = [before % 2 == 1 for before in accumulate(turns, initial=0)]
    begun_inside = [i for i in range(len(turns)) if inside[i]]
    heads = dict(zip(begun_inside, lines.context.runJob(lines, until_closed, begun_inside))) if begun_inside else {}
    rest: dict[int, list[str]] = {}
    owner = 0
    for i, n in enumerate(turns):
        if inside[i]:
            rest.setdefault(owner, []).extend(heads[i])
        if n or not inside[i]:
            owner = i

    def record(found: list[str]) -> str:
        text = "\n".join(found)
        return text if text.strip(" ") else f'"{text}"'  # Spark's parser passes over blank records

    def whole(i: int, rows: Iterable) -> Iterator[str]:
        foreign, held, is_open, header = i in heads, [], False, False
        for offset, line in rows:
            turn = _opens_or_closes(line)
            if foreign:
                foreign = not turn
                continue
            held.append(line)
            header = offset == 0 if len(held) == 1 else header
            is_open ^= turn
            if not is_open:
                if not header:
                    yield record(held)
                held = []
        if held and not header:
            yield record(held + rest.get(i, []))

    return lines.mapPartitionsWithIndex(whole)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV written by :func:`export_csv` with the given schema, a single file in parallel too."""
    fs, p = _fs(spark, path)
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(schema)
    if fs.getFileStatus(p).isDirectory():
        cells = reader.csv(path)
    else:
        text = "org.apache.hadoop.mapreduce.lib.input.TextInputFormat", "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text"
        lines = spark.sparkContext.newAPIHadoopFile(path, *text, conf={"textinputformat.record.delimiter": "\n"})
        cells = reader.options(header="false", lineSep="\n").csv(_csv_records(lines))
    return _marked_text(cells, r"^\\(\\+N)\z", "$1")


def publish_catalog(df: DataFrame, view: str, table: str, csv_folder: str, csv_name: str) -> DataFrame:
    """Publish one catalog three ways, computing it once.

    The table is (re)written first; the view and the CSV are then read from the
    saved table, so all three hold exactly the same rows. Publishing again
    replaces the table and the CSV file.
    """
    spark = df.sparkSession
    df.write.format("parquet").mode("overwrite").saveAsTable(table)
    saved = spark.table(table)
    register_view(saved, view)
    export_csv(saved, csv_folder, csv_name)
    return saved
