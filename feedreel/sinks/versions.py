"""A keyed table kept in named versions that share their unchanged parts.

Rows are spread over buckets by a hash of the key. A version is a list with the
folder of every bucket; an upsert reads and writes only the buckets that its rows
fall into and takes the other folders over from the version before. The list is one
small file, so a version appears at once or not at all, and readers of any version
keep theirs while new ones are written.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedreel.operators.clean import dedupe_by_key
from feedreel.sinks.catalog import delete_folder, list_files, list_folders

LIST = "bucket int, part string"
BUCKET_ROWS = 200_000
LAYERS = 24


def buckets_for(rows: int) -> int:
    """Buckets for a table that will hold about so many rows."""
    return 1 + rows // BUCKET_ROWS


def upsert(new: DataFrame, old: DataFrame, key: str = "id") -> DataFrame:
    """Every new row, plus the old rows whose key the new rows lack. Old rows with a NULL key stay."""
    kept = old.join(new.select(F.col(key).alias("__key")), F.col(key) == F.col("__key"), "left_anti")
    return new.unionByName(kept.select(*new.columns))


class VersionedTable:
    """The table below ``folder``, whose rows have the columns of ``schema`` and at most one row per ``key``.

    ``buckets`` is fixed when the first version is written: choose it so that a
    bucket's rows fit one task (:func:`buckets_for`). Version names sort in the order
    of their making.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, key: str = "id", buckets: int = 1):
        self.spark, self.folder, self.schema, self.key = spark, folder.rstrip("/"), schema, key
        self.buckets = buckets
        self.made: set[str] = set()
        self.lists: dict[str, dict[int, str]] = {}

    def names(self) -> list[str]:
        """The versions that can be read, the oldest first. One whose list was never finished has no file."""
        lists = f"{self.folder}/versions"
        return sorted(name for name in list_folders(self.spark, lists) if any(f.startswith("part-") for f in list_files(self.spark, f"{lists}/{name}")))

    def parts(self, name: str) -> dict[int, str]:
        """The folder of each bucket in a version, '' for an empty one."""
        if name not in self.lists:
            self.lists[name] = {r.bucket: r.part for r in self.spark.read.schema(LIST).parquet(f"{self.folder}/versions/{name}").collect()}
        return self.lists[name]

    def read(self, name: str | None = None, buckets: Iterable[int] | None = None) -> DataFrame:
        """The rows of a version, by default the latest; of all buckets or of some."""
        names = [name] if name else self.names()[-1:]
        parts = self.parts(names[0]) if names else {}
        paths = [f"{self.folder}/{parts[b]}/bucket={b}" for b in sorted(parts if buckets is None else buckets) if parts.get(b)]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def upsert(self, name: str, new: DataFrame, order_by: Sequence[Column] | None = None, stored: bool = False) -> list[int]:
        """Makes version ``name``: the latest one with the rows of ``new`` added or put in place of those with their key.

        With an order, the first of the old and new rows of a key stays instead. The new
        rows are read twice, so they are stored first unless ``stored`` says that they are.
        Returns the buckets that were written.
        """
        names = self.names_before(name)
        parts = dict(self.parts(names[-1])) if names else dict.fromkeys(range(self.buckets), "")
        bucket = F.pmod(F.xxhash64(self.key), F.lit(len(parts))).cast("int")
        staged, data = (f"data/{uuid.uuid4().hex}" for _ in range(2))
        new = new.select(self.schema.names)
        if not stored:
            new.write.parquet(f"{self.folder}/{staged}")
            self.made.add(staged)
            new = self.spark.read.schema(self.schema).parquet(f"{self.folder}/{staged}")
        touched = sorted(r.bucket for r in new.select(bucket.alias("bucket")).distinct().collect()) if len(parts) > 1 else [0]
        if touched:
            old = self.read(names[-1], touched) if names else self.read()
            merged = dedupe_by_key(new.unionByName(old), [self.key], order_by) if order_by else upsert(new, old, self.key)
            merged.withColumn("bucket", bucket).repartition(len(touched), "bucket").write.partitionBy("bucket").parquet(f"{self.folder}/{data}")
            self.made.add(data)
            parts.update(dict.fromkeys(touched, data))
        self.finish(name, parts)
        self.remove(staged)
        return touched

    def names_before(self, name: str) -> list[str]:
        """All versions, checked to be older than the new one."""
        names = self.names()
        if names and name <= names[-1]:
            raise ValueError(f"version {name} doesn't follow {names[-1]}")
        return names

    def finish(self, name: str, parts: dict[int, str]) -> None:
        """Makes a version readable."""
        self.spark.createDataFrame(sorted(parts.items()), LIST).coalesce(1).write.parquet(f"{self.folder}/versions/{name}")
        self.made.add(f"versions/{name}")
        self.lists[name] = parts

    def remove(self, part: str) -> None:
        """Deletes a folder that this object made."""
        if part in self.made:
            delete_folder(self.spark, f"{self.folder}/{part}")
            self.made.discard(part)

    def retain(self, keep: int) -> list[str]:
        """Removes all but the latest ``keep`` versions, and every bucket that no version left needs.

        Only folders that this object made are deleted. Those made by earlier runs are
        returned, for whoever looks after the storage to delete.
        """
        names = self.names()
        old, left = names[:-keep], names[-keep:]
        needed = {(part, bucket) for name in left for bucket, part in self.parts(name).items()}
        unneeded = {(part, bucket) for name in old for bucket, part in self.parts(name).items() if part} - needed
        others = [f"versions/{name}" for name in old if f"versions/{name}" not in self.made]
        for name in old:
            self.remove(f"versions/{name}")
        for part, bucket in unneeded:
            if part in self.made:
                delete_folder(self.spark, f"{self.folder}/{part}/bucket={bucket}")
            else:
                others.append(f"{part}/bucket={bucket}")
        return sorted(f"{self.folder}/{x}" for x in others)


class LayeredTable(VersionedTable):
    """A versioned table for upserts that reach all over it: each writes its own rows only, as one more layer.

    A reader takes the row of each key from the highest layer that has it; no key is
    NULL. A version that would need more than ``LAYERS`` is written whole. Layers are
    listed in the place of buckets.
    """

    def read(self, name: str | None = None, buckets: Iterable[int] | None = None) -> DataFrame:
        """The rows of a version, by default the latest; of all layers or of some."""
        rows = super().read(name, buckets)
        if not rows.inputFiles():
            return rows
        layer = F.regexp_extract("_metadata.file_path", r"/bucket=(\d+)/[^/]*$", 1).cast("int")
        return dedupe_by_key(rows.withColumn("_layer", layer), [self.key], [F.desc("_layer")]).drop("_layer")

    def upsert(self, name: str, new: DataFrame, order_by: Sequence[Column] | None = None, stored: bool = False) -> list[int]:
        """Makes version ``name`` from the latest one and the rows of ``new``, which take the place of those with their key."""
        if order_by:
            raise ValueError("new rows always take the place of old ones here")
        names = self.names_before(name)
        parts = dict(self.parts(names[-1])) if names else {}
        layer, data = max(parts, default=-1) + 1, f"data/{uuid.uuid4().hex}"
        new = new.select(self.schema.names)
        if len(parts) >= LAYERS:
            new, parts = upsert(new, self.read(names[-1]), self.key), {}
        new.write.parquet(f"{self.folder}/{data}/bucket={layer}")
        self.made.add(data)
        self.finish(name, parts | {layer: data})
        return [layer]
