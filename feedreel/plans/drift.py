"""Changes in the shape of the raw feed: fields that came, went or changed their type."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedreel.functions.columns import fetch_time, names_a_page, utc_date
from feedreel.plans.raw_zone import landed_pages
from feedreel.sources.pages import ERROR_BODY, NOT_JSON, classify_bodies

TYPES = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): ""}


def add_fields(value: object, path: str, found: set[tuple[str, str]]) -> None:
    """Adds (path, type) of every field below a JSON value; the type of null is ''."""
    for name, inner in value.items() if isinstance(value, dict) else (("[]", x) for x in value):
        at = f"{path}{name}" if name == "[]" or not path else f"{path}.{name}"
        found.add((at, TYPES[type(inner)]))
        if isinstance(inner, dict | list):
            add_fields(inner, at, found)


def field_types(bodies: DataFrame) -> DataFrame:
    """Distinct (kind, fetch_date, field, type) over rows (kind, fetch_date, body) of JSON objects: each batch's inferred schema."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple, set] = {}
            for kind, date, body in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                add_fields(json.loads(body), "", found.setdefault((kind, date), set()))
            rows = [(*key, *field) for key, fields in found.items() for field in fields]
            columns = zip(*rows, strict=True) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.date32(), pa.string(), pa.string()), strict=True)], names=["kind", "fetch_date", "field", "type"])

    return bodies.select("kind", "fetch_date", "body").mapInArrow(run, "kind string, fetch_date date, field string, type string").distinct()


def schema_changes(types: DataFrame) -> DataFrame:
    """Rows (kind, fetch_date, field, change, types) where a batch's fields differ from those of earlier batches.

    ``types`` has a batch's fields with their types (:func:`field_types`). It grows
    with days and fields, not with documents.
    """
    batches = types.select("kind", "fetch_date").distinct()
    by_kind = Window.partitionBy("kind")
    after = F.lead("fetch_date").over(by_kind.orderBy("fetch_date"))
    batches = batches.select("kind", "fetch_date", after.alias("next"), F.min("fetch_date").over(by_kind).alias("start"))
    fields = types.groupBy("kind", "field").agg(F.min("fetch_date").alias("first"), F.max("fetch_date").alias("last"), F.min(F.when(F.col("type") != "", F.col("fetch_date"))).alias("typed"))
    firsts = types.groupBy("kind", "field", "type").agg(F.min("fetch_date").alias("fetch_date"))
    names = F.array_join(F.sort_array(F.collect_list(F.when(F.col("type") != "", F.col("type")))), ",").alias("types")
    seen = firsts.groupBy("kind", "field", "fetch_date").agg(names).join(fields, ["kind", "field"])
    change = F.when(F.col("fetch_date") == F.col("first"), "new").when((F.col("typed") < F.col("fetch_date")) & (F.col("types") != ""), "retyped")
    came = seen.join(batches.select("kind", "start").distinct(), "kind").where("fetch_date > start").withColumn("change", change).where("change is not null")
    gone = fields.join(batches.where("next is not null").select("kind", F.col("fetch_date").alias("last"), F.col("next").alias("fetch_date")), ["kind", "last"])
    columns = ["kind", "fetch_date", "field", "change", "types"]
    return came.select(columns).unionByName(gone.withColumns({"change": F.lit("gone"), "types": F.lit("")}).select(columns))


def feed_schema_drift(spark: SparkSession, tables: str) -> DataFrame:
    """The days on which documents of the raw zone gained, lost or retyped a field, error documents aside."""
    named = classify_bodies(landed_pages(spark, tables).where(names_a_page("file_name")))
    objects = named.where(~F.coalesce(F.col("reason"), F.lit("")).isin(NOT_JSON, ERROR_BODY) & F.schema_of_variant("_doc").startswith("OBJECT"))
    text = F.regexp_replace("body", "^\ufeff", "").alias("body")
    return schema_changes(field_types(objects.select("kind", utc_date(fetch_time("file_name")).alias("fetch_date"), text)))
