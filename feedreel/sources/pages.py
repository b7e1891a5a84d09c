"""Reading landed page documents.

Raw objects arrive as text bodies (one JSON document each, single-line or
pretty-printed, possibly with a byte-order mark). Each body is parsed once into
Spark's VARIANT type; validity, the rejection reason and the typed page are all
read from that one parse, with the preset's declared record schema (no
inference pass; unknown fields are ignored, integer-written doubles widen).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedreel.presets import FeedPreset

NOT_JSON = "not_json"
ERROR_BODY = "error_body"
WRONG_SHAPE = "wrong_shape"

# Variant type names of JSON integers. A decimal without places may also have been written as 1.0.
INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT)$"
WHOLE_DECIMAL = r"^DECIMAL\(\d+,0\)$"
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def _text(body: str | Column) -> Column:
    b = F.col(body) if isinstance(body, str) else body
    return F.regexp_replace(b, "^\ufeff", "")


def document(body: str | Column) -> Column:
    """The body as a VARIANT after dropping one leading U+FEFF; NULL when not JSON.

    The parser stops after the first complete value, so the body is parsed as
    the first of two array elements: only when the second one is found right
    behind it does nothing else trail after the document.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), _text(body), F.lit(',"end"]')))
    alone = (F.try_variant_get(pair, "$[1]", "string") == "end") & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(pair, "$[0]", "variant"))


def _has(doc: Column, path: str) -> Column:
    return F.try_variant_get(doc, path, "variant").isNotNull()


def rejection(doc: Column, body: Column) -> Column:
    """Why a parsed body is not a usable page, or NULL when it is one.

    A usable page is a JSON object whose ``page`` is an integer and whose
    ``results`` is an array. Reasons, in order: ``not_json``, ``error_body``
    (has ``status_code`` and no ``results``), ``wrong_shape``.
    """
    page_type = F.schema_of_variant(F.try_variant_get(doc, "$.page", "variant"))
    is_array = F.try_variant_get(doc, "$.results", "array<variant>").isNotNull()
    written = F.when(page_type.rlike(WHOLE_DECIMAL), F.get_json_object(_text(body), "$.page"))
    valid = F.coalesce(page_type.rlike(INTEGER_TYPES) | F.coalesce(written.rlike(r"^-?[0-9]+$"), F.lit(False)), F.lit(False)) & is_array
    return (
        F.when(doc.isNull(), F.lit(NOT_JSON))
        .when(valid, F.lit(None).cast("string"))
        .when(_has(doc, "$.status_code") & ~_has(doc, "$.results"), F.lit(ERROR_BODY))
        .otherwise(F.lit(WRONG_SHAPE))
    )


def typed_page(doc: Column, record: T.StructType) -> list[Column]:
    """Page columns read from a VARIANT document with the declared record schema."""
    return [
        F.try_variant_get(doc, "$.page", "bigint").alias("page"),
        F.try_variant_get(doc, "$.results", T.ArrayType(record).simpleString()).alias("results"),
        F.try_variant_get(doc, "$.total_pages", "bigint").alias("total_pages"),
        F.try_variant_get(doc, "$.total_results", "bigint").alias("total_results"),
    ]


def classify_bodies(objects: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_doc`` (the parsed VARIANT) and ``reason`` (NULL for a usable page).

    Of a key repeated in one object the last value counts, as for most JSON
    readers; the session is told so, since Spark refuses such documents otherwise.
    """
    objects.sparkSession.conf.set(REPEATED_KEYS, "true")
    with_doc = objects.withColumn("_doc", document(body))
    return with_doc.withColumn("reason", rejection(F.col("_doc"), F.col(body)))


def parse_pages(objects: DataFrame, preset: FeedPreset, keep: tuple[str, ...] = ("file_name", "landed_at")) -> DataFrame:
    """Usable pages of one kind as typed rows: ``keep`` columns plus page fields."""
    c = classify_bodies(objects.where(F.col("kind") == preset.kind))
    return c.where(F.col("reason").isNull()).select(*keep, *typed_page(F.col("_doc"), preset.record))


def bad_objects(objects: DataFrame, keep: tuple[str, ...] = ("file_name", "landed_at", "kind", "size_bytes")) -> DataFrame:
    """Objects whose body is not a usable page, with the reason."""
    c = classify_bodies(objects)
    return c.where(F.col("reason").isNotNull()).select(*keep, "reason")


def read_json_pages(spark: SparkSession, path: str, preset: FeedPreset, layout: str = "document") -> DataFrame:
    """Scan page files with the declared page schema, keeping each file's path.

    ``layout='document'`` reads one (possibly pretty-printed) document per file;
    ``layout='lines'`` reads JSON Lines, one page per line. A document that does
    not parse keeps whatever fields were read before the fault and is flagged
    ``corrupt``; :func:`classify_bodies` on the raw text tells the reason.
    """
    schema = T.StructType(preset.page.fields + [T.StructField("_corrupt", T.StringType())])
    reader = spark.read.schema(schema).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt")
    if layout == "document":
        reader = reader.option("multiLine", "true")
    elif layout != "lines":
        raise ValueError("layout must be 'document' or 'lines'")
    df = reader.json(path)
    return df.select(
        F.col("_metadata.file_path").alias("file_path"), *preset.page.fieldNames(), F.col("_corrupt").isNotNull().alias("corrupt")
    )
