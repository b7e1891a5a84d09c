"""Deduplication and the cleaning rules of the curated catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedreel.functions.columns import add_prefix, fill_blank, fill_null, join_array
from feedreel.operators.enrich import decode_codes, label_text
from feedreel.operators.reshape import page_records
from feedreel.presets import EMPTY, FeedPreset

# Order of preference between copies of one record: latest fetch, then the
# highest page, then the latest position on the page. The file name only breaks
# ties between copies that the feed promises to be identical.
def latest_first() -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in ("fetched_at", "page", "position", "file_name")]


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None) -> DataFrame:
    """One row per key: an arbitrary one, or the first under ``order_by``.

    With an order, ``row_number() == 1`` lets Spark insert a partial
    ``WindowGroupLimit`` before the shuffle, so every map task ships at most one
    row per key: a key holding a third of the rows costs no more shuffle than
    any other.
    """
    if not order_by:
        return df.dropDuplicates(list(keys))
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_records(pages: DataFrame, preset: FeedPreset) -> DataFrame:
    """One record per key from pages: the copy of the latest fetch.

    Columns: the record fields, then ``fetched_at``, ``file_name``, ``page``,
    ``position``.
    """
    fields = preset.record.fieldNames()
    records = page_records(pages.select("file_name", "page", "results"), fields)
    return dedupe_by_key(records, [preset.key], latest_first()).select(*fields, "fetched_at", "file_name", "page", "position")


def curate_records(records: DataFrame, dim: DataFrame, preset: FeedPreset, strategy: str = "auto", labels: str | None = None) -> DataFrame:
    """Apply the catalog's column rules to records that are already one per key.

    * image paths get the link prefix, then NULL becomes the sentinel;
    * the code array becomes text (sentinel for NULL or []), and its names are
      decoded in code order into ``preset.label`` (sentinel when none is known);
    * chosen text columns turn '' into the sentinel, NULL stays NULL;
    * list columns are rendered as text.

    ``labels``, if given, also keeps the decoded names as an array column.
    """
    decoded = decode_codes(records, preset.codes, dim, preset.key, output="_labels", strategy=strategy)
    derived = {preset.label: label_text(F.col("_labels")), preset.codes: fill_blank(join_array(preset.codes), EMPTY)}
    for c in preset.image_columns:
        derived[c] = fill_null(add_prefix(c, preset.image_prefix), EMPTY)
    for c in preset.blank_to_empty:
        derived[c] = fill_blank(c, EMPTY)
    for c in preset.list_columns:
        derived[c] = fill_blank(join_array(c), EMPTY)
    out = decoded.withColumns(derived)
    if labels:
        return out.select(*preset.output, F.col("_labels").alias(labels))
    return out.select(*preset.output)


def curate_pages(pages: DataFrame, dim: DataFrame, preset: FeedPreset, strategy: str = "auto") -> DataFrame:
    """Typed pages to the curated table: one row per key, latest fetch kept.

    Plan: scan, explode, one shuffle on the key (with a partial top-1 per key
    before it), then projections. The small lookup is a map literal.
    """
    return curate_records(latest_records(pages, preset), dim, preset, strategy)
