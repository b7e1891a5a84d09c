"""Adding columns that Python computes from Arrow batches, and reports on arrays of text spans."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedreel.session import new_work_dir

TEXTS_BYTES = 1_500_000
"""Texts are taken from Arrow into Python strings in groups of about this many bytes."""


def in_small_batches(df: DataFrame, rows: int = 500) -> DataFrame:
    """`df`, its session told to read Parquet and to hand rows to Python in batches of at most so many.

    Whole documents are large: a batch of Spark's default size can take a good part
    of an executor's memory, once in Spark and once in Python. The settings stay.
    """
    conf = df.sparkSession.conf
    for setting in ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize"):
        if not 0 < int(conf.get(setting)) <= rows:
            conf.set(setting, str(rows))
    return df


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The rows stored in a new folder below the session's shared one and read back: a lost executor costs no earlier step."""
    folder = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def add_columns(df: DataFrame, added: str, task: Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]]) -> DataFrame:
    """`df` with the columns of the schema text `added`; columns of the same names are replaced.

    `task` runs once per task and returns the function that computes the new
    columns of one batch, so it may keep tables between batches.
    """
    fields = StructType.fromDDL(added)
    names = {f.name.lower() for f in fields}
    stay = [c for c in df.columns if c.lower() not in names]
    schema = StructType([f for f in df.schema if f.name.lower() not in names] + list(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = task()
        for batch in batches:
            made = compute(batch)
            yield pa.RecordBatch.from_arrays([batch.column(batch.schema.get_field_index(c)) for c in stay] + made, names=stay + [f.name for f in fields])

    return df.mapInArrow(run, schema)


def text_groups(column: pa.Array) -> Iterator[list[str]]:
    """The texts of a column as Python strings, group by group; NULL reads as ''."""
    column = pc.fill_null(column, "")
    sizes = pc.binary_length(column).to_numpy(zero_copy_only=False)
    at, held = 0, 0
    for row, size in enumerate(sizes):
        if held and held + size > TEXTS_BYTES:
            yield column.slice(at, row - at).to_pylist()
            at, held = row, 0
        held += int(size)
    if at < len(column):
        yield column.slice(at).to_pylist()


def count_of_kind(spans: Column, kind: str) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def list_spans(spans: Column) -> Column:
    """The spans as text, in their order: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
