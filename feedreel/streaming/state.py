"""Building blocks for restartable streaming jobs.

* A landing source: files of a folder read as a stream in arrival order, as many
  per micro-batch as make up a fixed size.
* Keyed state: a streaming aggregation in update mode. Spark's checkpointed
  state store holds one row per key; each micro-batch emits only the keys it
  changed.
* An upsert log sink: every micro-batch's changed rows are written to a folder
  named by the batch id, overwriting it if the batch is replayed after a
  failure, so output is exactly once. The current state is the row of the
  highest batch per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH = "_batch"
AVAILABLE_NOW = {"availableNow": True}
BATCH_BYTES = 512 * 1024**2


def landing_stream(spark: SparkSession, folder: str, schema, files_per_batch: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Files landing in ``folder`` as a stream, oldest first.

    A micro-batch takes ``files_per_batch`` files or, by default, files of up to
    ``BATCH_BYTES``. Every micro-batch visits all partitions of the state, however few
    rows it brings, so many small files must not make many batches.
    """
    limit = {"maxBytesPerTrigger": BATCH_BYTES} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return spark.readStream.schema(schema).format(fmt).options(**limit).load(folder)


def upsert_log_writer(path: str, side: Callable[[DataFrame, int], None] | None = None, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each batch's rows under ``path/_batch=<id>``.

    ``transform`` maps the changed rows before writing (for example to curate
    them); ``side``, if given, receives the batch too (for side outputs).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform else batch
        rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH}={batch_id}")
        if side is not None:
            side(batch, batch_id)

    return write


def read_upsert_log(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current state: for each key, its row from the highest batch."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in (*keys, BATCH)]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("latest"))
    return latest.select(*keys, "latest.*")


def keyed_state(
    rows: DataFrame,
    keys: Sequence[str | Column],
    aggs: Sequence[Column],
    log: str,
    checkpoint: str,
    name: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    side: Callable[[DataFrame, int], None] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start a checkpointed streaming aggregation that logs changed keys each batch.

    By default the query runs until the input available at start is consumed
    (``availableNow``); a trigger such as ``{"processingTime": "1 minute"}``
    keeps it running. Starting it again with the same checkpoint resumes where
    it stopped.
    """
    agg = rows.groupBy(*keys).agg(*aggs)
    # An empty first batch, so that the state can be read before any rows arrive.
    empty = rows.sparkSession.createDataFrame([], agg.schema)
    (transform(empty) if transform else empty).write.mode("ignore").parquet(f"{log.rstrip('/')}/{BATCH}=-1")
    return (
        agg.writeStream.queryName(name)
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_log_writer(log, side, transform))
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def append_once(rows: DataFrame, keys: Sequence[str], target: str, checkpoint: str, name: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each key's first row to ``target`` exactly once (streaming deduplication).

    The file sink's commit log makes the append exactly once across restarts.
    """
    return (
        rows.dropDuplicates(list(keys))
        .writeStream.queryName(name)
        .outputMode("append")
        .format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def runs_to_end(trigger: dict | None) -> bool:
    """Whether queries started with ``trigger`` stop once their input is consumed."""
    return trigger is None or bool(trigger.get("availableNow")) or bool(trigger.get("once"))


def run_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for streaming queries to consume their input, surfacing any failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")
