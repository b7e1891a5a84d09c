"""A training corpus from the stored documents, stage by stage.

Toxic documents go, one document of each group of near copies stays, documents
with benchmark text go, live credentials are removed from the texts, and what is
left is encoded. Every stage is written and read again before the next one runs,
so a lost executor costs no earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedreel.llm import credentials, leaks, pieces, similar_texts, toxicity
from feedreel.llm.columns import in_small_batches
from feedreel.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents below their language's toxicity threshold."""
    return toxicity.drop_toxic(in_small_batches(docs), toxicity.train(docs, spark.read.parquet(f"{tables}/labels.parquet")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document of the smallest id of each group of near copies."""
    return similar_texts.keep_one_of_each_group(in_small_batches(docs))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without any window of a benchmark item."""
    return leaks.remove_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def remove_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, live credentials in their texts replaced by a notice."""
    return credentials.remove_secrets(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents with their piece ids, and whether these decode to the same text."""
    coded = pieces.encode(in_small_batches(docs), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), decoded="decoded")
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return coded.withColumn("decodes_alike", same).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_text", drop_benchmark_text),
    ("secrets", remove_secrets),
    ("pieces", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The corpus made from `documents`, each stage kept as Parquet below the session's shared folder."""
    work = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
