"""Reading the catalog's stored tables.

A stored table is one Parquet dataset per name under a folder. Reads are lazy
and columnar: Catalyst prunes the columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedreel.presets import GENRES


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def inline_dimension(spark: SparkSession, pairs=GENRES, key: str = "id_cat", label: str = "category") -> DataFrame:
    """A small lookup built from literal (code, name) pairs."""
    return spark.createDataFrame(list(pairs), f"{key} bigint, {label} string")
