"""Readers for the tabular form of the recording store.

The store can be presented as four Parquet tables under one folder:

* ``recordings`` - the folder listing, one row per recording folder;
* ``sidecars``   - the raw text of each listed metadata object;
* ``trace_v1``   - I/O operations of recordings stored in the first spelling;
* ``trace_v2``   - the same for the second spelling.

Reads are plain ``spark.read.parquet`` scans; callers select the columns they
need so that Parquet column pruning and filter pushdown reach the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STORE_TABLES = ["recordings", "sidecars", "trace_v1", "trace_v2"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One store table by name from the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def recordings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "recordings")


def sidecars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sidecars")


def trace_tables(spark: SparkSession, root: str) -> list[DataFrame]:
    """Both trace spellings, each as stored."""
    return [read_table(spark, root, "trace_v1"), read_table(spark, root, "trace_v2")]
