"""Intermediate tables of corpus jobs, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from iotrace.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder of the shared checkpoint location and read back.

    Later steps then start from files that outlive any executor, instead of
    computing ``df`` again.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
