"""Binary files on any storage that Spark can write to.

Spark's text writer puts the bytes of each row and a line separator into its
files, and commits them only when their task has succeeded. With a separator
that the format ends in anyway, the result is a plain binary file. Files are read
back whole, so ``rows_per_file`` bounds what a task holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Names of the files that ``write_binary`` makes.
WRITTEN = "part-*"


def write_binary(df: DataFrame, content: str, path: str, ending: str, rows_per_file: int) -> None:
    """Write a binary column; ``ending``, one ASCII character, follows each row."""
    (df.select(F.col(content).cast("string").alias("value")).write
     .option("lineSep", ending).option("maxRecordsPerFile", rows_per_file).text(path))


def read_binary(spark: SparkSession, path: str, names: str = "*") -> DataFrame:
    """``path`` and ``content`` of every file whose name fits the pattern ``names``."""
    return spark.read.format("binaryFile").option("pathGlobFilter", names).load(path).select("path", "content")


def file_order(path: Column) -> Column:
    """Sorts the files of one write as their rows were sorted: by task, then by file of the task."""
    return F.struct(*[F.regexp_extract(path, pattern, 1).cast("long") for pattern in (r"part-(\d+)-[^/]*$", r"-c(\d+)[^/]*$")])
