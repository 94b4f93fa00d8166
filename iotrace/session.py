"""Session-level helpers: where jobs may write their work, and how small files are read.

Jobs that must cut lineage or persist intermediate tables write them under
the shared folder the cluster names in ``spark.checkpoint.dir``, never into
a machine-local temporary folder. Each run takes a fresh sub-folder so
concurrent or repeated runs never see each other's files.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: For stores of many small files. A file otherwise counts as 4 MB at least, which puts the largest of a store into
#: one task, and each folder is listed by a task of its own.
SMALL_FILES = {"spark.sql.files.openCostInBytes": "128k", "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64"}


@contextmanager
def small_files(spark: SparkSession) -> Iterator[None]:
    """List and read many small files in few even tasks meanwhile; what the session sets itself stays as it is."""
    unset = [name for name in SMALL_FILES if spark.conf.get(name, None) is None]
    for name in unset:
        spark.conf.set(name, SMALL_FILES[name])
    try:
        yield
    finally:
        for name in unset:
            spark.conf.unset(name)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``).

    A local session without one gets a new temporary folder; a cluster must name its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and sc.master.startswith("local") and not sc.master.startswith("local-cluster"):
        root = tempfile.mkdtemp(prefix="iotrace-")
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/iotrace/{name}-{uuid.uuid4().hex[:12]}"
