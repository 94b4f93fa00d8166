"""What changed in the recording store since it was last listed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iotrace.sources import store
from iotrace.sources.batches import BatchTable, new_attempt

LISTING = "recording_id long, folder_path string, objects array<struct<name:string,length:long,modified_at:timestamp>>"


def folder_listing(objects: DataFrame) -> DataFrame:
    """Every folder with its objects in order, from one row per object (see ``sources.store``)."""
    return objects.groupBy("folder_path", F.col("folder_id").try_cast("long").alias("recording_id")).agg(
        F.array_sort(F.collect_set(F.struct(F.col("object_name").alias("name"), "length", "modified_at"))).alias("objects")
    ).select("recording_id", "folder_path", "objects")


def listing_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Folders that differ between two listings, as ``new``, ``removed`` or ``changed``.

    A folder changed if an object was added or removed, or has another size or time.
    """
    old, new = (listing.select("recording_id", "folder_path", F.col("objects").alias(name), F.lit(True).alias(f"in_{name}"))
                for listing, name in ((before, "old"), (after, "new")))
    change = (F.when(F.col("in_old").isNull(), "new").when(F.col("in_new").isNull(), "removed")
              .when(~F.col("old").eqNullSafe(F.col("new")), "changed"))
    return (old.join(new, ["recording_id", "folder_path"], "full").withColumn("change", change)
            .filter("change IS NOT NULL").select("recording_id", "folder_path", "change"))


def refresh_listing(spark: SparkSession, listing: DataFrame, path: str) -> DataFrame:
    """Compare a listing with the one kept at ``path``, and keep it there for the next run.

    Returns the changes. They are stored with the listing, so a run that was stopped
    after the comparison but before its result was used can look them up again.
    """
    table = BatchTable(spark, path)
    schema = spark.createDataFrame([], LISTING).schema
    number = len(table.current())
    before = table.read(schema, [number - 1])
    attempt = new_attempt()
    table.write(listing.select(*schema.fieldNames()).withColumn("batch_id", F.lit(number).cast("long")), attempt)
    after = spark.read.schema(schema).parquet(f"{path.rstrip('/')}/data/attempt={attempt}")
    table.write(listing_changes(before, after).withColumn("batch_id", F.lit(number).cast("long")), attempt, kind="changes")
    table.commit([number], attempt)
    return latest_changes(spark, path)


def latest_changes(spark: SparkSession, path: str) -> DataFrame:
    """The changes that the last listing brought."""
    table = BatchTable(spark, path)
    schema = spark.createDataFrame([], "recording_id long, folder_path string, change string").schema
    return table.read(schema, [len(table.current()) - 1], "changes")


def refresh_store(spark: SparkSession, root: str, path: str) -> DataFrame:
    """List the store at ``root`` and return what changed since the last run."""
    return refresh_listing(spark, folder_listing(store.list_objects(spark, root)), path)
