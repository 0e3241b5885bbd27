"""Topic records landed once each, in whatever order and however often they arrive.

Landed records lie in a folder for each topic partition, range of offsets and batch.  To tell
which records of a batch are new, only the folders of its own offsets are opened, so a batch costs
as much after a year as on the first day.  Records are known by their id: a batch that was
interrupted, even while its files were moved into place, adds what is missing when it runs again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.plans import messages as M
from lumen.sources.tables import exists

SHELF = 1 << 20  #: offsets of a partition in one folder
FILE = 1 << 16  #: offsets of a partition that one task writes
SCHEMA = (
    "topic string, offset long, timestamp timestamp, light_id string, action string, error string, value binary, "
    "partition int, shelf long, batch_id int"
)
FOLDERS = ["partition", "shelf", "batch_id"]


def _read(spark: SparkSession, folder: str, parts: Iterable[str]) -> DataFrame:
    """The records in those of the named folders that exist."""
    found = [path for path in (f"{folder}/{part}" for part in parts) if exists(spark, path)]
    if not found:
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA).option("basePath", folder).parquet(*found)


def landed_records(spark: SparkSession, folder: str) -> DataFrame:
    """All decoded records landed in ``folder``, one row for each record id."""
    return spark.read.schema(SCHEMA).parquet(folder).drop("shelf", "batch_id")


def landed_valid(spark: SparkSession, folder: str) -> DataFrame:
    return landed_records(spark, folder).filter(F.col("error").isNull())


def landing_writer(folder: str, then: Callable[[DataFrame, int], None] | None = None, strict: bool = False):
    """foreachBatch function that decodes topic records and lands the new ones.

    ``then`` gets the batch's new records.  Only invalid records keep their raw ``value``.
    ``strict`` fails at an invalid one.  Jobs compute counts and states from the landed table, in
    record order, so a record that arrives late gets the place that its timestamp gives it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, offset = batch.sparkSession, F.col("offset")
        shelves = [f"partition={r[0]}/shelf={r[1]}" for r in batch.select("partition", F.floor(offset / SHELF)).distinct().collect()]
        decoded = M.with_decoded(batch.select(*M.RECORD_ID, "timestamp", "value"))
        bad = F.col("error").isNotNull()
        rows = decoded.withColumns({"value": F.when(bad, F.col("value")), "shelf": F.floor(offset / SHELF), "file": F.floor(offset / FILE)})
        # tasks get ranges of offsets, which serves for leaving out copies and keeps files few
        rows = rows.repartition("partition", "file").dropDuplicates([*M.RECORD_ID, "file"]).drop("file")
        rows = rows.join(_read(spark, folder, shelves).select(*M.RECORD_ID), M.RECORD_ID, "left_anti")
        # writing to folders sorts by them anyway; with invalid records last in each file, a reader of one kind skips the other's pages
        rows = rows.withColumn("batch_id", F.lit(batch_id)).sortWithinPartitions(*FOLDERS, "error")
        rows.write.mode("append").partitionBy(*FOLDERS).parquet(folder)
        new = _read(spark, folder, [f"{shelf}/batch_id={batch_id}" for shelf in shelves]).drop("shelf", "batch_id")
        if strict and (first := new.filter(bad).first()):
            raise ValueError(f"invalid payload: {first['error']} at {first['topic']}-{first['partition']}:{first['offset']}")
        if then is not None:
            then(new, batch_id)

    return write
