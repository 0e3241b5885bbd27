"""Running continuous jobs: sources from table folders, checkpointed sinks, and reading results back.

Every job takes an explicit checkpoint folder.  Append sinks use Spark's file
sink, whose log makes output exactly-once across restarts.  Upsert-style sinks
("one row per light, replaced as it changes") are changelogs: each micro-batch
writes its changed rows once to its own ``batch_id=N`` folder (a batch replayed
after a restart finds the committed folder and is skipped, so nothing is
duplicated or deleted), and ``latest_per_key`` turns the changelog into the
current table.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from lumen.schemas import TABLES
from lumen.sources.sinks import write_once
from lumen.sources.tables import exists, is_folder, table_path

BATCH_BYTES = 1 << 30  #: what a micro-batch takes of a stored table


def table_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = 1, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Stream the parquet files of table ``name`` found in ``folder``.

    A table is one file or several (``<name>*.parquet``), or a folder ``<name>.parquet`` of part
    files.  Files are taken oldest first, at most ``max_files_per_trigger`` per micro-batch, or
    as many as ``max_bytes_per_trigger`` allows (Spark takes only one of the two limits).
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    table = table_path(folder, name)
    if is_folder(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(folder)


def stored_table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream a table that is already there, in micro-batches of ``BATCH_BYTES``.

    A micro-batch has costs besides its rows.  They are paid for each gigabyte, not for each file.
    """
    return table_stream(spark, folder, name, None, BATCH_BYTES)


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Process everything available now, then stop; resumes from ``checkpoint`` on the next run."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    q = w.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q


def append_to_folder(df: DataFrame, path: str) -> DataStreamWriter:
    """Append-mode parquet file sink (exactly-once through its commit log)."""
    return df.writeStream.format("parquet").option("path", path).outputMode("append")


def changelog(df: DataFrame, path: str, output_mode: str = "update") -> DataStreamWriter:
    """Writes each batch's rows to ``path/batch_id=N`` once; a batch that is replayed is skipped."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, f"{path}/batch_id={batch_id}")

    return df.writeStream.outputMode(output_mode).foreachBatch(write)


def read_batches(spark: SparkSession, path: str, schema: StructType | str, batches: Iterable[int]) -> DataFrame:
    """What the named batches wrote to ``path``; no other batch's folder is opened or listed."""
    folders = [folder for folder in (f"{path}/batch_id={b}" for b in batches) if exists(spark, folder)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders)


def latest_rows(log: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per key, the row of the highest batch in a changelog."""
    latest = log.groupBy(*key).agg(F.max_by(F.struct(*columns), "batch_id").alias("_v"))
    return latest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in columns])


def latest_per_key(spark: SparkSession, path: str, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The current table behind the changelog at ``path``."""
    return latest_rows(spark.read.parquet(path), key, columns)
