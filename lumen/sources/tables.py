"""Readers for the input tables, always with the declared schema (streams: ``lumen.streaming.jobs.table_stream``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumen.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _file_system(spark: SparkSession, path: str):
    """The path for Spark's file systems, and the one it lies in."""
    there = spark._jvm.org.apache.hadoop.fs.Path(path)
    return there, there.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    there, fs = _file_system(spark, path)
    return bool(fs.exists(there))


def is_folder(spark: SparkSession, path: str) -> bool:
    there, fs = _file_system(spark, path)
    return bool(fs.exists(there) and fs.getFileStatus(there).isDirectory())


def child_names(spark: SparkSession, path: str) -> list[str]:
    """What lies directly in a folder, Spark's hidden files left out; nothing if there is no folder."""
    there, fs = _file_system(spark, path)
    names = [f.getPath().getName() for f in fs.listStatus(there)] if fs.exists(there) else []
    return [name for name in names if name[0] not in "._"]


def has_files(spark: SparkSession, path: str) -> bool:
    """True when the folder holds anything but Spark's hidden files."""
    return bool(child_names(spark, path))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_commands(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "light_commands")


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "light_messages")


def read_saved_state(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "saved_light_state")


def read_counter_ticks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "counter_ticks")


def read_text_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "text_lines")
