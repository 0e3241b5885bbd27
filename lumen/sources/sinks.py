"""Sinks: console, no-op, tables.

Printing is the one place rows must reach the driver; ``print_rows`` streams
them partition by partition with ``toLocalIterator`` so the driver never holds
more than one partition, and prints every row in full (no 20-row cap, no
truncation).
"""

from __future__ import annotations

import pickle
import sys
import zlib
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import TextIO

from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import TimestampType

from lumen.sources.tables import has_files


def format_row(row, columns: list[str]) -> str:
    if len(columns) == 1:
        return "" if row[0] is None else str(row[0])
    return "\t".join("" if v is None else str(v) for v in row)


def packed_rows(df: DataFrame) -> RDD[bytes]:
    """The rows in compressed pieces, column by column; timestamps as microseconds, which no time zone changes."""
    plain = df.select(*[F.unix_micros(f"`{f.name}`") if isinstance(f.dataType, TimestampType) else F.col(f"`{f.name}`") for f in df.schema])

    def pack(rows: Iterator) -> Iterator[bytes]:
        while piece := list(islice(rows, 10_000)):
            yield zlib.compress(pickle.dumps(list(zip(*piece))))

    return plain.rdd.mapPartitions(pack)


def print_rows(df: DataFrame, out: TextIO | None = None) -> int:
    """Print every row of ``df`` in full, in the DataFrame's order; returns the row count.

    Order the DataFrame first (``orderBy``) when print order matters; the
    partitions of a sorted DataFrame are fetched in order.
    """
    out = out or sys.stdout
    n = 0
    cols, types = df.columns, [f.dataType for f in df.schema]
    for piece in packed_rows(df).toLocalIterator(prefetchPartitions=True):
        values = pickle.loads(zlib.decompress(piece))
        for row in zip(*[map(t.fromInternal, v) if isinstance(t, TimestampType) else v for t, v in zip(types, values)]):
            out.write(format_row(row, cols) + "\n")
            n += 1
    out.flush()
    return n


def run_without_sink(df: DataFrame) -> None:
    """Evaluate every row with no output (Spark's ``noop`` format)."""
    df.write.format("noop").mode("overwrite").save()


def console_stream(df: DataFrame, rows_per_batch: int = 2**31 - 1) -> DataStreamWriter:
    """Stream writer printing every row of every micro-batch untruncated."""
    return (
        df.writeStream.format("console")
        .option("truncate", "false")
        .option("numRows", rows_per_batch)
        .outputMode("append")
    )


def is_committed(df: DataFrame, path: str) -> bool:
    """True when a completed Spark write (its ``_SUCCESS`` marker) is already at ``path``."""
    jvm = df.sparkSession._jvm
    conf = df.sparkSession._jsc.hadoopConfiguration()
    marker = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    return bool(marker.getFileSystem(conf).exists(marker))


def write_once(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> bool:
    """Write ``df`` as parquet to ``path`` unless a completed write is already there.

    Nothing is ever deleted.  A rerun finds the committed output and skips.  An attempt that was
    interrupted while writing leaves only hidden ``_temporary`` files, and is done again.  One
    interrupted while its finished files were moved into place can't be told from other data:
    the write then fails, instead of doubling rows, until someone has removed the folder.
    Returns True when this call wrote the data.
    """
    if is_committed(df, path):
        return False
    if has_files(df.sparkSession, path):
        raise FileExistsError(f"{path} holds files of an unfinished write; remove the folder and run again")
    df.write.mode("append").partitionBy(*partition_by).parquet(path)
    return True


def write_table(df: DataFrame, path: str) -> None:
    """Write a new table to ``path``; fails rather than replace anything already there."""
    df.write.mode("errorifexists").parquet(path)
