"""Rows in ascending order, dealt to tasks as ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumen.llm.tables import saved


def id_starts(df: DataFrame, column: str) -> list[int]:
    """First ids of ranges that hold about as many rows each: three for each shuffle partition.

    Reads the id column alone.  Null ids come before all others, in the first range.
    """
    ranges = 3 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = df.select(F.col(column).cast("long").alias("id")).approxQuantile("id", [i / ranges for i in range(1, ranges)], 0.2 / ranges)
    return sorted({int(x) for x in found})


def range_of(column: str, starts: list[int]) -> Column:
    """Number of the range that holds the id: how many of ``starts`` it has reached."""
    if not starts:
        return F.lit(0)
    edges = F.array(*[F.lit(s).cast("long") for s in starts])
    return F.coalesce(F.size(F.filter(edges, lambda s: s <= F.col(column).cast("long"))), F.lit(0))


def in_ranges(df: DataFrame, column: str, starts: list[int], *order: str) -> DataFrame:
    """``df`` with a column ``id_range``; each task gets whole ranges, in order of id and ``order``."""
    ranged = df.withColumn("id_range", range_of(column, starts))
    return ranged.repartition("id_range").sortWithinPartitions("id_range", column, *order)


def numbered(df: DataFrame, order: list[str], path: str) -> DataFrame:
    """``df`` written to ``path`` in the given order, with each row's number from 0 as ``position``.

    Rows are dealt to tasks in ranges of all ``order`` columns together, so a value that many rows
    share is split.  Only the number of rows in each task's range meets in one place.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = saved(ranged.withColumn("_place", F.monotonically_increasing_id()), path).withColumn("_range", F.shiftright("_place", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_range").agg(F.count("*").alias("_n"))
    sizes = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))  # a row for each task
    inside = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return rows.join(F.broadcast(sizes), "_range").withColumn("position", F.col("_before") + inside).drop("_range", "_place", "_before")
