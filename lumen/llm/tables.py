"""Written tables and joins against sets of ids, for operators of several steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one or two numbers that may be sent to every task, about 100 MB in a task's memory.
MOST_BROADCAST = 2_000_000


def saved(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as Parquet and read again, which cuts its lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_ids(df: DataFrame, ids: DataFrame, on: str, how: str) -> DataFrame:
    """Semi, anti or left join with a written table of ids: sent to all tasks while small, else shuffled."""
    return df.join(F.broadcast(ids) if ids.count() <= MOST_BROADCAST else ids, on, how)


def components(links: DataFrame, folder: str) -> DataFrame:
    """Connected components of ``links`` (``a``, ``b``): each linked ``id`` and the smallest one it reaches.

    Rows of a written table in ``folder`` are re-linked to ever smaller ids, first for larger,
    then for smaller neighbours, until nothing changes; the number of turns grows as the
    logarithm of the longest chain.
    """
    least, most = F.least("a", "b"), F.greatest("a", "b")
    edges = saved(links.where("a <> b").select(most.alias("a"), least.alias("b")).distinct(), f"{folder}/links-0")
    state, turn = None, 0
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        state, turn = now, turn + 1
        both = edges.union(edges.select("b", "a"))
        target = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
        larger = both.where("b > a").join(target, "a").select(F.col("b").alias("a"), F.col("to").alias("b")).distinct()
        target = larger.groupBy("a").agg(F.min("b").alias("to"))
        smaller = larger.join(target, "a").where("b <> to").select(F.col("b").alias("a"), F.col("to").alias("b"))
        edges = saved(smaller.union(target).distinct(), f"{folder}/links-{turn}")
