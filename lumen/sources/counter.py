"""The counting source: 1, 2, 3, ... per reader, each value stamped with its emission time.

Streaming form: Spark's ``rate`` source emits one row per second starting at
value 0 with its own timestamp; shifting by one gives the counter, and
``explode`` over the reader ids gives every reader its own full copy.  For a
repeatable run, ``rate-micro-batch`` with ``trigger(availableNow=True)`` emits a
fixed number of rows per batch and continues from its checkpoint, so a
restarted counter resumes after its last value instead of starting over.

Bounded form: the same rows for values 1..n, generated inside Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def counter_stream(
    spark: SparkSession, readers: int = 1, rows_per_second: int = 1, repeatable: bool = False, rows_per_batch: int = 10
) -> DataFrame:
    """Unbounded counter stream: ``reader int, value bigint, ingest_ts timestamp``."""
    if repeatable:
        src = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch).load()
    else:
        src = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return src.select(
        F.explode(F.sequence(F.lit(0), F.lit(readers - 1))).alias("reader"),
        (F.col("value") + 1).alias("value"),
        F.col("timestamp").alias("ingest_ts"),
    )


def bounded_counter(readers: DataFrame, n: int, chunk: int = 1 << 16) -> DataFrame:
    """Values 1..n for each row of ``readers`` (column ``reader``), with emission time.

    Two-level generation: each reader first gets one row per chunk of at most
    ``chunk`` values, those rows are spread over tasks, then each expands its
    chunk.  ``ingest_ts`` is the time the rows are produced (one value per query,
    so it never falls as the value rises).
    """
    if n <= 0:
        return readers.select(
            F.col("reader").cast("int").alias("reader"),
            F.lit(None).cast("long").alias("value"),
            F.current_timestamp().alias("ingest_ts"),
        ).limit(0)
    chunks = (n + chunk - 1) // chunk
    per_chunk = readers.select(
        F.col("reader").cast("int").alias("reader"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(chunks - 1).cast("long"))).alias("_chunk"),
    ).repartition("reader", "_chunk")
    lo = F.col("_chunk") * F.lit(chunk) + 1
    hi = F.least((F.col("_chunk") + 1) * F.lit(chunk), F.lit(n).cast("long"))
    return per_chunk.select(
        "reader", F.explode(F.sequence(lo, hi)).alias("value"), F.current_timestamp().alias("ingest_ts")
    )
