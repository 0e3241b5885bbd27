"""Jobs over the counting source's emissions.

A counter reader emits 1, 2, 3, ... about once a second, stamping each value
with the wall-clock time; after a stop it starts again at 1.  A reader's rows
are taken in rising ``ingest_ts``, ties broken by ``value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumen.operators import keyed
from lumen.sources.tables import read_counter_ticks

READER_ORDER = ["ingest_ts", "value"]

# Event time per slice when scanning one reader's emissions in time order.
TICK_SLICE_MICROS = 3600 * 1_000_000


COUNTER_RESTARTS_SQL = """
WITH t AS (
  SELECT *, lag(value) OVER (PARTITION BY reader ORDER BY ingest_ts, value) AS pv FROM counter_ticks
), s AS (
  SELECT *, sum(CASE WHEN pv IS NULL OR value <> pv + 1 THEN 1 ELSE 0 END)
              OVER (PARTITION BY reader ORDER BY ingest_ts, value ROWS UNBOUNDED PRECEDING) AS run_no
  FROM t
)
SELECT reader, run_no, min(ingest_ts) AS first_ts, max(ingest_ts) AS last_ts,
       arg_min(value, (ingest_ts, value)) AS first_value, arg_max(value, (ingest_ts, value)) AS last_value,
       count(*) AS ticks
FROM s GROUP BY reader, run_no
"""


def counter_runs(ticks: DataFrame, slice_micros: int = TICK_SLICE_MICROS) -> DataFrame:
    """Split each reader's emissions into runs, a run starting wherever the value is not previous + 1.

    A two-level scan per reader (see ``lumen.operators.keyed``): inside each time
    slice the previous value and the local count of run starts come from one
    window; per-slice summaries (first and last value, starts inside the slice)
    are prefix-combined per reader and joined back, so a reader with a large
    share of the rows is still spread over many tasks.  The per-run aggregate
    then moves only partial results.
    """
    key = "reader"
    S = keyed.SLICE
    clustered = keyed.cluster(
        ticks.select("reader", "value", "ingest_ts"), key, keyed.time_slice("ingest_ts", slice_micros)
    )
    w = Window.partitionBy(key, S).orderBy(*READER_ORDER)
    local = clustered.withColumn("_pv", F.lag("value").over(w))
    inner_start = (F.col("_pv").isNotNull() & (F.col("value") != F.col("_pv") + 1)).cast("long")
    local = local.withColumn("_inner", inner_start).withColumn(
        "_cum", F.sum("_inner").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    order_key = F.struct(*[F.col(c) for c in READER_ORDER])
    summary = local.groupBy(key, S).agg(
        F.min_by("value", order_key).alias("_first"),
        F.max_by("value", order_key).alias("_last"),
        F.sum("_inner").alias("_starts"),
    )
    ws = Window.partitionBy(key).orderBy(S)
    carry = F.lag("_last").over(ws)
    first_starts = (carry.isNull() | (F.col("_first") != carry + 1)).cast("long")
    prefix = summary.select(key, S, "_starts", first_starts.alias("_first_start"))
    prefix = prefix.select(
        key,
        S,
        "_first_start",
        F.coalesce(
            F.sum(F.col("_first_start") + F.col("_starts")).over(ws.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_runs_before"),
    )
    runs = local.join(prefix, [key, S], "inner").withColumn(
        "run_no", (F.col("_runs_before") + F.col("_first_start") + F.col("_cum")).cast("long")
    )
    return runs.groupBy(key, "run_no").agg(
        F.min("ingest_ts").alias("first_ts"),
        F.max("ingest_ts").alias("last_ts"),
        F.min_by("value", order_key).alias("first_value"),
        F.max_by("value", order_key).alias("last_value"),
        F.count(F.lit(1)).alias("ticks"),
    )


def counter_restarts(spark: SparkSession, root: str) -> DataFrame:
    """Each counter reader's emissions split into runs between restarts."""
    return counter_runs(read_counter_ticks(spark, root))


COUNTER_TICKS_PER_MINUTE_SQL = """
SELECT reader, date_trunc('minute', ingest_ts) AS window_start, count(*) AS ticks
FROM counter_ticks GROUP BY reader, date_trunc('minute', ingest_ts)
"""


def ticks_per_minute(ticks: DataFrame) -> DataFrame:
    """Emissions per reader in one-minute tumbling windows of emission time.

    The same expression serves a table and a stream (where it runs without a
    watermark, so late rows still count).
    """
    return ticks.groupBy("reader", F.window("ingest_ts", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("ticks")
    ).select("reader", F.col("w.start").alias("window_start"), "ticks")


def counter_ticks_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Emissions per reader and whole UTC minute."""
    return ticks_per_minute(read_counter_ticks(spark, root))


COUNTER_RESUME_SQL = """
SELECT reader, value, ingest_ts, row_number() OVER (PARTITION BY reader ORDER BY ingest_ts, value) AS resumed_value
FROM counter_ticks
"""


def resumed_values(ticks: DataFrame, slice_micros: int = TICK_SLICE_MICROS) -> DataFrame:
    """What a counter resuming from its checkpoint would have emitted: 1..n per reader in time order.

    Every input row keeps its own position, repeated rows included.
    """
    pos = keyed.running_position(
        ticks.select("reader", "value", "ingest_ts"),
        "reader",
        READER_ORDER,
        None,
        keyed.time_slice("ingest_ts", slice_micros),
    )
    return pos.select("reader", "value", "ingest_ts", F.col("running_count").alias("resumed_value"))


def counter_source(spark: SparkSession, root: str, n: int | None = None, chunk: int = 1 << 16) -> DataFrame:
    """Bounded counter: values 1..n for every reader seen in the ticks, stamped with emission time.

    ``n`` defaults to the largest value any reader has emitted.  Values are
    generated in chunks of at most ``chunk`` per row, spread over tasks, so no
    task materialises one reader's whole sequence.
    """
    from lumen.sources.counter import bounded_counter

    ticks = read_counter_ticks(spark, root)
    if n is None:
        n = ticks.agg(F.max("value")).first()[0] or 0
    readers = ticks.select("reader").distinct()
    return bounded_counter(readers, n, chunk)
