"""Timers on the command topic: forgotten lights are switched off.

A light's time is cut into cells as long as the limit.  Of all its commands in a cell only the last
can leave it on for longer, and only commands of the next cell can come in time to prevent that.  So
the first time and the last command of each cell say all there is to know.  Both are extremes: cells
from many tasks or batches, copies and late records included, are put together in any order and as
often as one likes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumen.functions import fsm
from lumen.functions import payloads as P
from lumen.plans import messages as M
from lumen.session import work_dir
from lumen.sources.sinks import write_once
from lumen.sources.tables import child_names, exists
from lumen.streaming import jobs

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS
CELLS = (
    "light_id string, cell long, first long, "
    "last struct<at: long, partition: int, offset: long, topic: string, on: tinyint>, shelf long, batch_id int"
)
LOG = "topic string, partition int, offset long, light_id string, due_at timestamp, value binary, issued boolean, batch_id int"
OFF_COMMAND = ["light_id", "due_at", "value"]


def _merged(cells: DataFrame) -> DataFrame:
    return cells.groupBy("light_id", "cell").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def light_cells(valid: DataFrame, limit_micros: int) -> DataFrame:
    """First time and last command of each light and cell, from valid records (copies may remain)."""
    at = F.unix_micros("timestamp")
    last = F.struct(at.alias("at"), "partition", "offset", "topic", fsm.is_on("action").alias("on"))
    cell = F.floor(at / limit_micros).cast("long").alias("cell")
    return _merged(valid.select("light_id", cell, at.alias("first"), last.alias("last")))


def off_commands(cells: DataFrame, limit_micros: int, latest: Column) -> DataFrame:
    """A TURN_OFF for each light left on for longer than the limit, if due by microsecond ``latest``."""
    following = F.lead("first").over(Window.partitionBy("light_id").orderBy("cell"))
    due = F.col("last.at") + limit_micros
    timers = _merged(cells).withColumn("next", following).where((F.col("last.on") == 1) & (due <= latest))
    forgotten = timers.where(F.col("next").isNull() | (F.col("next") > due))
    value = P.encode_event("light_id", F.lit(fsm.TURN_OFF)).alias("value")
    return forgotten.select(*[F.col(f"last.{c}").alias(c) for c in M.RECORD_ID], "light_id", F.timestamp_micros(due).alias("due_at"), value, "cell")


def auto_off_job(spark: SparkSession, source: DataFrame, log: str, checkpoint: str, limit_micros: int = 12 * HOUR_MICROS) -> None:
    """Issue TURN_OFF commands as they become due, and withdraw those that a late record cancels.

    Each batch writes to its own folder in ``log`` what it changed: ``issued`` is true for a new
    command and false for a withdrawn one (``standing_commands`` gives those that stand).  Cells are
    kept in ``checkpoint``, on shelves of a day or more.  A batch reads the shelves that its records
    lie on or next to, and those whose timers became due since the last batch.  What it changed is
    the difference between the commands with and without it, so a batch that is run again after a
    crash writes the same.
    """
    stored, clocks = f"{checkpoint}/cells", f"{checkpoint}/clocks"
    per_shelf = -(-DAY_MICROS // limit_micros)

    def write(batch: DataFrame, batch_id: int) -> None:
        at = F.unix_micros("timestamp")
        shelf = F.floor(F.floor(at / limit_micros) / per_shelf).cast("long")
        seen, own_shelves = batch.agg(F.max(at), F.collect_set(shelf)).first()
        before = jobs.read_batches(spark, clocks, "latest long, batch_id int", [batch_id - 1]).agg(F.max("latest")).first()[0]
        latest = max((t for t in (before, seen) if t is not None), default=None)
        if latest is None:
            return
        new = light_cells(M.valid_records(batch), limit_micros)
        new = new.withColumns({"shelf": F.floor(F.col("cell") / per_shelf), "batch_id": F.lit(batch_id)})
        new.repartition("shelf", F.pmod(F.hash("light_id"), F.lit(8))).write.mode("append").partitionBy("shelf", "batch_id").parquet(stored)

        shelves = {int(name.split("=")[1]) for name in child_names(spark, stored)}
        touched = {s - back for s in own_shelves for back in (0, 1)}
        if before is not None:
            touched |= {s for s in shelves if before // limit_micros - 1 < (s + 1) * per_shelf and s * per_shelf < latest // limit_micros}
        needed = sorted((touched | {s + 1 for s in touched}) & shelves)
        if needed:
            cells = spark.read.schema(CELLS).option("basePath", stored).parquet(*[f"{stored}/shelf={s}" for s in needed])
            own = F.floor(F.col("cell") / per_shelf).isin(sorted(touched))
            now = off_commands(cells.where(F.col("batch_id") <= batch_id), limit_micros, F.lit(latest)).where(own)
            was = off_commands(cells.where(F.col("batch_id") < batch_id), limit_micros, F.lit(before).cast("long")).where(own)
            both = now.withColumn("change", F.lit(1)).union(was.withColumn("change", F.lit(-1)))
            changes = both.groupBy(*M.RECORD_ID, *OFF_COMMAND).agg(F.sum("change").alias("change")).where("change != 0")
            write_once(changes.select(*M.RECORD_ID, *OFF_COMMAND, (F.col("change") > 0).alias("issued")), f"{log}/batch_id={batch_id}")
        write_once(spark.range(1).select(F.lit(latest).cast("long").alias("latest")), f"{clocks}/batch_id={batch_id}")

    jobs.run_available(source.writeStream.outputMode("append").foreachBatch(write), f"{checkpoint}/stream")


def standing_commands(spark: SparkSession, log: str) -> DataFrame:
    """The commands that were issued and not withdrawn."""
    changes = spark.read.schema(LOG).parquet(log) if exists(spark, log) else spark.createDataFrame([], LOG)
    latest = jobs.latest_rows(changes, M.RECORD_ID, [*OFF_COMMAND, "issued"])
    return latest.where("issued").drop("issued")


def auto_off_timer(spark: SparkSession, root: str, limit_micros: int = 12 * HOUR_MICROS) -> DataFrame:
    """A TURN_OFF for each light left on for too long without a further command, as a continuous job."""
    base = work_dir(spark, "auto_off_timer")
    auto_off_job(spark, jobs.stored_table_stream(spark, root, "light_messages"), f"{base}/commands", f"{base}/checkpoint", limit_micros)
    return standing_commands(spark, f"{base}/commands")
