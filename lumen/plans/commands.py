"""Batch jobs over typed light commands.

All of them share one reading of the input: only actions that are exactly
TURN_ON or TURN_OFF count, rows repeating a seq are copies of one command, and a
light's commands are taken in rising seq.  Light ids are opaque exact strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumen.functions import fsm
from lumen.functions.payloads import encode_event
from lumen.operators import keyed
from lumen.operators.machines import Machine, run_machine
from lumen.schemas import COMMANDS, SAVED_STATE, TRACE_COLUMNS
from lumen.session import work_dir
from lumen.sources.sinks import write_once
from lumen.sources.tables import exists, read_commands, read_saved_state, table_path


def valid_commands(commands: DataFrame) -> DataFrame:
    """Commands whose action is exactly TURN_ON or TURN_OFF (the filter reaches the scan)."""
    return commands.filter(fsm.is_valid_action("action"))


def clustered_commands(commands: DataFrame, slice_width: int | None = None) -> DataFrame:
    """Valid commands clustered by (light_id, seq slice); the width suits the table unless given."""
    slice_width = slice_width or keyed.width_for(commands, F.col("seq"))
    return keyed.cluster(valid_commands(commands), "light_id", keyed.seq_slice("seq", slice_width), commands.count())


def trace_commands(
    commands: DataFrame,
    *,
    slice_width: int | None = None,
    start: DataFrame | None = None,
    keep: tuple[str, ...] = (),
    keep_slice: bool = False,
) -> DataFrame:
    """The state machine trace: one row per distinct valid command.

    ``start`` (light_id, start_state, start_count) resumes lights from saved state.
    ``keep`` names extra input columns to carry through (e.g. ``issued_at``).
    """
    clustered = clustered_commands(commands.select("seq", "light_id", "action", *keep), slice_width)
    traced = keyed.ordered_trace(
        clustered, "light_id", ["seq"], ["seq"], fsm.state_after("action"), start=start, keep_slice=keep_slice
    )
    return traced.select(*TRACE_COLUMNS, *keep, *([keyed.SLICE] if keep_slice else []))


# The trace stated in SQL, for DuckDB over the same tables (used by the tests).
LIGHT_STATE_TRACE_SQL = """
WITH c AS (
  SELECT DISTINCT seq, light_id, action FROM light_commands
  WHERE action IN ('TURN_ON', 'TURN_OFF')
), s AS (
  SELECT seq, light_id, action, CASE action WHEN 'TURN_ON' THEN 'ON' ELSE 'OFF' END AS state FROM c
)
SELECT seq, light_id, action,
       coalesce(lag(state) OVER w, 'UNKNOWN') AS prev_state,
       state,
       state <> coalesce(lag(state) OVER w, 'UNKNOWN') AS changed,
       row_number() OVER w AS running_count
FROM s
WINDOW w AS (PARTITION BY light_id ORDER BY seq)
"""

STATE_CHANGES_SQL = f"SELECT * FROM ({LIGHT_STATE_TRACE_SQL}) t WHERE changed"
REDUNDANT_COMMANDS_SQL = f"SELECT * FROM ({LIGHT_STATE_TRACE_SQL}) t WHERE NOT changed"


def light_state_trace(spark: SparkSession, root: str, slice_width: int | None = None) -> DataFrame:
    """Every distinct command run through its light's state machine, one trace row each."""
    return trace_commands(read_commands(spark, root), slice_width=slice_width)


def light_state_tracking(spark: SparkSession, root: str, slice_width: int | None = None, folder: str | None = None) -> DataFrame:
    """The trace of all commands, written as a table to ``folder``/trace (a new work folder unless given)."""
    path = f"{folder or work_dir(spark, 'light_state_tracking')}/trace"
    write_once(light_state_trace(spark, root, slice_width), path)
    return spark.read.parquet(path)


def state_changes(spark: SparkSession, root: str, slice_width: int | None = None) -> DataFrame:
    """Only the commands that really changed their light's state."""
    return light_state_trace(spark, root, slice_width).filter(F.col("changed"))


def redundant_commands(spark: SparkSession, root: str, slice_width: int | None = None) -> DataFrame:
    """Commands that left their light in the state it already had."""
    return light_state_trace(spark, root, slice_width).filter(~F.col("changed"))


# A dimmer: each command moves the light one step up or down.
DIMMER = Machine(
    {
        (fsm.UNKNOWN, fsm.TURN_ON): "LOW",
        (fsm.OFF, fsm.TURN_ON): "LOW",
        ("LOW", fsm.TURN_ON): "HIGH",
        ("HIGH", fsm.TURN_ON): "HIGH",
        ("HIGH", fsm.TURN_OFF): "LOW",
        ("LOW", fsm.TURN_OFF): fsm.OFF,
        (fsm.OFF, fsm.TURN_OFF): fsm.OFF,
        (fsm.UNKNOWN, fsm.TURN_OFF): fsm.OFF,
    },
    start=fsm.UNKNOWN,
)


def custom_state_machine(spark: SparkSession, root: str, machine: Machine = DIMMER, slice_width: int | None = None) -> DataFrame:
    """Every distinct command run through a machine of the user's own, whose next state may depend on the current one."""
    commands = clustered_commands(read_commands(spark, root).select("seq", "light_id", "action"), slice_width)
    numbered = keyed.ordered_trace(commands, "light_id", ["seq"], ["seq"], None)
    traced = run_machine(numbered, "light_id", F.col("running_count") - 1, F.col("action"), machine)
    return traced.select("seq", "light_id", "action", "prev_state", "state", "changed")


def _totals(commands: DataFrame) -> DataFrame:
    return keyed.key_totals(valid_commands(commands), "light_id", ["seq"], ["seq"], fsm.is_on("action"))


CURRENT_STATE_SQL = """
SELECT light_id, CASE arg_max(action, seq) WHEN 'TURN_ON' THEN 'ON' ELSE 'OFF' END AS state, max(seq) AS last_seq
FROM light_commands WHERE action IN ('TURN_ON', 'TURN_OFF') GROUP BY light_id
"""


def current_state(spark: SparkSession, root: str) -> DataFrame:
    """What the state machine holds for every light after all commands."""
    t = _totals(read_commands(spark, root))
    return t.select("light_id", fsm.state_from_code("_last_value").alias("state"), F.col("_last").alias("last_seq"))


KEY_COUNTS_SQL = """
SELECT light_id, count(DISTINCT seq) AS commands
FROM light_commands WHERE action IN ('TURN_ON', 'TURN_OFF') GROUP BY light_id
"""


def key_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct commands each light has received."""
    t = _totals(read_commands(spark, root))
    return t.select("light_id", F.col("_count").alias("commands"))


LIGHT_CHANGE_SUMMARY_SQL = f"""
SELECT light_id, count(*) AS commands,
       count(*) FILTER (WHERE changed) AS changes,
       count(*) FILTER (WHERE NOT changed) AS redundant,
       arg_max(state, seq) AS final_state, min(seq) AS first_seq, max(seq) AS last_seq
FROM ({LIGHT_STATE_TRACE_SQL}) t GROUP BY light_id
"""


def light_change_summary(spark: SparkSession, root: str, slice_width: int | None = None) -> DataFrame:
    """Per light: commands, real changes, redundant commands, final state, first and last seq."""
    trace = light_state_trace(spark, root, slice_width)
    return trace.groupBy("light_id").agg(
        F.count(F.lit(1)).alias("commands"),
        F.count_if(F.col("changed")).alias("changes"),
        F.count_if(~F.col("changed")).alias("redundant"),
        fsm.state_from_code(F.max_by(fsm.is_on("action"), "seq")).alias("final_state"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def seq_midpoint(commands: DataFrame) -> int:
    """Middle of the seq range: the default point in the log for an as-of query."""
    row = commands.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    if row is None or row["lo"] is None:
        return 0
    return (row["lo"] + row["hi"]) // 2


LIGHT_STATE_AS_OF_SEQ_SQL = """
WITH p AS (SELECT (min(seq) + max(seq)) // 2 AS s FROM light_commands)
SELECT light_id, CASE arg_max(action, seq) WHEN 'TURN_ON' THEN 'ON' ELSE 'OFF' END AS state,
       count(DISTINCT seq) AS commands
FROM light_commands, p
WHERE action IN ('TURN_ON', 'TURN_OFF') AND seq <= p.s
GROUP BY light_id
"""


def light_state_as_of_seq(spark: SparkSession, root: str, as_of_seq: int | None = None) -> DataFrame:
    """State and command count of every light counting only commands with seq <= ``as_of_seq``.

    Without ``as_of_seq`` the middle of the log's seq range is used.
    """
    commands = read_commands(spark, root)
    s = seq_midpoint(commands) if as_of_seq is None else as_of_seq
    t = _totals(commands.filter(F.col("seq") <= F.lit(s)))
    return t.select(
        "light_id", fsm.state_from_code("_last_value").alias("state"), F.col("_count").alias("commands")
    )


def saved_start(saved: DataFrame) -> DataFrame:
    """Starting point of each saved light: its stored state and count."""
    return saved.select(
        "light_id",
        fsm.known_state("state").alias("start_state"),
        F.coalesce(F.col("command_count"), F.lit(0)).cast("long").alias("start_count"),
    )


RESUME_LIGHT_STATE_SQL = """
WITH c AS (
  SELECT DISTINCT seq, light_id, action FROM light_commands WHERE action IN ('TURN_ON', 'TURN_OFF')
), s AS (
  SELECT c.seq, c.light_id, c.action, CASE c.action WHEN 'TURN_ON' THEN 'ON' ELSE 'OFF' END AS state,
         CASE WHEN v.state IN ('ON', 'OFF') THEN v.state ELSE 'UNKNOWN' END AS start_state,
         coalesce(v.command_count, 0) AS start_count
  FROM c LEFT JOIN saved_light_state v ON v.light_id = c.light_id
)
SELECT seq, light_id, action,
       coalesce(lag(state) OVER w, start_state) AS prev_state,
       state,
       state <> coalesce(lag(state) OVER w, start_state) AS changed,
       start_count + row_number() OVER w AS running_count
FROM s
WINDOW w AS (PARTITION BY light_id ORDER BY seq)
"""


def resume_light_state(spark: SparkSession, root: str, slice_width: int | None = None) -> DataFrame:
    """The trace continued from the state and count saved by an earlier, stopped run."""
    start = saved_start(read_saved_state(spark, root))
    return trace_commands(read_commands(spark, root), slice_width=slice_width, start=start)


MERGE_LIGHT_STATE_SQL = """
WITH n AS (
  SELECT light_id, CASE arg_max(action, seq) WHEN 'TURN_ON' THEN 'ON' ELSE 'OFF' END AS state,
         count(DISTINCT seq) AS commands
  FROM light_commands WHERE action IN ('TURN_ON', 'TURN_OFF') GROUP BY light_id
)
SELECT coalesce(n.light_id, v.light_id) AS light_id,
       coalesce(n.state, v.state) AS state,
       CASE WHEN n.light_id IS NULL THEN v.command_count
            ELSE coalesce(v.command_count, 0) + n.commands END AS command_count,
       n.light_id IS NOT NULL AS updated
FROM n FULL OUTER JOIN saved_light_state v ON v.light_id = n.light_id
"""


def merge_state(saved: DataFrame, commands: DataFrame) -> DataFrame:
    """Upsert saved per-light state with new commands: the next saved state table.

    Lights with new commands take the state of their highest-seq command, add their
    distinct new commands to the saved count, are stamped with the merge time and
    marked updated; other saved lights pass through unchanged.  The per-light totals
    are aggregated before the join, so the join sees one row per light on each side.
    """
    new = _totals(commands).select(
        "light_id", fsm.state_from_code("_last_value").alias("_new_state"), F.col("_count").alias("_new")
    )
    merged = saved.join(new, "light_id", "full_outer")
    has_new = F.col("_new").isNotNull()
    return merged.select(
        "light_id",
        F.when(has_new, F.col("_new_state")).otherwise(F.col("state")).alias("state"),
        F.when(has_new, F.coalesce(F.col("command_count"), F.lit(0)) + F.col("_new"))
        .otherwise(F.col("command_count"))
        .cast("long")
        .alias("command_count"),
        F.when(has_new, F.current_timestamp()).otherwise(F.col("saved_at")).alias("saved_at"),
        has_new.alias("updated"),
    )


def merge_light_state(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Merge every new command into the saved state: the next version of the table, written to ``folder``/state."""
    folder = folder or work_dir(spark, "merge_light_state")
    return write_merged_state(spark, table_path(root, "saved_light_state"), read_commands(spark, root), f"{folder}/state").drop("merged_seq")


def write_merged_state(spark: SparkSession, saved_path: str, commands: DataFrame, out_path: str) -> DataFrame:
    """Run one merge as a job: read the saved table at ``saved_path``, write the next one.

    Each merge writes a complete new table version to its own ``out_path``; Spark
    commits the folder as one job, so readers see the old or the new version, and
    rerunning the same merge leaves the committed version as it is.  ``merged_seq`` keeps the
    highest seq merged so far: a later merge skips commands up to it, so the same
    commands merged into their own result don't count twice.
    """
    saved = spark.read.schema(T.StructType([*SAVED_STATE, T.StructField("merged_seq", T.LongType())])).parquet(saved_path)
    done = saved.agg(F.max("merged_seq")).first()[0]
    new = commands if done is None else commands.where(F.col("seq") > done)
    last = new.agg(F.max("seq")).first()[0]
    merged = merge_state(saved.drop("merged_seq"), new)
    write_once(merged.withColumn("merged_seq", F.lit(done if last is None else last).cast("long")), out_path)
    return spark.read.parquet(out_path)


def merge_state_table(spark: SparkSession, saved: str, commands: DataFrame, merged: str, path: str, buckets: int) -> DataFrame:
    """One merge between catalog tables: ``saved`` with new commands becomes the new table ``merged``, kept at ``path``.

    The result is bucketed and sorted by light.  Where ``saved`` is such a table, with as many
    buckets as the session has shuffle partitions or more, only the new commands' totals are
    shuffled and the saved state, however many lights it has, is read in place.
    """
    rows = merge_state(spark.table(saved), commands)
    rows.write.bucketBy(buckets, "light_id").sortBy("light_id").option("path", path).saveAsTable(merged)
    return spark.table(merged)


FSM_TRANSITION_SQL = """
SELECT light_id, current_state, action,
       CASE action WHEN 'TURN_ON' THEN 'ON' ELSE 'OFF' END AS next_state,
       (CASE action WHEN 'TURN_ON' THEN 'ON' ELSE 'OFF' END) <> current_state AS changed
FROM (
  SELECT light_id, CASE WHEN state IN ('ON', 'OFF') THEN state ELSE 'UNKNOWN' END AS current_state
  FROM saved_light_state
) s, (VALUES ('TURN_ON'), ('TURN_OFF')) a(action)
"""


def fsm_transition(spark: SparkSession, root: str) -> DataFrame:
    """Each stored light's state run through one transition, for each of the two actions."""
    saved = read_saved_state(spark, root)
    both = saved.select(
        "light_id",
        fsm.known_state("state").alias("current_state"),
        F.explode(F.array(*[F.lit(a) for a in fsm.ACTIONS])).alias("action"),
    )
    nxt = fsm.next_state("current_state", "action")
    return both.select(
        "light_id",
        "current_state",
        "action",
        nxt.alias("next_state"),
        (nxt != F.col("current_state")).alias("changed"),
    )


FSM_DRY_RUN_SQL = f"""
SELECT count(*) AS commands, count(*) FILTER (WHERE changed) AS changes,
       count(*) FILTER (WHERE NOT changed) AS redundant, coalesce(max(running_count), 0) AS max_running_count
FROM ({LIGHT_STATE_TRACE_SQL}) t
"""


def fsm_dry_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole trace with no sink (Spark's ``noop`` writer) and report what it evaluated.

    Metrics are collected with an ``Observation`` during the one sinkless run, so
    nothing is computed twice; the result is one row of run metrics.
    """
    trace = light_state_trace(spark, root)
    obs = Observation("fsm_dry_run")
    observed = trace.observe(
        obs,
        F.count(F.lit(1)).alias("commands"),
        F.count_if(F.col("changed")).alias("changes"),
        F.count_if(~F.col("changed")).alias("redundant"),
        F.max("running_count").alias("max_running_count"),
    )
    observed.write.format("noop").mode("overwrite").save()
    m = obs.get
    return spark.createDataFrame(
        [(int(m["commands"]), int(m["changes"]), int(m["redundant"]), int(m["max_running_count"] or 0))],
        "commands bigint, changes bigint, redundant bigint, max_running_count bigint",
    )


INGEST_LIGHT_COMMANDS_SQL = """
SELECT DISTINCT seq, light_id, action, issued_at FROM light_commands WHERE action IN ('TURN_ON', 'TURN_OFF')
"""


def distinct_commands(commands: DataFrame) -> DataFrame:
    """Valid commands, one row per seq."""
    return valid_commands(commands).dropDuplicates(["seq"])


def rejected_commands(commands: DataFrame) -> DataFrame:
    """Rows whose action is outside the domain, with the reason, for the quarantine."""
    return commands.filter(~fsm.is_valid_action("action") | F.col("action").isNull()).withColumn(
        "error", F.lit("bad_action")
    )


def _append_new_seqs(spark: SparkSession, rows: DataFrame, path: str, schema) -> None:
    """Append the rows whose seq is not yet at ``path`` (creating it when absent)."""
    if not exists(spark, path):
        rows.write.mode("errorifexists").parquet(path)
        return
    existing = (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)
    rows.join(existing.select("seq"), "seq", "left_anti").write.mode("append").parquet(path)


def ingest_commands_job(spark: SparkSession, commands: DataFrame, table: str, quarantine: str) -> int:
    """Merge new commands into the command table by seq; reruns add nothing.

    Rejected rows go to ``quarantine`` and accepted rows to ``table``, each
    only when their seq is not there yet, so reruns add nothing and nothing is
    deleted.  Returns the table's row count.
    """
    _append_new_seqs(spark, rejected_commands(commands).dropDuplicates(["seq"]), quarantine, None)
    _append_new_seqs(spark, distinct_commands(commands), table, COMMANDS)
    return spark.read.schema(COMMANDS).parquet(table).count()


def ingest_light_commands(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Merge the typed commands into the table in ``folder``/commands, the rejected ones into ``folder``/quarantine."""
    folder = folder or work_dir(spark, "ingest_light_commands")
    ingest_commands_job(spark, read_commands(spark, root), f"{folder}/commands", f"{folder}/quarantine")
    return spark.read.schema(COMMANDS).parquet(f"{folder}/commands")


ENCODE_COMMANDS_SQL = """
SELECT seq, encode('{"lightId":' || to_json(light_id) || ',"action":"' || action || '"}') AS value
FROM (SELECT DISTINCT seq, light_id, action FROM light_commands WHERE action IN ('TURN_ON', 'TURN_OFF'))
"""


def encode_commands(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct valid command as a compact JSON message value."""
    c = distinct_commands(read_commands(spark, root))
    return c.select("seq", encode_event("light_id", "action").alias("value"))


def commands_to_topic(spark: SparkSession, root: str, topic: str = "light-commands") -> DataFrame:
    """The messages that publishing the commands writes: no key, JSON value, in seq order."""
    c = distinct_commands(read_commands(spark, root))
    return c.select(
        "seq",
        F.lit(None).cast("binary").alias("key"),
        encode_event("light_id", "action").alias("value"),
        F.lit(topic).alias("topic"),
    )


LATE_COMMANDS_SQL = """
WITH c AS (SELECT DISTINCT seq, light_id, action, issued_at FROM light_commands),
m AS (
  SELECT *, max(issued_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM c
)
SELECT seq, light_id, issued_at, epoch_us(m) - epoch_us(issued_at) AS lateness_us
FROM m WHERE issued_at < m
"""


def late_commands(spark: SparkSession, root: str, slice_width: int | None = None) -> DataFrame:
    """Commands issued earlier than a command that arrived before them, and by how much.

    Switch clocks drift and commands queue, so a command's ``issued_at`` can be
    earlier than that of commands with a lower seq; this lists each such command
    (any action, copies once) with the gap to the latest earlier issue time, in
    microseconds.  Commands without an issue time are neither late nor counted.
    The running maximum over the whole log is a sliced scan, not a single-task window.
    """
    c = read_commands(spark, root).select("seq", "light_id", "issued_at")
    slice_width = slice_width or keyed.width_for(c, F.col("seq"))
    m = keyed.running_max_before(c, None, "seq", "issued_at", ["seq"], keyed.seq_slice("seq", slice_width), "_m")
    return m.filter(F.col("issued_at") < F.col("_m")).select(
        "seq", "light_id", "issued_at", (F.unix_micros("_m") - F.unix_micros("issued_at")).alias("lateness_us")
    )


IDLE_SAVED_LIGHTS_SQL = """
SELECT s.light_id, s.state, s.command_count, s.saved_at
FROM saved_light_state s
WHERE NOT EXISTS (
  SELECT 1 FROM light_commands c WHERE c.light_id = s.light_id AND c.action IN ('TURN_ON', 'TURN_OFF')
)
"""


def idle_saved_lights(spark: SparkSession, root: str) -> DataFrame:
    """Saved lights that received no valid new command: candidates for retirement.

    A left anti join of the saved table with the distinct lights of the command
    log (aggregated first, so the join sees one row per light on each side).
    """
    lights = valid_commands(read_commands(spark, root)).select("light_id").distinct()
    return read_saved_state(spark, root).join(lights, "light_id", "left_anti")
