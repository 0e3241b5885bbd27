"""Continuous jobs, and the print jobs, each runnable as ``f(spark, data_dir)``.

Each streaming job reads its table folder as a stream, keeps per-key state in
a checkpoint under the session's shared checkpoint folder
(``spark.checkpoint.dir``), runs until it has caught up with the input, and
returns its sink read back as a table.  The ``*_job`` functions take explicit
sources, sinks and checkpoints for use on live streams and topics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.functions import fsm
from lumen.functions import payloads as P
from lumen.plans import commands as C
from lumen.plans import counter as K
from lumen.plans import messages as M
from lumen.plans import text as X
from lumen.session import work_dir
from lumen.sources.sinks import print_rows, write_once
from lumen.streaming import jobs
from lumen.streaming.landing import landed_valid, landing_writer
from lumen.streaming.processors import LightStateMachine, emitted_rows, run_batch, run_stream

# ---------------------------------------------------------------------------
# Typed commands as a stream.

# What the state machine keeps per light.
LIGHTS_SCHEMA = "light_id string, state string, running_count long, last_seq long, batch_id int"
# Every so many batches all lights are stored, and in between only those that moved.
BATCHES_PER_SNAPSHOT = 10


def commands_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Valid typed commands read as a stream (files in rising seq order).

    Without ``max_files_per_trigger`` the first batch takes all that is there, in whatever order
    the files were written.
    """
    return C.valid_commands(jobs.table_stream(spark, folder, "light_commands", max_files_per_trigger))


def stored_lights(spark: SparkSession, folder: str, before_batch: int | None = None) -> DataFrame:
    """Each light's stored state, running count and last seq (as they were before a given batch)."""
    if before_batch is None:
        log = spark.read.schema(LIGHTS_SCHEMA).parquet(folder)
    else:
        snapshot = (before_batch - 1) // BATCHES_PER_SNAPSHOT * BATCHES_PER_SNAPSHOT
        log = jobs.read_batches(spark, folder, LIGHTS_SCHEMA, range(snapshot, before_batch))
    return jobs.latest_rows(log, ["light_id"], ["state", "running_count", "last_seq"])


def _new_commands(batch: DataFrame, trace: DataFrame, high: int) -> DataFrame:
    """The batch's commands after ``high``, the last seq applied; the others must be copies of traced ones."""
    low = batch.where(F.col("seq") <= high).agg(F.min("seq")).first()[0]
    if low is not None:
        late = batch.where(F.col("seq") <= high).join(trace.where(F.col("seq") >= low), "seq", "left_anti").first()
        if late:
            raise ValueError(f"command {late['seq']} arrived after command {high}: batches must come in rising seq")
    return batch.where(F.col("seq") > high)


def _run_machine(source: DataFrame, sink: str, checkpoint: str, columns: list[str]) -> None:
    """Run each batch of commands through the state machine, going on from the stored lights.

    A batch is one run of the batch trace, which spreads a busy light over tasks.  ``columns`` of
    the trace go to a folder for each batch in ``sink``, the lights to ``checkpoint/lights``.
    """
    lights = f"{checkpoint}/lights"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, start, known = batch.sparkSession, None, None
        if batch_id:
            known = stored_lights(spark, lights, batch_id)
            high = known.agg(F.max("last_seq")).first()[0]
            if high is not None:
                earlier = spark.read.parquet(sink).where(F.col("batch_id") < batch_id)
                batch = _new_commands(batch, earlier.select("seq"), high)
            start = known.select("light_id", F.col("state").alias("start_state"), F.col("running_count").alias("start_count"))
        keep = tuple(c for c in columns if c not in C.TRACE_COLUMNS)
        traced = C.trace_commands(batch, start=start, keep=keep)
        write_once(traced.select(*columns), f"{sink}/batch_id={batch_id}")
        done = spark.read.schema(traced.select(*columns).schema).parquet(f"{sink}/batch_id={batch_id}")
        moved = done.groupBy("light_id").agg(
            fsm.state_from_code(F.max_by(fsm.is_on("action"), "seq")).alias("state"),
            F.max("running_count").alias("running_count"),
            F.max("seq").alias("last_seq"),
        )
        if known is not None and batch_id % BATCHES_PER_SNAPSHOT == 0:
            moved = moved.unionByName(known.join(moved, "light_id", "left_anti"))
        write_once(moved, f"{lights}/batch_id={batch_id}")

    jobs.run_available(source.writeStream.outputMode("append").foreachBatch(write), f"{checkpoint}/stream")


def light_state_tracking_job(spark: SparkSession, source: DataFrame, sink: str, checkpoint: str) -> None:
    """Keep each light's state across micro-batches and append trace rows to ``sink``.

    A copy of an applied seq changes nothing.  Restarting from ``checkpoint`` resumes states and
    position; a batch that was interrupted is not written twice.
    """
    _run_machine(source, sink, checkpoint, C.TRACE_COLUMNS)


def light_state_tracking_stream(spark: SparkSession, root: str) -> DataFrame:
    """The light state machine as a continuous job; returns the trace table it appended."""
    base = work_dir(spark, "light_state_tracking_stream")
    light_state_tracking_job(spark, commands_stream(spark, root, None), f"{base}/trace", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/trace").drop("batch_id")


RUNNING_COUNT_STREAM_SQL = """
SELECT seq, light_id, action, issued_at, row_number() OVER (PARTITION BY light_id ORDER BY seq) AS running_count
FROM (SELECT DISTINCT seq, light_id, action, issued_at FROM light_commands WHERE action IN ('TURN_ON', 'TURN_OFF'))
"""


def running_count_job(spark: SparkSession, source: DataFrame, sink: str, checkpoint: str) -> None:
    """Pass commands through, numbering each light's commands; counts continue after a restart."""
    _run_machine(source, sink, checkpoint, ["seq", "light_id", "action", "issued_at", "running_count"])


def running_count_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct command with its light's running count, as a continuous job."""
    base = work_dir(spark, "running_count_stream")
    running_count_job(spark, commands_stream(spark, root, None), f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out").drop("batch_id")


def current_state_job(spark: SparkSession, source: DataFrame, changelog: str, checkpoint: str) -> None:
    """Upsert table of each light's current state: each batch writes only the lights with commands in it.

    The state is the action of the highest seq, a plain streaming aggregate: tasks combine their
    rows of a busy light first, and copies and late commands change nothing.
    """
    last = source.groupBy("light_id").agg(F.max_by(fsm.is_on("action"), "seq").alias("on"), F.max("seq").alias("last_seq"))
    latest = last.select("light_id", fsm.state_from_code("on").alias("state"), "last_seq")
    jobs.run_available(jobs.changelog(latest, changelog), checkpoint)


def current_state_stream(spark: SparkSession, root: str) -> DataFrame:
    """Continuously updated current state per light; returns the table after all input."""
    base = work_dir(spark, "current_state_stream")
    current_state_job(spark, commands_stream(spark, root, None), f"{base}/changelog", f"{base}/checkpoint")
    return jobs.latest_per_key(spark, f"{base}/changelog", ["light_id"], ["state", "last_seq"])


EXPORT_STATE_STORE_SQL = """
SELECT light_id, CASE arg_max(action, seq) WHEN 'TURN_ON' THEN 'ON' ELSE 'OFF' END AS state,
       count(DISTINCT seq) AS running_count
FROM light_commands WHERE action IN ('TURN_ON', 'TURN_OFF') GROUP BY light_id
"""


def exported_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Per-light state and count stored by the stopped state machine job at ``checkpoint``."""
    return stored_lights(spark, f"{checkpoint}/lights").select("light_id", "state", "running_count")


def export_state_store(spark: SparkSession, root: str) -> DataFrame:
    """Run the streaming state machine over all commands, stop it, then read its stored state."""
    base = work_dir(spark, "export_state_store")
    light_state_tracking_job(spark, commands_stream(spark, root, None), f"{base}/trace", f"{base}/checkpoint")
    return exported_state(spark, f"{base}/checkpoint")


def keyed_stateful_flat_map(spark: SparkSession, root: str) -> DataFrame:
    """User logic per light with stored state, emitting zero or more rows per event.

    The example logic keeps each light's state and count and emits a row only for
    commands that really changed the light (zero or one row per event).
    """
    base, logic = work_dir(spark, "keyed_stateful_flat_map"), LightStateMachine("changes")
    run_stream(commands_stream(spark, root, None), logic, f"{base}/out", f"{base}/checkpoint")
    return emitted_rows(spark, f"{base}/out", logic)


def keyed_stateful_flat_map_batch(spark: SparkSession, root: str) -> DataFrame:
    """The same user logic run over the command table as a batch job."""
    return run_batch(C.valid_commands(C.read_commands(spark, root)), LightStateMachine("changes"))


# ---------------------------------------------------------------------------
# Topic records as a stream.


def messages_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Topic records read as a stream from a folder of topic-record files."""
    return jobs.table_stream(spark, folder, "light_messages", max_files_per_trigger)


def _land(source: DataFrame, folder: str, checkpoint: str, then=None, strict: bool = False) -> None:
    writer = source.writeStream.outputMode("append").foreachBatch(landing_writer(folder, then, strict))
    jobs.run_available(writer, checkpoint)


def _set_aside(quarantine: str):
    """Writes a batch's invalid records, with their raw payload and error."""

    def write(new: DataFrame, batch_id: int) -> None:
        bad = new.filter(F.col("error").isNotNull()).select(*M.RECORD_ID, "timestamp", "value", "error")
        write_once(bad, f"{quarantine}/batch_id={batch_id}")

    return write


def counting_relay_job(
    spark: SparkSession, source: DataFrame, sink: str, quarantine: str, checkpoint: str, strict: bool = False
) -> None:
    """Decode and validate topic records and publish the valid ones again as JSON, each once.

    One query reads and decodes each record once.  Values go to ``sink`` as topic records (no
    key), invalid records to ``quarantine`` with their error, both in a folder for each batch.
    The landed records at ``checkpoint/records`` give the counts (``relayed``).
    """

    def publish(new: DataFrame, batch_id: int) -> None:
        valid = new.filter(F.col("error").isNull())
        value = P.encode_event("light_id", "action").alias("value")
        write_once(valid.select(F.lit(None).cast("binary").alias("key"), value, *M.RECORD_ID), f"{sink}/batch_id={batch_id}")
        _set_aside(quarantine)(new, batch_id)

    _land(source, f"{checkpoint}/records", f"{checkpoint}/relay", publish, strict)


def relayed(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Everything a relay has published so far, each light's records numbered in record order."""
    return M.relay_output(M.trace_records(landed_valid(spark, f"{checkpoint}/records"), copies=False))


def counting_relay(spark: SparkSession, root: str) -> DataFrame:
    """The relay over the whole topic stream; returns what it published."""
    base = work_dir(spark, "counting_relay")
    counting_relay_job(spark, jobs.stored_table_stream(spark, root, "light_messages"), f"{base}/out", f"{base}/quarantine", f"{base}/checkpoint")
    return relayed(spark, f"{base}/checkpoint")


def light_state_from_messages_stream(spark: SparkSession, root: str) -> DataFrame:
    """The per-light on/off trace over the records that a continuous job has landed."""
    base = work_dir(spark, "light_state_from_messages_stream")
    _land(jobs.stored_table_stream(spark, root, "light_messages"), f"{base}/records", f"{base}/checkpoint", _set_aside(f"{base}/quarantine"))
    trace = M.trace_records(landed_valid(spark, f"{base}/records"), copies=False)
    return trace.select(*M.RECORD_ID, "timestamp", "light_id", "action", "prev_state", "state", "changed", "running_count")


def _stored_counts(spark: SparkSession, changelog: str, snapshots: str, batch_id: int) -> DataFrame:
    """Each light's count before a batch: the last snapshot and what the batches since have changed."""
    last = max(batch_id - 1, 0) // BATCHES_PER_SNAPSHOT * BATCHES_PER_SNAPSHOT
    schema = "light_id string, commands long, batch_id int"
    known = jobs.read_batches(spark, snapshots, schema, [last]).withColumn("batch_id", F.lit(-1))
    return jobs.latest_rows(known.union(jobs.read_batches(spark, changelog, schema, range(last, batch_id))), ["light_id"], ["commands"])


def key_counts_job(spark: SparkSession, source: DataFrame, changelog: str, checkpoint: str) -> None:
    """Upsert table of valid distinct records per light; each batch writes only lights whose count grew.

    A batch adds its own new records to the stored counts, and never reads earlier records.
    """
    snapshots = f"{checkpoint}/all-counts"

    def count(new: DataFrame, batch_id: int) -> None:
        stored = _stored_counts(spark, changelog, snapshots, batch_id)
        if batch_id and batch_id % BATCHES_PER_SNAPSHOT == 0:
            write_once(stored, f"{snapshots}/batch_id={batch_id}")
        grown = new.filter(F.col("error").isNull()).groupBy("light_id").agg(F.count("*").alias("new"))
        total = F.col("new") + F.coalesce("commands", F.lit(0))
        write_once(grown.join(stored, "light_id", "left").select("light_id", total.alias("commands")), f"{changelog}/batch_id={batch_id}")

    _land(source, f"{checkpoint}/records", f"{checkpoint}/counts", count)


def key_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Continuously updated count of valid commands per light from the topic."""
    base = work_dir(spark, "key_counts_stream")
    key_counts_job(spark, jobs.stored_table_stream(spark, root, "light_messages"), f"{base}/changelog", f"{base}/checkpoint")
    return jobs.latest_per_key(spark, f"{base}/changelog", ["light_id"], ["commands"])


def quarantine_job(spark: SparkSession, source: DataFrame, quarantine: str, passed: str, checkpoint: str) -> None:
    """Set each invalid record aside once, with its error; valid ones go on to ``passed``, decoded."""

    def split(new: DataFrame, batch_id: int) -> None:
        _set_aside(quarantine)(new, batch_id)
        valid = new.filter(F.col("error").isNull()).select(*M.RECORD_ID, "timestamp", "light_id", "action")
        write_once(valid, f"{passed}/batch_id={batch_id}")

    _land(source, f"{checkpoint}/records", f"{checkpoint}/quarantine", split)


def quarantine_bad_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Invalid topic records set aside with their reason, continuously."""
    base = work_dir(spark, "quarantine_bad_payloads")
    quarantine_job(spark, jobs.stored_table_stream(spark, root, "light_messages"), f"{base}/quarantine", f"{base}/valid", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/quarantine").drop("batch_id")


# ---------------------------------------------------------------------------
# Counter and text.

COUNTER_TO_CONSOLE_SQL = "SELECT reader, value, ingest_ts FROM counter_ticks"


def counter_to_console_job(spark: SparkSession, source: DataFrame, sink: str, checkpoint: str) -> None:
    """Print every emitted row in full, and keep what was printed in ``sink``.

    A batch that was interrupted is printed again, so no row is missed, but kept once.
    """

    def show(batch: DataFrame, batch_id: int) -> None:
        print_rows(batch)
        write_once(batch, f"{sink}/batch_id={batch_id}")

    jobs.run_available(source.writeStream.outputMode("append").foreachBatch(show), checkpoint)


def counter_to_console(spark: SparkSession, root: str) -> DataFrame:
    """The counter's emissions read as a stream and printed, every row untruncated."""
    base = work_dir(spark, "counter_to_console")
    source = jobs.table_stream(spark, root, "counter_ticks")
    counter_to_console_job(spark, source, f"{base}/printed", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/printed").select("reader", "value", "ingest_ts")


def ticks_per_minute_job(spark: SparkSession, source: DataFrame, changelog: str, checkpoint: str) -> None:
    """Per-reader counts in one-minute windows of emission time, kept up to date as rows arrive.

    No watermark: a row arriving late still updates its window, so the final table
    equals the batch count.  Each batch writes only the windows it changed.
    """
    jobs.run_available(jobs.changelog(K.ticks_per_minute(source), changelog), checkpoint)


def counter_ticks_per_minute_stream(spark: SparkSession, root: str) -> DataFrame:
    """Emissions per reader and minute, computed as a continuous job."""
    base = work_dir(spark, "counter_ticks_per_minute_stream")
    source = jobs.stored_table_stream(spark, root, "counter_ticks")
    ticks_per_minute_job(spark, source, f"{base}/changelog", f"{base}/checkpoint")
    return jobs.latest_per_key(spark, f"{base}/changelog", ["reader", "window_start"], ["ticks"])


def counter_resume_job(spark: SparkSession, source: DataFrame, ticks: str, checkpoint: str) -> None:
    """Land each emission once in ``ticks``; ``K.resumed_values`` of that table continues the numbers.

    The position is the landed table itself, so an emission that arrives late still gets the
    number that its time gives it, and stops and restarts leave no trace.
    """
    jobs.run_available(jobs.append_to_folder(source, ticks), checkpoint)


def counter_resume(spark: SparkSession, root: str) -> DataFrame:
    """Counter values continued across stops instead of restarting at 1."""
    base = work_dir(spark, "counter_resume")
    counter_resume_job(spark, jobs.table_stream(spark, root, "counter_ticks"), f"{base}/ticks", f"{base}/checkpoint")
    return K.resumed_values(spark.read.parquet(f"{base}/ticks"))


def hello_world(spark: SparkSession, root: str) -> DataFrame:
    """Print the first stored line once, in full; returns it."""
    first = X.hello_world(spark, root)
    print_rows(first)
    return first


def text_lines_to_console(spark: SparkSession, root: str) -> DataFrame:
    """Print every stored line untruncated in line_id order; returns the printed lines."""
    lines = X.text_lines_to_console(spark, root)
    print_rows(lines.select("line_id", "text"))
    return lines


COMMANDS_TO_TOPIC_SQL = """
SELECT seq, CAST(NULL AS BLOB) AS key,
       encode('{"lightId":' || to_json(light_id) || ',"action":"' || action || '"}') AS value,
       'light-commands' AS topic
FROM (SELECT DISTINCT seq, light_id, action FROM light_commands WHERE action IN ('TURN_ON', 'TURN_OFF'))
"""


def commands_to_topic_job(spark: SparkSession, commands: DataFrame, folder: str, topic: str) -> None:
    """Publish commands as keyless JSON messages to a folder of topic records, rising seq per file.

    Range partitioning on seq plus a sort inside each partition keeps every output
    file (one topic partition's worth) in rising seq order.  The write replaces
    ``folder`` once: a rerun after a completed publish finds it and skips, and a
    rerun after an interrupted one completes it, so no message is lost or doubled.
    """
    c = C.valid_commands(commands).dropDuplicates(["seq"])
    msgs = c.select(
        "seq",
        F.lit(None).cast("binary").alias("key"),
        P.encode_event("light_id", "action").alias("value"),
        F.lit(topic).alias("topic"),
    )
    write_once(msgs.repartitionByRange("seq").sortWithinPartitions("seq"), folder)


def commands_to_topic(spark: SparkSession, root: str, topic: str = "light-commands") -> DataFrame:
    """Publish the typed commands to a topic folder; returns the written messages."""
    base = work_dir(spark, "commands_to_topic")
    commands_to_topic_job(spark, C.read_commands(spark, root), f"{base}/topic", topic)
    return spark.read.parquet(f"{base}/topic")


# ---------------------------------------------------------------------------
# Live forms: a broker-backed relay and the endless counter printed to the console.


def counting_relay_live(spark: SparkSession, settings, checkpoint: str, quarantine: str, strict: bool = False):
    """Start the relay on a live topic: source topic in, JSON values (no key) out to the sink topic.

    ``settings`` is a ``lumen.sources.kafka.TopicSettings``; the servers come from it or
    from the ``KAFKA_BOOTSTRAP_SERVERS`` environment variable.  One query reads the
    topic once; each micro-batch publishes its values with Kafka's batch writer
    (at-least-once, like any Kafka producer) and appends invalid records to
    ``quarantine/batch_id=N``.  Returns the running query.
    """
    from lumen.sources import kafka

    servers, topic = settings.servers(), settings.sink_topic

    def publish(new: DataFrame, batch_id: int) -> None:
        values = new.filter(F.col("error").isNull()).select(P.encode_event("light_id", "action").alias("value"))
        values.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
        _set_aside(quarantine)(new, batch_id)

    writer = kafka.kafka_source(spark, settings).writeStream.outputMode("append")
    landed = writer.foreachBatch(landing_writer(f"{checkpoint}/records", publish, strict))
    return landed.option("checkpointLocation", f"{checkpoint}/relay").start()


def counter_to_console_live(spark: SparkSession, checkpoint: str, readers: int = 1, rows_per_second: int = 1):
    """Start the endless counter (1, 2, 3, ... per reader, about one a second) printed untruncated."""
    from lumen.sources.counter import counter_stream
    from lumen.sources.sinks import console_stream

    ticks = counter_stream(spark, readers=readers, rows_per_second=rows_per_second)
    return console_stream(ticks).option("checkpointLocation", checkpoint).start()
