"""Batch jobs over the command topic's records.

A record is identified by ``(topic, partition, offset)``; rows sharing it are
redelivered copies and count once.  Payloads are decoded and validated with
``lumen.functions.payloads``; only valid records take part in per-light work,
and a light's records are ordered by producer timestamp, then partition, then
offset (then topic, as a final tie-break across topics).

Decoding always happens before any shuffle, so exchanges carry the narrow
decoded columns instead of raw payload bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.functions import fsm
from lumen.functions import payloads as P
from lumen.operators import keyed
from lumen.schemas import MESSAGES
from lumen.session import work_dir
from lumen.sources.sinks import write_once
from lumen.sources.tables import exists, read_messages

RECORD_ID = ["topic", "partition", "offset"]
LIGHT_ORDER = ["timestamp", "partition", "offset", "topic"]


def with_decoded(messages: DataFrame) -> DataFrame:
    """Add ``error``, ``light_id`` and ``action`` decoded from ``value`` (one parse per record)."""
    return P.decode_columns(messages)


def valid_records(messages: DataFrame) -> DataFrame:
    """Valid records (copies not yet removed) with their decoded light and action."""
    return with_decoded(messages).filter(F.col("error").isNull()).drop("error")


def distinct_records(df: DataFrame, rows: int = 0) -> DataFrame:
    """One row per record id, of a table of about ``rows`` rows.

    Copies of a record are equal in every column, so for the narrow projections
    the jobs use (record id plus values derived from the record) ``distinct()``
    gives the same rows as de-duplicating on the id, and plans as a hash
    aggregate with no per-row buffers.  Copies are few, so tasks don't look for
    them before the shuffle, where they would hold all rows of a file.
    """
    return keyed.spread(df, rows, *RECORD_ID).distinct()


def decode_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct record decoded into a light command, with a validity flag."""
    messages = read_messages(spark, root)
    d = with_decoded(messages).select(*RECORD_ID, "error", "light_id", "action")
    return distinct_records(d, messages.count()).select(
        *RECORD_ID, F.col("error").isNull().alias("valid"), "light_id", "action"
    )


def validate_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct record with the first reason its payload is rejected (null when valid)."""
    messages = read_messages(spark, root)
    d = with_decoded(messages.select(*RECORD_ID, "value")).select(*RECORD_ID, "error")
    return distinct_records(d, messages.count())


def payload_error_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct records per validation outcome (``ok`` for valid ones)."""
    v = validate_payloads(spark, root)
    return v.groupBy(F.coalesce(F.col("error"), F.lit(P.OK)).alias("outcome")).agg(
        F.count(F.lit(1)).alias("records")
    )


INGEST_LIGHT_MESSAGES_SQL = "SELECT DISTINCT * FROM light_messages"


def ingest_light_messages(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Land the raw topic records in ``folder``/messages: copies dropped, nothing decoded or changed."""
    path = f"{folder or work_dir(spark, 'ingest_light_messages')}/messages"
    ingest_messages_job(spark, read_messages(spark, root), path)
    return spark.read.schema(MESSAGES).parquet(path)


def ingest_messages_job(spark: SparkSession, messages: DataFrame, table_path: str) -> int:
    """Land records into the raw table at ``table_path``; records already there are skipped.

    Rerunning on the same input appends nothing, so the table stays one row per record.
    """
    incoming = keyed.spread(messages, messages.count(), *RECORD_ID).dropDuplicates(RECORD_ID)
    if exists(spark, table_path):
        existing = spark.read.schema(MESSAGES).parquet(table_path)
        incoming = incoming.join(existing.select(*RECORD_ID), RECORD_ID, "left_anti")
    incoming.write.mode("append").parquet(table_path)
    return spark.read.schema(MESSAGES).parquet(table_path).count()


def trace_records(valid: DataFrame, slice_micros: int | None = None, copies: bool = True) -> DataFrame:
    """State machine trace over valid records, one row per distinct record.

    With ``copies=False`` the records are distinct already, and no copies are looked for.

    Rows are clustered by (light, slice of producer time), so a hot light is
    spread over many tasks; see ``lumen.operators.keyed``.  Without
    ``slice_micros`` the slice width is derived from the records' time span and
    count (``keyed.time_width_for``), so slices hold a bounded number of rows at
    any scale; callers holding the raw records pass the width computed on them,
    which needs only the timestamp column.
    """
    if slice_micros is None:
        slice_micros = keyed.time_width_for(valid, "timestamp")
    clustered = keyed.cluster(
        valid.select(*RECORD_ID, "timestamp", "light_id", "action"),
        "light_id",
        keyed.time_slice("timestamp", slice_micros),
    )
    return keyed.ordered_trace(clustered, "light_id", LIGHT_ORDER, RECORD_ID if copies else None, fsm.state_after("action"))


def _sorted_out(messages: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """The valid records, decoded and without copies, and a slice width for them; invalid ones go to ``folder``/quarantine with their value and error.

    The topic is decoded once, into ``folder``/records, from which both are read.
    """
    slice_micros, rows = keyed.width_and_rows(messages, F.unix_micros("timestamp"))
    bad = F.col("error").isNotNull()
    decoded = with_decoded(messages.select(*RECORD_ID, "timestamp", "value")).withColumn("value", F.when(bad, F.col("value")))
    write_once(distinct_records(decoded, rows), f"{folder}/records")
    records = messages.sparkSession.read.parquet(f"{folder}/records")
    write_once(records.where(bad).select(*RECORD_ID, "timestamp", "value", "error"), f"{folder}/quarantine")
    return records.where(~bad), slice_micros


def light_state_from_messages(spark: SparkSession, root: str, slice_micros: int | None = None, folder: str | None = None) -> DataFrame:
    """Each light's on/off trace from the topic, one row per valid distinct record.

    Invalid records are set aside in ``folder``/quarantine (a new work folder unless given).
    """
    valid, width = _sorted_out(read_messages(spark, root), folder or work_dir(spark, "light_state_from_messages"))
    return trace_records(valid, slice_micros or width, copies=False).select(
        *RECORD_ID, "timestamp", "light_id", "action", "prev_state", "state", "changed", "running_count"
    )


def relay_output(trace: DataFrame) -> DataFrame:
    """The relay's published rows: record id, decoded command, running count, re-encoded value."""
    return trace.select(
        *RECORD_ID, "light_id", "action", "running_count", P.encode_event("light_id", "action").alias("value")
    )


def relay_backfill_job(messages: DataFrame, folder: str, slice_micros: int | None = None) -> None:
    """Replay a retained topic once: relayed records to ``folder``/topic, invalid ones to ``folder``/quarantine.

    A relayed record has the ``value`` to publish and no ``key``, ready for a topic writer, beside
    the command and its light's running count.
    """
    valid, width = _sorted_out(messages, folder)
    relayed = relay_output(trace_records(valid, slice_micros or width, copies=False))
    write_once(relayed.withColumn("key", F.lit(None).cast("binary")), f"{folder}/topic")


def counting_relay_backfill(spark: SparkSession, root: str, slice_micros: int | None = None, folder: str | None = None) -> DataFrame:
    """The relay's output for every valid record of the retained topic, written and returned by one batch."""
    folder = folder or work_dir(spark, "counting_relay_backfill")
    relay_backfill_job(read_messages(spark, root), folder, slice_micros)
    return spark.read.parquet(f"{folder}/topic").drop("key")


def rekeyed(messages: DataFrame, partitions: int | None = None) -> DataFrame:
    """Valid records keyed by their light, with their place in the target topic.

    The hash of the light id picks the target partition, of as many as the source has unless
    given.  Places in it follow record order over all its lights, so each light's records rise.
    """
    if partitions is None:
        partitions = messages.select("topic", "partition").distinct().count()
    valid = valid_records(messages).select(*RECORD_ID, "timestamp", "light_id", "action")
    target = F.pmod(F.xxhash64("light_id"), F.lit(max(partitions, 1))).cast("int")
    width = keyed.time_width_for(messages, "timestamp", keyed.TASK_ROWS)
    placed = keyed.running_position(
        valid.withColumn("target_partition", target), "target_partition", LIGHT_ORDER, RECORD_ID, keyed.time_slice("timestamp", width), messages.count()
    )
    key, value = F.encode("light_id", "UTF-8").alias("key"), P.encode_event("light_id", "action").alias("value")
    return placed.select(*RECORD_ID, key, value, "target_partition", (F.col("running_count") - 1).alias("target_offset"))


def rekey_topic(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    """Republish the topic keyed by light, so that one partition holds all of a light's commands, in order."""
    folder = f"{work_dir(spark, 'rekey_topic')}/topic"
    messages = read_messages(spark, root)
    in_order = keyed.spread(rekeyed(messages, partitions), messages.count(), "target_partition", "target_offset", by_range=True)
    write_once(in_order.sortWithinPartitions("target_partition", "target_offset"), folder)
    return spark.read.parquet(folder)


def repaired_records(messages: DataFrame) -> DataFrame:
    """Each rejected record with its error and, where its meaning is clear, the repaired command."""
    rejected = with_decoded(messages.select(*RECORD_ID, "value")).where(F.col("error").isNotNull())
    read = P.repair_columns(distinct_records(rejected.select(*RECORD_ID, "value", "error")).withColumnRenamed("value", "raw"), "raw")
    value = F.when(F.col("repaired"), P.encode_event("light_id", "action"))
    return read.select(*RECORD_ID, "error", "repaired", "light_id", "action", value.alias("value"), "raw")


def repair_rejected_messages(spark: SparkSession, root: str) -> DataFrame:
    """Repair rejected records whose meaning is clear and publish them again; the others stay in quarantine."""
    base = work_dir(spark, "repair_rejected_messages")
    write_once(repaired_records(read_messages(spark, root)), f"{base}/reviewed")
    reviewed = spark.read.parquet(f"{base}/reviewed")
    again = reviewed.where("repaired").select(F.lit(None).cast("binary").alias("key"), "value", *RECORD_ID)
    write_once(again, f"{base}/topic")
    write_once(reviewed.where("not repaired").select(*RECORD_ID, F.col("raw").alias("value"), "error"), f"{base}/quarantine")
    return reviewed.drop("raw")


def _light_totals(valid: DataFrame) -> DataFrame:
    return keyed.key_totals(valid, "light_id", RECORD_ID, LIGHT_ORDER, fsm.is_on("action"))


def current_state_from_messages(spark: SparkSession, root: str) -> DataFrame:
    """Per light with a valid record: state after its last record and its valid record count."""
    t = _light_totals(valid_records(read_messages(spark, root)))
    return t.select("light_id", fsm.state_from_code("_last_value").alias("state"), F.col("_count").alias("records"))


def light_record_counts(valid: DataFrame, rows: int = 0) -> DataFrame:
    """Valid distinct records per light (copies removed on the record id first)."""
    return distinct_records(valid.select("light_id", *RECORD_ID), rows).groupBy("light_id").agg(
        F.count(F.lit(1)).alias("commands")
    )


def message_counts_per_light(spark: SparkSession, root: str) -> DataFrame:
    """The relay's stored count: valid distinct records per light over the whole topic."""
    messages = read_messages(spark, root)
    return light_record_counts(valid_records(messages), messages.count())


DUPLICATE_DELIVERIES_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM light_messages GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Records delivered more than once, with their number of copies."""
    m = read_messages(spark, root).select(*RECORD_ID)
    return m.groupBy(*RECORD_ID).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


TOPIC_OFFSET_SUMMARY_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "offset") AS records,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS extra_rows
FROM light_messages GROUP BY topic, "partition"
"""


def topic_offset_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: offset range, distinct records, missing offsets, redelivered rows.

    Rows are first counted per record id (spread over all tasks), then the
    per-partition aggregate moves only partial results.
    """
    per_record = read_messages(spark, root).select(*RECORD_ID).groupBy(*RECORD_ID).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    s = per_record.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("_rows") - 1).alias("extra_rows"),
    )
    return s.select(
        "topic",
        "partition",
        "first_offset",
        "last_offset",
        "records",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
        F.col("extra_rows").cast("long").alias("extra_rows"),
    )


LATE_MESSAGES_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM light_messages),
m AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM d
)
SELECT topic, "partition", "offset", "timestamp", epoch_us(m) - epoch_us("timestamp") AS lateness_us
FROM m WHERE "timestamp" < m
"""


def late_messages(spark: SparkSession, root: str, offset_slice: int | None = None) -> DataFrame:
    """Records whose producer time is earlier than that of a lower offset in their partition.

    The running maximum of earlier timestamps is a two-level scan
    (``keyed.running_max_before``): a topic partition can hold a large share of the
    topic, so offsets are cut into slices whose maxima are prefix-combined.
    """
    recs = read_messages(spark, root).select(*RECORD_ID, "timestamp")
    offset_slice = offset_slice or keyed.width_for(recs, F.col("offset"), keyed.TASK_ROWS)
    m = keyed.running_max_before(
        recs, ["topic", "partition"], "offset", "timestamp", ["offset"], keyed.seq_slice("offset", offset_slice), "_m", recs.count()
    )
    return m.filter(F.col("timestamp") < F.col("_m")).select(
        *RECORD_ID, "timestamp", (F.unix_micros("_m") - F.unix_micros("timestamp")).alias("lateness_us")
    )


def lights_across_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Lights whose valid records lie in two or more topic partitions."""
    messages = read_messages(spark, root)
    v = distinct_records(valid_records(messages).select("light_id", *RECORD_ID), messages.count())
    per_part = v.groupBy("light_id", "topic", "partition").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_part.groupBy("light_id")
        .agg(F.count(F.lit(1)).alias("partitions"), F.sum("_n").cast("long").alias("records"))
        .filter(F.col("partitions") >= 2)
    )


def key_payload_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Keyed valid records whose key bytes differ from the UTF-8 bytes of the payload's light id."""
    v = valid_records(read_messages(spark, root))
    mismatched = v.filter(F.col("key").isNotNull() & (F.col("key") != F.encode("light_id", "UTF-8")))
    return distinct_records(mismatched.select(*RECORD_ID, "key", "light_id"))


def distinct_lights_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct lights with valid records (HyperLogLog++, ~``rsd`` error).

    Copies cannot change a distinct count, so no de-duplication shuffle is needed;
    each task keeps one small sketch and only the sketches are merged.
    """
    v = valid_records(read_messages(spark, root))
    return v.agg(F.approx_count_distinct("light_id", rsd).cast("double").alias("lights"))


def hot_lights(valid: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Lights holding at least ``min_share`` of all valid distinct records, with their share.

    Counts come from the per-light aggregate (partial aggregation keeps memory to
    one entry per light per task).  That small table is checkpointed to the shared
    checkpoint folder, so the total and the filter read it back instead of
    decoding the topic twice; the total is a single scalar.
    """
    from lumen.session import checkpoint_root

    checkpoint_root(valid.sparkSession)
    counts = light_record_counts(valid).checkpoint(eager=True)
    total = counts.agg(F.sum("commands").alias("t")).first()["t"] or 0
    if total == 0:
        return counts.select("light_id", F.lit(0.0).alias("share")).limit(0)
    share = F.col("commands") / F.lit(float(total))
    return counts.select("light_id", share.alias("share")).filter(F.col("share") >= F.lit(min_share))


def hot_lights_approx(spark: SparkSession, root: str) -> DataFrame:
    """Lights receiving at least one percent of all valid commands, with their shares."""
    return hot_lights(valid_records(read_messages(spark, root)))
