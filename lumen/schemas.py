"""Declared schemas of the input tables.

Every reader in this package applies these schemas instead of inferring them,
so a file with a drifted column type fails at read time rather than producing
silently different results.
"""

from pyspark.sql import types as T

# Typed on/off commands in arrival order. Rows repeating a seq are copies.
COMMANDS = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("light_id", T.StringType(), False),
        T.StructField("action", T.StringType(), False),
        T.StructField("issued_at", T.TimestampType(), True),
    ]
)

# Records of the command topic, shaped as Spark's Kafka source returns them.
MESSAGES = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), False),
        T.StructField("partition", T.IntegerType(), False),
        T.StructField("offset", T.LongType(), False),
        T.StructField("timestamp", T.TimestampType(), False),
        T.StructField("timestampType", T.IntegerType(), False),
    ]
)

# Per-light state left by an earlier, stopped run.
SAVED_STATE = T.StructType(
    [
        T.StructField("light_id", T.StringType(), False),
        T.StructField("state", T.StringType(), True),
        T.StructField("command_count", T.LongType(), True),
        T.StructField("saved_at", T.TimestampType(), True),
    ]
)

# Emissions of a counting source, one row per value per reader.
COUNTER_TICKS = T.StructType(
    [
        T.StructField("reader", T.IntegerType(), False),
        T.StructField("value", T.LongType(), False),
        T.StructField("ingest_ts", T.TimestampType(), False),
    ]
)

# Literal text lines.
TEXT_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("text", T.StringType(), False),
    ]
)

TABLES = {
    "light_commands": COMMANDS,
    "light_messages": MESSAGES,
    "saved_light_state": SAVED_STATE,
    "counter_ticks": COUNTER_TICKS,
    "text_lines": TEXT_LINES,
}

# Columns produced by the per-command state machine trace.
TRACE_COLUMNS = ["seq", "light_id", "action", "prev_state", "state", "changed", "running_count"]
