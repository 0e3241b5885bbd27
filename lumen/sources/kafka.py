"""Command topic as a stream source and as a sink, through Spark's Kafka connector.

Settings mirror a small application config: source topic, sink topic, bootstrap
servers and an optional consumer group.  The environment variable
``KAFKA_BOOTSTRAP_SERVERS`` overrides the configured servers.  Reading starts at
the earliest offsets (Spark's streaming default is the latest), and a restarted
query resumes from its checkpoint instead of rereading the topic.

Where no broker is reachable, ``topic_folder_source`` reads a folder of
Kafka-shaped records (the ``light_messages`` schema) as the same stream, and
``topic_folder_sink`` writes the records a topic writer would publish.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lumen.schemas import MESSAGES

SERVERS_ENV = "KAFKA_BOOTSTRAP_SERVERS"


@dataclass(frozen=True)
class TopicSettings:
    source_topic: str = "source-topic"
    sink_topic: str = "sink-topic"
    bootstrap_servers: str = "PLAINTEXT://localhost:9092"
    group_id: str | None = None
    max_offsets_per_trigger: int | None = None

    def servers(self) -> str:
        """Configured servers, overridden by the environment when set."""
        return os.environ.get(SERVERS_ENV) or self.bootstrap_servers


def source_options(settings: TopicSettings) -> dict[str, str]:
    opts = {
        "kafka.bootstrap.servers": settings.servers(),
        "subscribe": settings.source_topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
    }
    if settings.group_id:
        opts["kafka.group.id"] = settings.group_id
    if settings.max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(settings.max_offsets_per_trigger)
    return opts


def kafka_source(spark: SparkSession, settings: TopicSettings) -> DataFrame:
    """The source topic as a stream of topic records (key, value, topic, partition, offset, ...)."""
    return spark.readStream.format("kafka").options(**source_options(settings)).load()


def sink_options(settings: TopicSettings, checkpoint: str) -> dict[str, str]:
    return {
        "kafka.bootstrap.servers": settings.servers(),
        "topic": settings.sink_topic,
        "checkpointLocation": checkpoint,
    }


def kafka_sink(df: DataFrame, settings: TopicSettings, checkpoint: str) -> DataStreamWriter:
    """Writer publishing the ``value`` column only (no key, no headers) to the sink topic."""
    return df.select("value").writeStream.format("kafka").options(**sink_options(settings, checkpoint))


def topic_folder_source(spark: SparkSession, folder: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """A folder of topic-record parquet files read as the same stream the Kafka source gives."""
    reader = spark.readStream.schema(MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def as_topic_records(df: DataFrame, topic: str) -> DataFrame:
    """Rows a topic writer publishes: no key, the value, and the target topic."""
    return df.select(F.lit(None).cast("binary").alias("key"), F.col("value"), F.lit(topic).alias("topic"))


def topic_folder_sink(df: DataFrame, folder: str, checkpoint: str) -> DataStreamWriter:
    """Append published values to a folder (exactly-once through the file sink's log)."""
    return df.writeStream.format("parquet").option("path", folder).option("checkpointLocation", checkpoint)
