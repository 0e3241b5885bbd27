"""Literal sources and ingestion stamps.

``literal_table`` turns a list given in code into a bounded table whose ``seq``
column keeps the list order (a DataFrame has no order of its own).  Lists that
live in a table are turned into the same shape by ``lumen.plans.text.literal_source``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def literal_table(spark: SparkSession, values: Sequence[str]) -> DataFrame:
    """A bounded table ``seq bigint, value string`` of the given strings, in argument order."""
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "seq bigint, value string")


def stamp_ingest(df: DataFrame, column: str = "ingest_ts") -> DataFrame:
    """Add the wall-clock time the job takes each row in.

    ``current_timestamp()`` is fixed once per query (once per micro-batch on a
    stream), so rows taken in together share one time and a row's stamp is never
    before the job started nor after it ended.
    """
    return df.withColumn(column, F.current_timestamp())
