"""Jobs over stored literal text lines: print them, turn them into a bounded source, stamp them.

Texts are passed through exactly as stored: no trimming, case change, Unicode
normalisation or truncation, and empty or blank lines are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.operators import keyed
from lumen.sources.tables import read_text_lines

def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per line: rows repeating a line id with the same text count once."""
    return lines.dropDuplicates(["line_id", "text"])


HELLO_WORLD_SQL = "SELECT arg_min(text, line_id) AS value FROM text_lines"


def hello_world(spark: SparkSession, root: str) -> DataFrame:
    """The first stored line (smallest line_id), as the single row to print."""
    return read_text_lines(spark, root).agg(F.min_by("text", "line_id").alias("value"))


TEXT_LINES_TO_CONSOLE_SQL = "SELECT DISTINCT line_id, text FROM text_lines"


def text_lines_to_console(spark: SparkSession, root: str) -> DataFrame:
    """Every stored line in rising line_id order, as the rows to print."""
    return distinct_lines(read_text_lines(spark, root)).orderBy("line_id")


LITERAL_SOURCE_SQL = "SELECT row_number() OVER (ORDER BY line_id) - 1 AS seq, text AS value FROM text_lines"


def literal_source(spark: SparkSession, root: str, slice_width: int | None = None) -> DataFrame:
    """The stored texts, as a list in line order, turned into a bounded table with positions from 0.

    Positions come from ``running_position`` rather than a global ``row_number``,
    which Spark would compute in one task.
    """
    lines = read_text_lines(spark, root)
    slice_width = slice_width or keyed.width_for(lines, F.col("line_id"))
    pos = keyed.running_position(lines, None, ["line_id"], ["line_id"], keyed.seq_slice("line_id", slice_width))
    return pos.select((F.col("running_count") - 1).alias("seq"), F.col("text").alias("value"))


def stamp_ingest_time(spark: SparkSession, root: str) -> DataFrame:
    """Every line with the wall-clock time at which the job takes it in."""
    from lumen.sources.literal import stamp_ingest

    return stamp_ingest(distinct_lines(read_text_lines(spark, root)))
