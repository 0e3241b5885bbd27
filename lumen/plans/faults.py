"""Signs of faulty wiring, clocks and labels: stale commands, rival controllers, ids that look alike."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lumen.functions import fsm
from lumen.operators import keyed
from lumen.plans import messages as M
from lumen.plans.commands import clustered_commands, key_counts, valid_commands
from lumen.sources.tables import read_commands, read_messages, read_saved_state

MINUTE_MICROS = 60_000_000

STALE_COMMAND_OVERRIDES_SQL = """
WITH c AS (
  SELECT DISTINCT seq, light_id, action, issued_at FROM light_commands WHERE action IN ('TURN_ON', 'TURN_OFF')
), r AS (
  SELECT *, coalesce(epoch_us(issued_at), epoch_us(max(issued_at) OVER (PARTITION BY light_id ORDER BY seq)), -1e18::BIGINT) AS t FROM c
), l AS (SELECT *, arg_max(action, (t, seq)) OVER (PARTITION BY light_id ORDER BY seq) AS wanted FROM r),
n AS (
  SELECT *, sum((action = wanted)::INT) OVER w AS n, lead(seq) OVER w AS next FROM l
  WINDOW w AS (PARTITION BY light_id ORDER BY seq)
)
SELECT light_id, min(seq) AS from_seq, CASE WHEN count(next) = count(*) THEN max(next) END AS until_seq,
       CASE any_value(wanted) WHEN 'TURN_ON' THEN 'ON' ELSE 'OFF' END AS wanted_state, count(*) AS commands
FROM n WHERE action <> wanted GROUP BY light_id, n
"""


def stale_command_overrides(spark: SparkSession, root: str, slice_width: int | None = None) -> DataFrame:
    """Times when an older command, arriving after a newer one, left its light in the wrong state.

    The wanted state is that of the command issued last so far.  One without an issue time counts
    as issued together with the latest of its light before it.  A row tells from which command on
    the light was wrong and which one put it right (none: it still is wrong).

    Two running maxima give the command issued last: the one with the greatest issue time, or one
    without a time that came after it.  Each wrong command is then grouped with the next right one.
    """
    commands = read_commands(spark, root).select("seq", "light_id", "action", "issued_at")
    once = clustered_commands(commands, slice_width).dropDuplicates(["light_id", keyed.SLICE, "seq"])
    on, timed = fsm.is_on("action").alias("on"), F.col("issued_at").isNotNull()
    maxima = {
        "newest": F.when(timed, F.struct("issued_at", "seq", on)),
        "untimed": F.when(~timed, F.struct("seq", on)),
    }
    known = keyed.running(once, "light_id", ["seq"], maxima=maxima, keep_slice=True)
    untimed_last = F.col("untimed.seq") > F.coalesce("newest.seq", F.lit(-(2**63)))
    wanted = F.when(untimed_last, F.col("untimed.on")).otherwise(F.col("newest.on"))
    judged = known.select("light_id", keyed.SLICE, "seq", wanted.alias("wanted"), (wanted == fsm.is_on("action")).alias("right"))
    right = F.col("right").cast("long")
    numbered = keyed.running(judged, "light_id", ["seq"], sums={"rights": right})
    grouped = keyed.spread(numbered.withColumn("run", F.col("rights") - right), commands.count(), "light_id", "run")
    runs = grouped.groupBy("light_id", "run").agg(
        F.min(F.when(~F.col("right"), F.col("seq"))).alias("from_seq"),
        F.max(F.when(F.col("right"), F.col("seq"))).alias("until_seq"),
        F.max(F.when(~F.col("right"), F.col("wanted"))).alias("wanted"),
        F.count_if(~F.col("right")).alias("commands"),
    )
    return runs.where("commands > 0").select("light_id", "from_seq", "until_seq", fsm.state_from_code("wanted").alias("wanted_state"), "commands")


def conflicts(commands: DataFrame, messages: DataFrame, within_micros: int = MINUTE_MICROS, slice_micros: int | None = None) -> DataFrame:
    """Neighbouring commands of a light, one from the log and one from the topic, that undid each other.

    Both sources form one sequence for each light, by time.  It is cut into slices of time; rows
    near the end of a slice are looked back on from the next one too, so neighbours always meet.
    """
    log = valid_commands(commands).where(F.col("issued_at").isNotNull())
    nothing = {"seq": "long", "topic": "string", "partition": "int", "offset": "long"}
    log = log.withColumns({c: F.lit(None).cast(t) for c, t in nothing.items() if c != "seq"})
    topic = M.valid_records(messages).withColumn("seq", F.lit(None).cast("long"))
    columns = ["light_id", fsm.is_on("action").alias("on"), *nothing]
    both = log.select(F.unix_micros("issued_at").alias("at"), *columns).union(topic.select(F.unix_micros("timestamp").alias("at"), *columns))

    times = commands.select("issued_at").union(messages.select("timestamp"))
    width = max(within_micros, slice_micros or keyed.time_width_for(times, "issued_at"), 1)
    own = F.floor(F.col("at") / width).cast("long")
    seen_later = width - F.pmod("at", F.lit(width)) <= within_micros
    slices = F.when(seen_later, F.array(own, own + 1)).otherwise(F.array(own))
    placed = both.select("*", F.posexplode(slices).alias("again", keyed.SLICE))
    once = keyed.cluster(placed, "light_id", F.col(keyed.SLICE), times.count()).distinct()

    order = Window.partitionBy("light_id", keyed.SLICE).orderBy("at", F.col("seq").isNull(), "seq", "partition", "offset", "topic")
    row = F.struct("at", "on", *nothing)
    pairs = once.select("light_id", "again", row.alias("b"), F.lag(row).over(order).alias("a")).where("again = 0")
    gap = F.col("b.at") - F.col("a.at")
    undone = (F.col("a.on") != F.col("b.on")) & (F.col("a.seq").isNull() != F.col("b.seq").isNull()) & (gap <= within_micros)
    return pairs.where(undone).select(
        "light_id",
        *[F.coalesce(f"a.{c}", f"b.{c}").alias(c) for c in nothing],
        F.col("b.seq").isNull().alias("topic_last"),
        fsm.state_from_code("b.on").alias("state"),
        gap.alias("gap_us"),
    )


def channel_conflicts(spark: SparkSession, root: str, within_micros: int = MINUTE_MICROS) -> DataFrame:
    """Commands from the log and the topic that undid each other soon: two controllers fight over a light."""
    return conflicts(read_commands(spark, root), read_messages(spark, root), within_micros)


# The characters with Unicode's property White_Space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def read_as(light_id: str) -> str:
    """What people take an id for: outer blanks, case and the way accents are composed don't matter."""
    folded = unicodedata.normalize("NFD", light_id.strip(WHITE_SPACE)).casefold()
    return unicodedata.normalize("NFD", folded)


@F.pandas_udf(StringType())
def _read_as(ids: pd.Series) -> pd.Series:
    return ids.map(read_as)


def alike(ids: DataFrame) -> DataFrame:
    """Ids (``light_id``, ``commands``) that read like another one, each with the most used of those alike."""
    named = ids.withColumn("reads", _read_as("light_id")).repartition("reads")
    rank = F.struct((-F.col("commands")).alias("n"), "light_id")
    groups = named.groupBy("reads").agg(F.min(rank).alias("best"), F.count("*").alias("ids")).where("ids > 1")
    return named.join(groups, "reads").select("light_id", "commands", F.col("best.light_id").alias("suggested_id"))


def confusable_light_ids(spark: SparkSession, root: str) -> DataFrame:
    """Light ids of all sources that people would read as the same light, so misspelt ones can be corrected."""
    counted = [key_counts(spark, root), M.message_counts_per_light(spark, root)]
    saved = read_saved_state(spark, root).select("light_id", F.lit(0).cast("long").alias("commands"))
    rows = counted[0].union(counted[1]).union(saved)
    return alike(rows.groupBy("light_id").agg(F.sum("commands").alias("commands")))
