"""How lights are used: ON periods, daily ON time, load by hour, flapping and sessions of activity.

Commands and records are read as in ``lumen.plans.commands`` and ``lumen.plans.messages``.  Every
job splits a busy light's rows over tasks by seq or time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumen.functions import fsm
from lumen.operators import keyed
from lumen.plans import messages as M
from lumen.plans.commands import trace_commands, valid_commands
from lumen.sources.tables import read_commands, read_messages

DAY_MICROS = 86_400_000_000
HOUR_MICROS = 3_600_000_000
MINUTE_MICROS = 60_000_000

LIGHT_ON_DURATIONS_SQL = """
WITH c AS (
  SELECT DISTINCT seq, light_id, action, issued_at FROM light_commands WHERE action IN ('TURN_ON', 'TURN_OFF')
), t AS (
  SELECT seq, light_id, action, lag(action) OVER w AS before, max(issued_at) OVER w AS reached
  FROM c WINDOW w AS (PARTITION BY light_id ORDER BY seq)
), p AS (
  SELECT *, lead(seq) OVER w AS off_seq, lead(reached) OVER w AS ended_at
  FROM t WHERE action IS DISTINCT FROM before WINDOW w AS (PARTITION BY light_id ORDER BY seq)
)
SELECT light_id, seq AS on_seq, off_seq, reached AS started_at, ended_at,
       epoch_us(ended_at) - epoch_us(reached) AS on_us
FROM p WHERE action = 'TURN_ON'
"""


def on_periods(commands: DataFrame, slice_width: int | None = None) -> DataFrame:
    """One row for each time a light was turned on, up to the command that turned it off.

    A command's time is the latest issue time that its light has reached by then, so a missing or
    late one never turns time back.  Real changes alternate between ON and OFF: numbering the
    ONs pairs each with its OFF, and the rows of a pair meet without a look ahead over the light.
    A period still open has no ``off_seq`` and ``ended_at``.
    """
    trace = trace_commands(commands, slice_width=slice_width, keep=("issued_at",), keep_slice=True)
    on = F.col("state") == fsm.ON
    starts = (F.col("changed") & on).cast("long")
    numbered = keyed.running(
        trace, "light_id", ["seq"], sums={"period": starts}, maxima={"reached": F.col("issued_at")}
    )
    pairs = numbered.where(F.col("changed") & (F.col("period") > 0)).groupBy("light_id", "period")
    periods = pairs.agg(
        F.max(F.when(on, F.col("seq"))).alias("on_seq"),
        F.max(F.when(~on, F.col("seq"))).alias("off_seq"),
        F.max(F.when(on, F.col("reached"))).alias("started_at"),
        F.max(F.when(~on, F.col("reached"))).alias("ended_at"),
    )
    length = F.unix_micros("ended_at") - F.unix_micros("started_at")
    return periods.drop("period").withColumn("on_us", length)


def light_on_durations(spark: SparkSession, root: str, slice_width: int | None = None) -> DataFrame:
    """How long each light stayed ON, each time it was turned on."""
    return on_periods(read_commands(spark, root), slice_width)


def closed_periods(commands: DataFrame, slice_width: int | None = None) -> DataFrame:
    """Periods with a known start as ``light_id, a, b``: ON from microsecond ``a`` up to, not including, ``b``.

    An open period runs to the latest issue time of all commands.  Empty periods are left out.
    """
    latest = valid_commands(commands).agg(F.max(F.unix_micros("issued_at"))).first()[0]
    end = F.when(F.col("off_seq").isNull(), F.lit(latest).cast("long")).otherwise(F.unix_micros("ended_at"))
    periods = on_periods(commands, slice_width)
    return periods.select("light_id", F.unix_micros("started_at").alias("a"), end.alias("b")).where("a < b")


CLOSED_PERIODS_SQL = f"""
  SELECT light_id, epoch_us(started_at) AS a, epoch_us(CASE WHEN off_seq IS NULL THEN
           (SELECT max(issued_at) FROM light_commands WHERE action IN ('TURN_ON', 'TURN_OFF')) ELSE ended_at END) AS b
  FROM ({LIGHT_ON_DURATIONS_SQL}) d WHERE started_at IS NOT NULL
"""

DAILY_LIGHT_USAGE_SQL = f"""
WITH p AS ({CLOSED_PERIODS_SQL}), d AS (SELECT *, unnest(range(a // {DAY_MICROS}, b // {DAY_MICROS} + 1)) AS n FROM p)
SELECT light_id, DATE '1970-01-01' + n::INTEGER AS day,
       sum(least(b, (n + 1) * {DAY_MICROS}) - greatest(a, n * {DAY_MICROS}))::BIGINT AS on_us
FROM d GROUP BY light_id, n HAVING on_us > 0
"""


def daily_light_usage(spark: SparkSession, root: str, slice_width: int | None = None) -> DataFrame:
    """Microseconds that each light was ON on each UTC day, for energy and maintenance accounts.

    An open period counts up to the latest issue time of all commands; one without a known start
    is left out.  A period is cut at midnight, so each day gets its own part.
    """
    periods = closed_periods(read_commands(spark, root), slice_width)
    days = periods.select("*", F.explode(F.expr(f"sequence(a div {DAY_MICROS}, b div {DAY_MICROS})")).alias("n"))
    part = F.least("b", (F.col("n") + 1) * DAY_MICROS) - F.greatest("a", F.col("n") * DAY_MICROS)
    totals = days.groupBy("light_id", "n").agg(F.sum(part).alias("on_us")).where("on_us > 0")
    return totals.select("light_id", F.date_from_unix_date(F.col("n").cast("int")).alias("day"), "on_us")


HOURLY_LOAD_CURVE_SQL = f"""
WITH p AS (SELECT a, b FROM ({CLOSED_PERIODS_SQL}) WHERE a < b),
h AS (SELECT a, b, unnest(range(a // {HOUR_MICROS}, (b - 1) // {HOUR_MICROS} + 1)) * {HOUR_MICROS} AS h FROM p),
parts AS (SELECT h, greatest(a, h) AS a, least(b, h + {HOUR_MICROS}) AS b FROM h),
moves AS (SELECT h, t, sum(d) AS d FROM (SELECT h, a AS t, 1 AS d FROM parts UNION ALL SELECT h, b, -1 FROM parts) GROUP BY h, t),
levels AS (SELECT h, t, sum(d) OVER (PARTITION BY h ORDER BY t) AS lights FROM moves),
peaks AS (SELECT h, max(lights) AS lights, arg_max(t, (lights, -t)) AS t FROM levels GROUP BY h)
SELECT make_timestamp(h) AS hour, lights::BIGINT AS peak_lights, make_timestamp(t) AS peak_from,
       (SELECT sum(b - a) FROM parts WHERE parts.h = peaks.h)::BIGINT AS on_us
FROM peaks
"""


def load_curve(periods: DataFrame, slice_micros: int | None = None) -> DataFrame:
    """For each hour in which a light was ON: most lights at once, since when, and ON time of all together.

    ``periods`` are those of ``closed_periods``.  Each adds a light at its start and takes one away
    at its end; the running sum of these moves, scanned in slices of time, is the number of lights
    ON.  An hour's ON time is a sum too: the lights ON when it began for the whole hour, and each
    move for the rest of it.  So a long period costs two rows, however many hours it covers.
    """
    both = F.array(F.struct(F.col("a").alias("at"), F.lit(1).alias("d")), F.struct(F.col("b").alias("at"), F.lit(-1).alias("d")))
    moves = periods.select(F.inline(both)).groupBy("at").agg(F.sum("d").alias("d"))
    slices = F.floor(F.col("at") / (slice_micros or keyed.width_for(periods, F.col("a")))).cast("long")
    lights = keyed.running(keyed.cluster(moves, None, slices), None, ["at"], sums={"lights": F.col("d")})
    start, rest = F.col("at") - F.pmod("at", F.lit(HOUR_MICROS)), HOUR_MICROS - F.pmod("at", F.lit(HOUR_MICROS))
    hours = lights.groupBy(start.alias("h")).agg(
        F.min("at").alias("first"),
        F.max(F.struct("lights", (-F.col("at")).alias("since"))).alias("peak"),
        F.sum("d").alias("moved"),
        F.sum(F.col("d") * rest).alias("area"),
    )
    # from here on one row for each hour that holds a move
    order = Window.partitionBy().orderBy("h")
    after = F.sum("moved").over(order.rowsBetween(Window.unboundedPreceding, 0))
    known = hours.select("*", after.alias("after"), F.lead("h").over(order).alias("next"))
    before = F.col("after") - F.col("moved")
    at_start = F.when(F.col("first") > F.col("h"), F.struct(before.alias("lights"), (-F.col("h")).alias("since")))
    # and, while lights stay ON, one for each hour up to the next of those
    last = F.when(F.col("after") > 0, F.col("next") - HOUR_MICROS).otherwise(F.col("h"))
    every = known.select("*", at_start.alias("at_start"), F.explode(F.sequence("h", last, F.lit(HOUR_MICROS))).alias("hour"))
    moving = F.col("hour") == F.col("h")
    steady = F.struct(F.col("after").alias("lights"), (-F.col("hour")).alias("since"))
    found = every.select(
        F.col("hour").alias("h"),
        F.when(moving, F.greatest("peak", "at_start")).otherwise(steady).alias("peak"),
        F.when(moving, before * HOUR_MICROS + F.col("area")).otherwise(F.col("after") * HOUR_MICROS).alias("on_us"),
    ).where("peak.lights > 0")
    since = F.timestamp_micros(-F.col("peak.since")).alias("peak_from")
    return found.select(F.timestamp_micros("h").alias("hour"), F.col("peak.lights").alias("peak_lights"), since, "on_us")


def hourly_load_curve(spark: SparkSession, root: str, slice_width: int | None = None) -> DataFrame:
    """How many lights were ON at once in each hour, and their ON time, to size the supply and choose tariffs."""
    commands = read_commands(spark, root)
    return load_curve(closed_periods(commands, slice_width), keyed.time_width_for(commands, "issued_at"))


FLAPPING_LIGHTS_SQL = """
WITH c AS (
  SELECT DISTINCT seq, light_id, action, issued_at FROM light_commands WHERE action IN ('TURN_ON', 'TURN_OFF')
), t AS (SELECT *, lag(action) OVER (PARTITION BY light_id ORDER BY seq) AS before FROM c),
w AS (
  SELECT light_id, issued_at, count(*) OVER (
    PARTITION BY light_id ORDER BY epoch_us(issued_at) RANGE BETWEEN CURRENT ROW AND 599999999 FOLLOWING) AS n
  FROM t WHERE action IS DISTINCT FROM before AND issued_at IS NOT NULL
)
SELECT light_id, max(n) AS max_changes, arg_max(issued_at, (n, -epoch_us(issued_at))) AS worst_from
FROM w GROUP BY light_id HAVING max(n) > 3
"""


def flapping(changes: DataFrame, more_than: int = 3, window_micros: int = 10 * MINUTE_MICROS, slice_micros: int | None = None) -> DataFrame:
    """Lights with more than ``more_than`` changes issued within some window of the given length.

    The fullest window can always start at a change, so each change counts those issued from it on.
    Changes are split by light and time slice; those near the start of a slice, which windows
    of the slice before reach into, are counted there too.
    """
    timed = changes.where(F.col("issued_at").isNotNull()).select("light_id", F.unix_micros("issued_at").alias("at"))
    width = max(window_micros, slice_micros or keyed.width_for(timed, F.col("at")))
    own = F.floor(F.col("at") / width).cast("long")
    reached_into = F.pmod(F.col("at"), F.lit(width)) < window_micros
    slices = F.when(reached_into, F.array(own, own - 1)).otherwise(F.array(own))
    placed = timed.select("*", F.posexplode(slices).alias("borrowed", keyed.SLICE))
    ahead = Window.partitionBy("light_id", keyed.SLICE).orderBy("at").rangeBetween(0, window_micros - 1)
    counted = placed.withColumn("n", F.count(F.lit(1)).over(ahead)).where((F.col("borrowed") == 0) & (F.col("n") > more_than))
    worst = counted.groupBy("light_id").agg(F.max(F.struct("n", -F.col("at"))).alias("worst"))
    return worst.select("light_id", F.col("worst.n").alias("max_changes"), F.timestamp_micros(-F.col("worst.col2")).alias("worst_from"))


def flapping_lights(spark: SparkSession, root: str, more_than: int = 3, window_micros: int = 10 * MINUTE_MICROS) -> DataFrame:
    """Lights that changed suspiciously often in a short time: a faulty switch or rival controllers."""
    trace = trace_commands(read_commands(spark, root), keep=("issued_at",))
    return flapping(trace.where("changed"), more_than, window_micros)


def sessions(valid: DataFrame, gap_micros: int = 30 * MINUTE_MICROS, slice_micros: int | None = None) -> DataFrame:
    """Each light's records in sessions, parted by quiet times of ``gap_micros`` or more.

    Sessions are first found within slices of time, then joined across slices.  A light has at
    most one for each gap's length of time and one more for each slice, however many its records.
    """
    records = M.distinct_records(valid.select(*M.RECORD_ID, "light_id", F.unix_micros("timestamp").alias("at")))
    width = slice_micros or keyed.time_width_for(valid, "timestamp")
    placed = records.select("light_id", "at", F.floor(F.col("at") / width).cast("long").alias(keyed.SLICE))

    def joined(rows: DataFrame, keys: list[str]) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("first")
        quiet = F.col("first") - F.lag("last").over(order) >= gap_micros
        new = rows.withColumn("new", F.coalesce(quiet, F.lit(True)).cast("long"))
        numbered = new.withColumn("session", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        grouped = numbered.groupBy(*keys, "session")
        return grouped.agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))

    single = placed.select("light_id", keyed.SLICE, F.col("at").alias("first"), F.col("at").alias("last"), F.lit(1).alias("n"))
    found = joined(joined(single, ["light_id", keyed.SLICE]).drop("session"), ["light_id"])
    start, end = F.timestamp_micros("first").alias("session_start"), F.timestamp_micros("last").alias("session_end")
    return found.select("light_id", start, end, F.col("n").alias("commands"))


def light_activity_sessions(spark: SparkSession, root: str, gap_micros: int = 30 * MINUTE_MICROS) -> DataFrame:
    """When each light's area was in use: its commands on the topic in sessions of activity."""
    messages = read_messages(spark, root)
    return sessions(M.valid_records(messages), gap_micros, keyed.time_width_for(messages, "timestamp"))
