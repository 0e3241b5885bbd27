"""Keyed, ordered operators: per-light traces, running counts and per-light totals.

A per-key running value (previous state, running count) is a window over the
key ordered by arrival.  A plain ``Window.partitionBy(key)`` sends every row of
a key to one task, so one busy light holding a third of the data would make one
task sort a third of the data.  ``ordered_trace`` therefore runs a two-level
scan:

1. rows are clustered by ``(key, slice)``, where the slice is a coarse,
   order-preserving bucket of the order column (a range of seq values or of
   time), so no window group can exceed one slice however hot the key is;
2. inside each group the running count and previous state are computed locally;
3. a per-(key, slice) summary (row count, last state) - at most one row per
   slice - is prefix-summed per key and joined back to offset the local values.

The data itself is shuffled once; only the small summary moves again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from lumen.functions import fsm

SLICE = "_slice"

# Slices hold about this many rows of all keys together, and more where that would make too many slices.
TARGET_SLICE_ROWS = 1 << 20
MAX_SLICES = 4096

TASK_ROWS = 1 << 18  #: rows that one task gets of a large table


def spread(df: DataFrame, rows: int, *columns: str, by_range: bool = False) -> DataFrame:
    """Partition ``df``, which has about ``rows`` rows, by ``columns``, so that a larger table gives more tasks, not larger ones.

    Tables that need no more tasks than there are cores are left to Spark's own settings.
    """
    tasks = -(-rows // TASK_ROWS)
    deal = df.repartitionByRange if by_range else df.repartition
    return deal(tasks, *columns) if tasks > df.sparkSession.sparkContext.defaultParallelism else deal(*columns)


def seq_slice(seq: Column | str, width: int) -> Column:
    """Order-preserving bucket of a seq value: at most ``width`` seqs per bucket."""
    if width < 1:
        raise ValueError("slice width must be at least 1")
    c = F.col(seq) if isinstance(seq, str) else seq
    return F.floor(c / F.lit(width)).cast("long") if width > 1 else c.cast("long")


def time_slice(ts: Column | str, width_micros: int) -> Column:
    """Order-preserving bucket of a timestamp: ``width_micros`` of event time per bucket."""
    if width_micros < 1:
        raise ValueError("slice width must be at least 1 microsecond")
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(width_micros)).cast("long")


def _keys(key: str | Sequence[str] | None) -> list[str]:
    """Key columns as a list; none for a scan over the whole table, whose slices alone then spread it."""
    return [] if key is None else [key] if isinstance(key, str) else list(key)


def cluster(df: DataFrame, key: str | Sequence[str] | None, slice_expr: Column, rows: int = 0) -> DataFrame:
    """Add the slice column and hash-cluster rows by ``(key, slice)``: the trace's one shuffle.

    The slice is made non-nullable so that both branches of ``ordered_trace`` keep
    identical plans below this exchange and Spark reuses it instead of shuffling twice.
    ``rows`` tells how large the table is (see ``spread``).
    """
    keys = _keys(key)
    return spread(df.withColumn(SLICE, F.coalesce(slice_expr, F.lit(0).cast("long"))), rows, *keys, SLICE)


def _reading_all(groups: GroupedData, columns: Sequence[str], *aggs: Column) -> DataFrame:
    """Aggregate ``groups`` by a plan that reads all of ``columns``, needed or not.

    Both branches of a scan then read the same columns of the shuffled rows, so Spark shuffles
    (and reads) the table once for the two.  The condition on the hash holds for every group.
    """
    if not columns:
        return groups.agg(F.count(F.lit(1)).alias("_copies"), *aggs)
    read = groups.agg(F.max(F.hash(*columns)).alias("_read"), *aggs)
    return read.where(F.col("_read").isNotNull()).drop("_read")


def ordered_trace(
    clustered: DataFrame,
    key: str | Sequence[str] | None,
    order: Sequence[str],
    identity: Sequence[str] | None,
    state: Column | None,
    *,
    start: DataFrame | None = None,
    keep_slice: bool = False,
) -> DataFrame:
    """Running count, and optionally previous state and change flag, per key in ``order``.

    ``clustered`` comes from ``cluster`` and carries the ``key`` column(s) and the
    ``order`` columns; ``state`` is the expression of the state after each event
    (or None for a plain running count), evaluated after the shuffle so that both
    branches read the same shuffled columns and Spark reuses the one exchange.
    ``identity`` names the columns identifying an event; rows sharing them are
    copies (they share key and slice too) and count once.  With ``identity=None``
    every row counts, repeated rows included.

    ``start`` optionally gives each key a starting point as columns
    ``key, start_state, start_count``: the state before the key's first event and
    the count already reached (a resumed run).  Keys without it start at
    UNKNOWN and 0.

    Returns one row per distinct event: the input columns (the slice only with ``keep_slice``), plus
    ``running_count`` (continuing from ``start_count``) and, with a state,
    ``state``, ``prev_state`` and ``changed``.
    """
    keys = _keys(key)
    order = list(order)
    if identity is None:
        events = clustered
    elif list(identity) == order[: len(identity)]:
        # De-duplicating sorts by the identity, which is the window's order: one sort serves both.
        # This is dropDuplicates written out: Spark takes each use of that for a new computation, and
        # would run the scan again for every branch that a caller builds on it.
        groups = clustered.groupBy(*keys, SLICE, *identity)
        firsts = [F.first(c).alias(c) for c in clustered.columns if c not in (*keys, SLICE, *identity)]
        events = groups.agg(F.count(F.lit(1)).alias("_copies"), *firsts).select(clustered.columns)
    else:
        # Copies are equal in every column: a hash distinct, then the window's own sort.
        events = clustered.distinct()
    if state is not None:
        events = events.withColumn("state", state)
    w_local = Window.partitionBy(*keys, SLICE).orderBy(*order)
    local = events.withColumn("_rn", F.row_number().over(w_local))
    if state is not None:
        local = local.withColumn("_lag", F.lag("state").over(w_local))

    # Summary branch: hash aggregates over the same exchange, one row per (key, slice).
    on_code = F.when(state == fsm.ON, 1).otherwise(0).cast("tinyint") if state is not None else None
    if identity is None:
        distinct = clustered if on_code is None else clustered.withColumn("_on", on_code)
    else:
        identity = list(identity)
        aggs = [F.max(c).alias(c) for c in order if c not in identity]
        if on_code is not None:
            aggs.append(F.max(on_code).alias("_on"))
        rest = [c for c in clustered.columns if c not in (*keys, SLICE, *identity)]
        distinct = _reading_all(clustered.groupBy(*keys, SLICE, *identity), rest, *aggs)
    summary_aggs = [F.count(F.lit(1)).alias("_n")]
    if state is not None:
        last_key = F.col(order[0]) if len(order) == 1 else F.struct(*[F.col(c) for c in order])
        summary_aggs.append(F.max_by("_on", last_key).alias("_last_on"))
    groups = distinct.groupBy(*keys, SLICE)
    if identity is None:
        summary = _reading_all(groups, [c for c in clustered.columns if c not in (*keys, SLICE)], *summary_aggs)
    else:
        summary = groups.agg(*summary_aggs)
    w_key = Window.partitionBy(*keys).orderBy(SLICE)
    cols = [
        *keys,
        SLICE,
        F.coalesce(F.sum("_n").over(w_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
    ]
    if state is not None:
        cols.append(fsm.state_from_code(F.lag("_last_on").over(w_key)).alias("_carry"))
    prefix = summary.select(*cols)
    if start is not None:
        cols = [*keys, SLICE, (F.col("_before") + F.coalesce(F.col("start_count"), F.lit(0))).alias("_before")]
        if state is not None:
            cols.append(F.coalesce(F.col("_carry"), fsm.known_state(F.col("start_state"))).alias("_carry"))
        prefix = prefix.join(start, keys, "left").select(*cols)
    traced = local.join(prefix, [*keys, SLICE], "inner")
    traced = traced.withColumn("running_count", (F.col("_before") + F.col("_rn")).cast("long"))
    if state is not None:
        prev = F.coalesce(F.col("_lag"), F.col("_carry"), F.lit(fsm.UNKNOWN))
        traced = traced.withColumn("prev_state", prev).withColumn("changed", F.col("state") != F.col("prev_state"))
    return traced.drop("_rn", "_lag", "_before", "_carry", *([] if keep_slice else [SLICE]))


def running_position(
    df: DataFrame,
    key: str | Sequence[str] | None,
    order: Sequence[str],
    identity: Sequence[str] | None,
    slice_expr: Column,
    rows: int = 0,
) -> DataFrame:
    """1-based position of each distinct row within its key (or the whole table), in ``order``.

    The skew-safe replacement for ``row_number().over(Window.partitionBy(key))``,
    and for a global ``row_number`` (``key=None``), which Spark would run in a
    single task: rows are sliced by ``slice_expr`` (non-decreasing in ``order``),
    numbered inside each slice and offset by the counts of earlier slices.  Only
    the per-slice counts ever meet in one task.
    """
    return ordered_trace(cluster(df, key, slice_expr, rows), key, order, identity, None)


def key_totals(df: DataFrame, key: str, identity: Sequence[str], order: Sequence[str], value: Column) -> DataFrame:
    """Per key: distinct events, the value of the latest one in ``order``, first and last order value.

    Rows sharing ``identity`` must be copies (equal in every selected column).
    De-duplication shuffles on plain columns, which spreads a hot key over all
    tasks; the per-key aggregate then only moves partial results (one row per key
    per task), so skew never concentrates raw rows.  A multi-column order is
    combined into a struct only in that final aggregate; a single order column
    keeps it a hash aggregate.
    """
    order = list(order)
    cols = list(dict.fromkeys([key, *identity, *order]))
    distinct = df.select(*cols, value.alias("_v")).distinct()
    last_by = F.col(order[0]) if len(order) == 1 else F.struct(*[F.col(c) for c in order])
    return distinct.groupBy(key).agg(
        F.count(F.lit(1)).alias("_count"),
        F.max_by("_v", last_by).alias("_last_value"),
        F.min(last_by).alias("_first"),
        F.max(last_by).alias("_last"),
    )


def running_max_before(
    df: DataFrame,
    key: str | Sequence[str] | None,
    order: str,
    value: str,
    identity: Sequence[str],
    slice_expr: Column,
    out: str = "max_before",
    rows: int = 0,
) -> DataFrame:
    """For each distinct row, the greatest ``value`` among rows of its key with a lower ``order``.

    The skew-safe form of ``max(value) OVER (PARTITION BY key ORDER BY order ROWS
    BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)``: the maximum is taken inside
    each slice of ``order`` and the per-slice maxima are prefix-combined per key and
    joined back, so neither a hot key nor a global scan (``key=None``) runs in one
    task.  Nulls in ``value`` are ignored; rows sharing ``identity`` are copies.
    """
    keys = _keys(key)
    clustered = cluster(df, keys, slice_expr, rows)
    distinct = clustered.dropDuplicates([*keys, SLICE, *identity])
    w_local = Window.partitionBy(*keys, SLICE).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = distinct.withColumn("_m_local", F.max(value).over(w_local))
    rest = [c for c in clustered.columns if c not in (*keys, SLICE)]
    slice_max = _reading_all(clustered.groupBy(*keys, SLICE), rest, F.max(value).alias("_smax"))
    w_slices = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    prefix = slice_max.select(*keys, SLICE, F.max("_smax").over(w_slices).alias("_m_before"))
    joined = local.join(prefix, [*keys, SLICE], "inner")
    result = joined.withColumn(out, F.greatest(F.col("_m_local"), F.col("_m_before")))
    return result.drop("_m_local", "_m_before", SLICE)


def width_and_rows(df: DataFrame, position: Column, target_rows: int = TARGET_SLICE_ROWS) -> tuple[int, int]:
    """A slice width for ``position`` (a seq, or microseconds) that suits the table's size, and its number of rows.

    One aggregate over the position gives its span and row count.  A slice then holds about
    ``target_rows`` rows of all keys together, however sparse the positions are, and no more
    than ``MAX_SLICES`` slices cover the table, so the per-slice summaries stay small beside
    the data.  Results don't depend on the width.
    """
    low, high, n = df.select(position.alias("_p")).agg(F.min("_p"), F.max("_p"), F.count("_p")).first()
    if not n:
        return 1, 0
    return (high - low + 1) * max(target_rows, n // MAX_SLICES) // n + 1, n


def width_for(df: DataFrame, position: Column, target_rows: int = TARGET_SLICE_ROWS) -> int:
    """The slice width of ``width_and_rows``."""
    return width_and_rows(df, position, target_rows)[0]


def time_width_for(df: DataFrame, ts: str, target_rows: int = TARGET_SLICE_ROWS) -> int:
    """``width_for`` a timestamp column, in microseconds."""
    return width_for(df, F.unix_micros(F.col(ts)), target_rows)


def running(
    clustered: DataFrame,
    key: str | None,
    order: Sequence[str],
    *,
    sums: Mapping[str, Column] = {},
    maxima: Mapping[str, Column] = {},
    keep_slice: bool = False,
) -> DataFrame:
    """Running sums and maxima per key (or over the whole table), up to and including each row; nulls are ignored.

    ``clustered`` has one row per event and its slice (``cluster``, or ``ordered_trace`` with
    ``keep_slice``).  As there, values run inside each slice and the slices' totals are combined
    per key and joined back.
    """
    keys = _keys(key)
    within = Window.partitionBy(*keys, SLICE).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    values = [(name, F.sum, c) for name, c in sums.items()] + [(name, F.max, c) for name, c in maxima.items()]
    totals = clustered.groupBy(*keys, SLICE).agg(*[f(c).alias(f"_{name}") for name, f, c in values])
    before = totals.select(*keys, SLICE, *[f(f"_{name}").over(earlier).alias(f"_{name}") for name, f, _ in values])
    rows = clustered.select("*", *[f(c).over(within).alias(name) for name, f, c in values]).join(before, [*keys, SLICE])
    both = {name: F.coalesce(F.col(name), F.lit(0)) + F.coalesce(F.col(f"_{name}"), F.lit(0)) for name in sums}
    both |= {name: F.greatest(name, f"_{name}") for name in maxima}
    return rows.withColumns(both).drop(*[f"_{name}" for name in both], *([] if keep_slice else [SLICE]))
