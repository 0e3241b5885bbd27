"""Keyed stateful flat-map: user logic that sees each key's events in order with its stored state.

A ``KeyedProcessor`` declares its key and order columns, its state and output
schemas, and one method, ``process(key, events, state) -> (rows, state)``.
``events`` is a pandas DataFrame of consecutive events of one key, already
sorted by the order columns; the method may emit any number of rows and returns
the updated state.  The same processor runs

* on a table (``run_batch``), over partitions sorted by key and order;
* on a stream (``run_stream``), which does the same with each micro-batch, going on from the
  state that the batches before it left for each key.

Either way a key's events reach ``process`` in consecutive pieces of at most one Arrow batch, and
the state is carried from piece to piece.  Memory doesn't grow with a key's history, nor with its
share of a micro-batch.

Timestamps reach the user logic, and leave it, as whole microseconds since 1970 (UTC): pandas
would shift those in the repeated hour of a session time zone.  ``output_schema`` still names
them as timestamps.

``LightStateMachine`` is an example of such logic.  The built-in command streams need none of
this: they run the batch operators of ``lumen.operators.keyed`` on each micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from lumen.functions import fsm
from lumen.operators import keyed
from lumen.sources.sinks import write_once
from lumen.streaming import jobs


class KeyedProcessor:
    """Base class of user logic for the keyed stateful flat-map."""

    key: Sequence[str] = ()
    order: Sequence[str] = ()
    input_columns: Sequence[str] = ()
    output_schema: T.StructType
    state_schema: T.StructType

    def initial_state(self) -> tuple:
        raise NotImplementedError

    def process(self, key: tuple, events: pd.DataFrame, state: tuple) -> tuple[pd.DataFrame, tuple]:
        raise NotImplementedError

    def empty_output(self) -> pd.DataFrame:
        return pd.DataFrame({f.name: pd.Series([], dtype=object) for f in self.output_schema.fields})


def ship_by_value() -> None:
    """Pickle this package's processors by value, so Python workers need not have it installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["lumen"])


def _in_micros(df: DataFrame) -> DataFrame:
    """Timestamps as microseconds, exact whatever the session time zone."""
    times = [f.name for f in df.schema if isinstance(f.dataType, T.TimestampType)]
    return df.withColumns({c: F.unix_micros(c) for c in times}) if times else df


def _wire_schema(schema: T.StructType) -> T.StructType:
    """The schema that user logic's rows travel in, with microseconds for timestamps."""
    long = T.LongType()
    return T.StructType([T.StructField(f.name, long if isinstance(f.dataType, T.TimestampType) else f.dataType) for f in schema])


def _from_micros(df: DataFrame, schema: T.StructType) -> DataFrame:
    times = [f.name for f in schema if isinstance(f.dataType, T.TimestampType)]
    return df.withColumns({c: F.timestamp_micros(c) for c in times}) if times else df


# Every so many batches the states of all keys are stored, and in between only those that moved.
BATCHES_PER_SNAPSHOT = 10


def _flat_names(proc: KeyedProcessor) -> tuple[list[str], list[str]]:
    """Columns that hold a key and its state beside events and emitted rows."""
    return [f"_key_{i}" for i in range(len(proc.key))], [f"_state_{i}" for i in range(len(proc.state_schema))]


def _runner(proc: KeyedProcessor, columns: list[str]):
    """The Arrow function that runs ``proc`` over events sorted by key and order.

    Where the input has states (``_stored`` rows, each before its key's events), a row with the
    key's new state follows what was emitted for it.
    """
    rows, (key_names, state_names) = to_arrow_schema(_wire_schema(proc.output_schema)), _flat_names(proc)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, kinds = None, None, []  # kinds: types of the key and state columns, without states none

        def emitted(out: pd.DataFrame) -> pa.RecordBatch:
            own = [pa.array(out[f.name], f.type, from_pandas=True) for f in rows]
            beside = [*(pa.nulls(len(out), t) for t in kinds), pa.array(["rows"] * len(out))] if kinds else []
            return pa.RecordBatch.from_arrays([*own, *beside], [*rows.names, *([*key_names, *state_names, "part"] if kinds else [])])

        def new_state() -> Iterator[pa.RecordBatch]:
            if kinds and current is not None:
                values = [pa.array([v], t) for v, t in zip([*current, *state], kinds)]
                yield pa.RecordBatch.from_arrays([*(pa.nulls(1, f.type) for f in rows), *values, pa.array(["states"])], [*rows.names, *key_names, *state_names, "part"])

        for batch in batches:
            column = lambda name: batch.column(batch.schema.get_field_index(name))
            keys = list(zip(*(column(k).to_pylist() for k in proc.key)))
            if "_stored" in batch.schema.names:
                kinds = [column(c).type for c in (*proc.key, *state_names)]
                stored = column("_stored").to_numpy(zero_copy_only=False)
            else:
                stored = np.zeros(len(batch), dtype=bool)
            events = batch.select(columns).filter(pa.array(~stored)).to_pandas()
            place = np.concatenate([[0], np.cumsum(~stored)])
            starts = [i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1]]
            for a, b in zip(starts, [*starts[1:], len(keys)]):
                if keys[a] != current:
                    yield from new_state()
                    current, state = keys[a], proc.initial_state()
                if stored[a]:
                    state = tuple(column(c)[a].as_py() for c in state_names)
                if place[a] < place[b]:
                    out, state = proc.process(current, events.iloc[place[a] : place[b]].reset_index(drop=True), state)
                    if len(out):
                        yield emitted(out)
        yield from new_state()

    return run


def run_batch(df: DataFrame, proc: KeyedProcessor) -> DataFrame:
    """Apply ``proc`` to a table, from the initial state of each key."""
    ship_by_value()
    columns = list(proc.input_columns) or df.columns
    ordered = keyed.spread(_in_micros(df.select(*columns)), df.count(), *proc.key).sortWithinPartitions(*proc.key, *proc.order)
    return _from_micros(ordered.mapInArrow(_runner(proc, columns), _wire_schema(proc.output_schema)), proc.output_schema)


def _log_schema(proc: KeyedProcessor, keys: Sequence[T.DataType]) -> T.StructType:
    key_names, state_names = _flat_names(proc)
    beside = [*zip(key_names, keys), *zip(state_names, (f.dataType for f in proc.state_schema)), ("part", T.StringType())]
    return T.StructType([*_wire_schema(proc.output_schema), *(T.StructField(*b) for b in beside)])


def run_stream(source: DataFrame, proc: KeyedProcessor, out: str, checkpoint: str) -> None:
    """Apply ``proc`` to all that the stream has, each key going on from its stored state.

    Each micro-batch writes what ``proc`` emits, and the new states, once to its own folder in
    ``out`` (``emitted_rows`` and ``stored_states`` read them).  Keys' events must arrive in order.
    """
    ship_by_value()
    columns = list(proc.input_columns) or source.columns
    keys = [_in_micros(source.limit(0)).schema[k].dataType for k in proc.key]
    schema, (key_names, state_names) = _log_schema(proc, keys), _flat_names(proc)
    read = T.StructType([*schema, T.StructField("batch_id", T.IntegerType())])

    def write(batch: DataFrame, batch_id: int) -> None:
        last = max(batch_id - 1, 0) // BATCHES_PER_SNAPSHOT * BATCHES_PER_SNAPSHOT
        log = jobs.read_batches(batch.sparkSession, out, read, range(last, batch_id)).where("part = 'states'")
        states = jobs.latest_rows(log, key_names, state_names)
        events = _in_micros(batch.select(*columns))
        moved = events.select(*[F.col(k).alias(name) for k, name in zip(proc.key, key_names)]).distinct()
        same = [states[c].eqNullSafe(moved[c]) for c in key_names]
        known = states.join(moved, same, "left_semi").withColumnsRenamed(dict(zip(key_names, proc.key)))
        both = events.withColumn("_stored", F.lit(False)).unionByName(known.withColumn("_stored", F.lit(True)), allowMissingColumns=True)
        ordered = keyed.spread(both, batch.count(), *proc.key).sortWithinPartitions(*proc.key, F.desc("_stored"), *proc.order)
        found = ordered.mapInArrow(_runner(proc, columns), schema)
        if batch_id and batch_id % BATCHES_PER_SNAPSHOT == 0:
            found = found.unionByName(states.join(moved, same, "left_anti").withColumn("part", F.lit("states")), allowMissingColumns=True)
        write_once(found, f"{out}/batch_id={batch_id}", ["part"])

    jobs.run_available(source.writeStream.outputMode("append").foreachBatch(write), checkpoint)


def emitted_rows(spark: SparkSession, out: str, proc: KeyedProcessor) -> DataFrame:
    """All rows that ``run_stream`` has emitted to ``out``."""
    schema = T.StructType([*_wire_schema(proc.output_schema), T.StructField("part", T.StringType())])
    return _from_micros(spark.read.schema(schema).parquet(out).where("part = 'rows'").select(*proc.output_schema.names), proc.output_schema)


def stored_states(spark: SparkSession, out: str, proc: KeyedProcessor) -> DataFrame:
    """Each key and its last ``state``, read from what ``run_stream`` has left in ``out``."""
    key_names, state_names = _flat_names(proc)
    log = spark.read.parquet(out).where("part = 'states'")
    state = F.struct(*[F.col(c).alias(f.name) for c, f in zip(state_names, proc.state_schema)]).alias("state")
    return jobs.latest_rows(log, key_names, state_names).select(*[F.col(c).alias(k) for c, k in zip(key_names, proc.key)], state)


# ---------------------------------------------------------------------------
# Light state machine over typed commands.

TRACE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("light_id", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("prev_state", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("changed", T.BooleanType()),
        T.StructField("running_count", T.LongType()),
    ]
)

# What the state machine stores per light.
MACHINE_STATE = T.StructType(
    [
        T.StructField("state", T.StringType()),
        T.StructField("running_count", T.LongType()),
        T.StructField("last_seq", T.LongType()),
    ]
)


def _new_commands(events: pd.DataFrame, last_seq) -> pd.DataFrame:
    """Valid commands not seen before, from rows sorted by seq.

    Copies of a seq are adjacent after the sort and count once; seqs at or below
    the last applied one were handled in an earlier call.
    """
    seq = events["seq"].to_numpy()
    keep = np.isin(events["action"].to_numpy(), fsm.ACTIONS)
    if len(seq) > 1:
        keep[1:] &= seq[1:] != seq[:-1]
    if last_seq is not None and not pd.isna(last_seq):
        keep &= seq > last_seq
    return events if keep.all() else events[keep]


class LightStateMachine(KeyedProcessor):
    """Per-light on/off machine with running count.

    ``emit`` chooses the rows: ``"trace"`` one per command, ``"changes"`` only
    real changes (zero or one per command).
    """

    key = ("light_id",)
    order = ("seq",)
    input_columns = ("seq", "light_id", "action")
    state_schema = MACHINE_STATE
    output_schema = TRACE_SCHEMA

    def __init__(self, emit: str = "trace"):
        if emit not in ("trace", "changes"):
            raise ValueError(emit)
        self.emit = emit

    def initial_state(self) -> tuple:
        return (fsm.UNKNOWN, 0, None)

    def process(self, key, events, state):
        cur, count, last_seq = state
        ev = _new_commands(events, last_seq)
        n = len(ev)
        if n == 0:
            return self.empty_output(), state
        seq = ev["seq"].to_numpy(dtype=np.int64)
        action = ev["action"].to_numpy()
        states = np.where(action == fsm.TURN_ON, fsm.ON, fsm.OFF).astype(object)
        counts = np.arange(1, n + 1, dtype=np.int64) + int(count or 0)
        new_state = (states[-1], int(counts[-1]), int(seq[-1]))
        prev = np.empty(n, dtype=object)
        prev[0] = cur or fsm.UNKNOWN
        prev[1:] = states[:-1]
        changed = states != prev
        if self.emit == "changes":
            seq, action, prev, states, counts, changed = (
                a[changed] for a in (seq, action, prev, states, counts, changed)
            )
        out = pd.DataFrame(
            {
                "seq": seq,
                "light_id": np.full(len(seq), key[0], dtype=object),
                "action": action,
                "prev_state": prev,
                "state": states,
                "changed": changed,
                "running_count": counts,
            }
        )
        return out, new_state
