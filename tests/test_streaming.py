"""Continuous jobs: input cut into consecutive micro-batches, a stop and a restart, compared with batch results."""

from __future__ import annotations

import os
import sys
import time

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

import payload_rules as R
from lumen.plans import commands as C
from lumen.plans import counter as K
from lumen.plans import messages as M
from lumen.plans import streams as S
from lumen.plans import timers
from lumen.sources.tables import read_counter_ticks, read_messages
from lumen.streaming import jobs, landing, processors
from lumen.streaming.processors import KeyedProcessor, LightStateMachine, emitted_rows, run_batch, run_stream, stored_states


def stage(table: pa.Table, folder, name: str, parts: list[np.ndarray], seed: int = 0) -> list[str]:
    """Write row subsets as separate files, oldest first, rows shuffled inside each file."""
    rnd = np.random.default_rng(seed)
    files = []
    for i, idx in enumerate(parts):
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        pq.write_table(table.take(pa.array(rnd.permutation(idx))), path)
        t = time.time() + i
        os.utime(path, (t, t))
        files.append(path)
    return files


def seq_ranges(table: pa.Table, col: str, n: int, copies_to_last: int = 25) -> list[np.ndarray]:
    """Row indices cut into ``n`` consecutive ``col`` ranges; the last part also repeats early rows."""
    order = np.argsort(table.column(col).to_numpy(), kind="stable")
    parts = [p for p in np.array_split(order, n)]
    parts[-1] = np.concatenate([parts[-1], parts[0][:copies_to_last]])
    return parts


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture()
def folders(tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    return str(src), str(tmp_path / "out"), str(tmp_path / "checkpoint")


TRACE = ["seq", "light_id", "action", "prev_state", "state", "changed", "running_count"]


def test_state_machine_stream_restart_equals_batch(spark, sf_small, folders, monkeypatch):
    src, out, ckpt = folders
    table = pq.read_table(f"{sf_small}/light_commands.parquet")
    parts = seq_ranges(table, "seq", 5)
    monkeypatch.setattr(S, "BATCHES_PER_SNAPSHOT", 2)
    stage(table, src, "light_commands", parts[:3])
    S.light_state_tracking_job(spark, S.commands_stream(spark, src), out, ckpt)
    stage(table, src, "light_commands-later", parts[3:], seed=1)
    S.light_state_tracking_job(spark, S.commands_stream(spark, src), out, ckpt)
    got = rows(spark.read.parquet(out), TRACE)
    assert got == rows(C.light_state_tracking(spark, sf_small), TRACE)

    exported = rows(S.exported_state(spark, ckpt), ["light_id", "state", "running_count"])
    cur = {r.light_id: r.state for r in C.current_state(spark, sf_small).collect()}
    cnt = {r.light_id: r.commands for r in C.key_counts(spark, sf_small).collect()}
    assert exported == sorted((k, cur[k], cnt[k]) for k in cur)


def test_commands_out_of_order_stop_the_stream(spark, sf_tiny, folders):
    src, out, ckpt = folders
    table = pq.read_table(f"{sf_tiny}/light_commands.parquet")
    first, second = seq_ranges(table, "seq", 2, copies_to_last=0)
    stage(table, src, "light_commands", [second, first])
    with pytest.raises(Exception, match="rising seq"):
        S.light_state_tracking_job(spark, S.commands_stream(spark, src), out, ckpt)


def _stage_in_two_runs(spark, table, src, name, parts, run):
    stage(table, src, name, parts[: len(parts) // 2])
    run()
    rest = stage(table, src, f"{name}-later", parts[len(parts) // 2 :], seed=1)
    assert rest
    run()


def test_running_count_and_current_state_streams(spark, sf_small, tmp_path):
    table = pq.read_table(f"{sf_small}/light_commands.parquet")
    parts = seq_ranges(table, "seq", 4)
    src = str(tmp_path / "in")
    os.makedirs(src)
    out, log = str(tmp_path / "out"), str(tmp_path / "log")

    def run():
        S.running_count_job(spark, S.commands_stream(spark, src), out, str(tmp_path / "ck1"))
        S.current_state_job(spark, S.commands_stream(spark, src), log, str(tmp_path / "ck2"))

    _stage_in_two_runs(spark, table, src, "light_commands", parts, run)
    cols = ["seq", "light_id", "action", "running_count"]
    want = rows(C.light_state_tracking(spark, sf_small), cols)
    assert rows(spark.read.parquet(out), cols) == want
    latest = jobs.latest_per_key(spark, log, ["light_id"], ["state", "last_seq"])
    assert rows(latest, ["light_id", "state", "last_seq"]) == rows(C.current_state(spark, sf_small), ["light_id", "state", "last_seq"])


def test_keyed_flat_map_batch_and_stream_equal_changes(spark, sf_small):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    try:
        batch = run_batch(C.valid_commands(C.read_commands(spark, sf_small)), LightStateMachine("changes"))
        want = rows(C.state_changes(spark, sf_small), TRACE)
        assert rows(batch, TRACE) == want
        assert rows(S.keyed_stateful_flat_map(spark, sf_small), TRACE) == want
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


class _Bounded(LightStateMachine):
    """Test logic: the light state machine, refusing pieces of more than 50 events."""

    def process(self, key, events, state):
        assert len(events) <= 50, "a light's events in one piece"
        return LightStateMachine.process(self, key, events, state)


def test_user_logic_gets_a_busy_light_in_pieces_and_goes_on_from_its_state(spark, sf_small, tmp_path, monkeypatch):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    monkeypatch.setattr(processors, "BATCHES_PER_SNAPSHOT", 2)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    table = pq.read_table(f"{sf_small}/light_commands.parquet")
    src, out, logic = str(tmp_path / "in"), str(tmp_path / "out"), _Bounded("changes")
    os.makedirs(src)
    try:
        run = lambda: run_stream(S.commands_stream(spark, src), logic, out, str(tmp_path / "ck"))
        _stage_in_two_runs(spark, table, src, "light_commands", seq_ranges(table, "seq", 6), run)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert rows(emitted_rows(spark, out, logic), TRACE) == rows(C.state_changes(spark, sf_small), TRACE)
    states = stored_states(spark, out, logic).select("light_id", "state.state", "state.last_seq")
    assert rows(states, ["light_id", "state", "last_seq"]) == rows(C.current_state(spark, sf_small), ["light_id", "state", "last_seq"])


def _offset_parts(table: pa.Table, n: int) -> list[np.ndarray]:
    """Per partition, consecutive offset ranges; batch i holds range i of every partition.

    Redelivered copies land in their original's batch, plus a few copies of batch 0
    are delivered again in the last batch.
    """
    part = table.column("partition").to_numpy()
    off = table.column("offset").to_numpy()
    buckets = [[] for _ in range(n)]
    for p in np.unique(part):
        idx = np.flatnonzero(part == p)
        idx = idx[np.argsort(off[idx], kind="stable")]
        uniq = np.unique(off[idx])
        cuts = np.array_split(uniq, n)
        for i, c in enumerate(cuts):
            if len(c):
                buckets[i].append(idx[(off[idx] >= c[0]) & (off[idx] <= c[-1])])
    parts = [np.concatenate(b) for b in buckets]
    parts[-1] = np.concatenate([parts[-1], parts[0][:40]])
    return parts


@pytest.mark.parametrize("cut", ["offsets", "random"])
def test_topic_streams_restart(spark, sf_small, tmp_path, cut):
    """Whatever order records arrive in, with copies and a restart, streams equal the batch jobs."""
    table = pq.read_table(f"{sf_small}/light_messages.parquet")
    parts = _offset_parts(table, 4) if cut == "offsets" else np.array_split(np.random.default_rng(2).permutation(len(table)), 4)
    src = str(tmp_path / "in")
    os.makedirs(src)
    sink, quarantine, log = str(tmp_path / "relay"), str(tmp_path / "quarantine"), str(tmp_path / "log")

    def run():
        S.counting_relay_job(spark, S.messages_stream(spark, src), sink, quarantine, str(tmp_path / "ck1"))
        S.key_counts_job(spark, S.messages_stream(spark, src), log, str(tmp_path / "ck2"))

    _stage_in_two_runs(spark, table, src, "light_messages", parts, run)

    counts = jobs.latest_per_key(spark, log, ["light_id"], ["commands"])
    assert rows(counts, ["light_id", "commands"]) == rows(M.message_counts_per_light(spark, sf_small), ["light_id", "commands"])
    cols = [*M.RECORD_ID, "light_id", "action", "running_count", "value"]
    backfill = M.counting_relay_backfill(spark, sf_small)
    assert rows(S.relayed(spark, str(tmp_path / "ck1")), cols) == rows(backfill, cols)
    assert rows(spark.read.parquet(sink), [*M.RECORD_ID, "value"]) == rows(backfill, [*M.RECORD_ID, "value"])

    want = {(r["topic"], r["partition"], r["offset"]): (err, r["value"]) for r in table.to_pylist() if (err := R.decode(r["value"])[0]) is not None}
    got = spark.read.parquet(quarantine).collect()
    assert len(got) == len(want)
    assert {(r.topic, r.partition, r.offset): (r.error, None if r.value is None else bytes(r.value)) for r in got} == want


def test_a_late_batch_reads_no_more_than_an_early_one(spark, sf_small, tmp_path, monkeypatch):
    """Records arrive by offset, each batch with some of the one before it: what is looked up doesn't grow."""
    monkeypatch.setattr(landing, "SHELF", 200)
    monkeypatch.setattr(S, "BATCHES_PER_SNAPSHOT", 4)
    table = pq.read_table(f"{sf_small}/light_messages.parquet")
    offset = table.column("offset").to_numpy() - int(np.min(table.column("offset").to_numpy()))
    first = pc.equal(table.column("partition"), int(table.column("partition")[0].as_py())).to_numpy()
    src, log, ck = (str(tmp_path / name) for name in ("in", "log", "ck"))
    os.makedirs(src)
    parts = [np.flatnonzero(first & (offset >= k * 400 - 50) & (offset < k * 400 + 400)) for k in range(12)]
    stage(table, src, "light_messages", parts)
    looked_up = []

    def read(spark, folder, places, original=landing._read):
        found = original(spark, folder, places)
        if "batch_id" not in next(iter(places), ""):
            looked_up.append(found.count())
        return found

    monkeypatch.setattr(landing, "_read", read)
    S.key_counts_job(spark, S.messages_stream(spark, src), log, ck)
    assert len(looked_up) == 12 and max(looked_up[2:]) <= 450 < sum(map(len, parts)) / 4
    records = spark.createDataFrame(table.take(pa.array(np.unique(np.concatenate(parts)))).to_pandas(), spark.read.parquet(f"{sf_small}/light_messages.parquet").schema)
    counts = jobs.latest_per_key(spark, log, ["light_id"], ["commands"])
    assert rows(counts, ["light_id", "commands"]) == rows(M.light_record_counts(M.valid_records(records)), ["light_id", "commands"])


def test_an_interrupted_landing_is_completed(spark, sf_tiny, tmp_path):
    """A batch runs again after some of its files were moved into place and others were not."""
    folder, messages = str(tmp_path / "records"), read_messages(spark, sf_tiny)
    write = landing.landing_writer(folder)
    write(messages.where("offset % 3 = 0"), 0)
    seen = []
    landing.landing_writer(folder, lambda new, batch_id: seen.append(new.count()))(messages, 0)
    landed = landing.landed_records(spark, folder)
    assert landed.count() == landed.select(*M.RECORD_ID).distinct().count() == messages.select(*M.RECORD_ID).distinct().count() == seen[0]


def test_invalid_records_lie_together_in_landed_files(spark, sf_tiny, tmp_path):
    landing.landing_writer(str(tmp_path))(read_messages(spark, sf_tiny), 0)
    errors = [pq.ParquetFile(path).read(columns=["error"]).column("error").to_pylist() for path in tmp_path.rglob("*.parquet")]
    assert any(None in found and found[-1] for found in errors)
    assert all(found == sorted(found, key=lambda error: error or "") for found in errors)


def test_streams_read_tables_that_are_folders(spark, sf_tiny, tmp_path):
    for name in ("light_messages", "light_commands"):
        spark.read.parquet(f"{sf_tiny}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = S.key_counts_stream(spark, str(tmp_path))
    assert rows(found, ["light_id", "commands"]) == rows(M.message_counts_per_light(spark, sf_tiny), ["light_id", "commands"])
    for stream, batch in ((S.light_state_tracking_stream, C.light_state_tracking), (S.current_state_stream, C.current_state)):
        want = batch(spark, sf_tiny)
        assert rows(stream(spark, str(tmp_path)), want.columns) == rows(want, want.columns)


@pytest.mark.parametrize(
    "job, table",
    [
        (timers.auto_off_timer, "light_messages"),
        (S.key_counts_stream, "light_messages"),
        (S.quarantine_bad_payloads, "light_messages"),
        (S.counter_ticks_per_minute_stream, "counter_ticks"),
        (S.light_state_from_messages_stream, "light_messages"),
        (S.counting_relay, "light_messages"),
    ],
)
def test_many_small_files_are_one_batch(spark, sf_tiny, tmp_path, monkeypatch, job, table):
    spark.read.parquet(f"{sf_tiny}/{table}.parquet").repartition(5).write.parquet(str(tmp_path / f"{table}.parquet"))
    queries, run = [], jobs.run_available
    monkeypatch.setattr(jobs, "run_available", lambda *args: queries.append(run(*args)))
    found, want = job(spark, str(tmp_path)), job(spark, sf_tiny)
    assert rows(found, found.columns) == rows(want, want.columns)
    assert [len([p for p in q.recentProgress if p.numInputRows]) for q in queries] == [1, 1]


def test_counter_resume_across_restarts(spark, sf_small, tmp_path):
    table = pq.read_table(f"{sf_small}/counter_ticks.parquet")
    parts = list(np.array_split(np.random.default_rng(3).permutation(len(table)), 3))
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    os.makedirs(src)
    for i, p in enumerate(parts):
        stage(table, src, f"counter_ticks-{i}", [p], seed=i)
        S.counter_resume_job(spark, jobs.table_stream(spark, src, "counter_ticks"), out, str(tmp_path / "ck"))
    cols = ["reader", "value", "ingest_ts", "resumed_value"]
    assert rows(K.resumed_values(spark.read.parquet(out)), cols) == rows(K.resumed_values(read_counter_ticks(spark, sf_small)), cols)


def test_counter_to_console_prints_every_row(spark, sf_tiny, capsys):
    out = S.counter_to_console(spark, sf_tiny)
    printed = [line for line in capsys.readouterr().out.splitlines() if line.strip()]
    assert out.count() == read_counter_ticks(spark, sf_tiny).count() == len(printed)


def test_print_jobs(spark, sf_tiny, capsys):
    first = S.hello_world(spark, sf_tiny).first().value
    lines = S.text_lines_to_console(spark, sf_tiny).collect()
    printed = capsys.readouterr().out
    assert printed.startswith(first + "\n")
    assert printed.count("\n") >= len(lines) + 1
    assert [r.line_id for r in lines] == sorted(r.line_id for r in lines)


def test_commands_to_topic_keeps_seq_order_per_file(spark, sf_tiny, tmp_path):
    folder = str(tmp_path / "topic")
    S.commands_to_topic_job(spark, C.read_commands(spark, sf_tiny), folder, "t")
    files = [f for f in os.listdir(folder) if f.endswith(".parquet")]
    total = 0
    for f in files:
        seqs = pq.read_table(os.path.join(folder, f)).column("seq").to_pylist()
        assert seqs == sorted(seqs)
        total += len(seqs)
    assert total == C.ingest_light_commands(spark, sf_tiny).count()


@pytest.mark.parametrize("which", ["sf_tiny", "odd_dir"])
def test_topic_streams_in_one_batch_equal_batch_jobs(spark, which, request):
    root = request.getfixturevalue(which)
    cols = ["topic", "partition", "offset", "light_id", "action", "running_count", "value"]
    assert rows(S.counting_relay(spark, root), cols) == rows(M.counting_relay_backfill(spark, root), cols)
    assert rows(S.key_counts_stream(spark, root), ["light_id", "commands"]) == rows(
        M.message_counts_per_light(spark, root), ["light_id", "commands"]
    )
    bad = M.validate_payloads(spark, root).filter(F.col("error").isNotNull())
    cols = ["topic", "partition", "offset", "error"]
    assert rows(S.quarantine_bad_payloads(spark, root), cols) == rows(bad, cols)


def test_trace_from_messages_and_ticks_per_minute_as_streams(spark, sf_tiny):
    cols = ["topic", "partition", "offset", "timestamp", "light_id", "action", "prev_state", "state", "changed", "running_count"]
    assert rows(S.light_state_from_messages_stream(spark, sf_tiny), cols) == rows(
        M.light_state_from_messages(spark, sf_tiny), cols
    )
    cols = ["reader", "window_start", "ticks"]
    assert rows(S.counter_ticks_per_minute_stream(spark, sf_tiny), cols) == rows(K.counter_ticks_per_minute(spark, sf_tiny), cols)


class _EchoWithTotals(KeyedProcessor):
    """Test logic: for every command, one echo row and one row with the light's running total."""

    key = ("light_id",)
    order = ("seq",)
    input_columns = ("seq", "light_id", "action")
    state_schema = T.StructType([T.StructField("seen", T.LongType())])
    output_schema = T.StructType(
        [T.StructField("light_id", T.StringType()), T.StructField("seq", T.LongType()), T.StructField("kind", T.StringType()), T.StructField("n", T.LongType())]
    )

    def initial_state(self):
        return (0,)

    def process(self, key, events, state):
        ev = events.drop_duplicates("seq")
        n = np.arange(1, len(ev) + 1, dtype=np.int64) + int(state[0])
        echo = pd.DataFrame({"light_id": key[0], "seq": ev["seq"].to_numpy(), "kind": "echo", "n": n})
        total = echo.assign(kind="total")
        out = pd.concat([echo, total], ignore_index=True)
        return out, (int(n[-1]) if len(n) else int(state[0]),)


def test_user_logic_emitting_several_rows_per_event(spark, sf_tiny, tmp_path):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    cmds = C.valid_commands(C.read_commands(spark, sf_tiny))
    want = rows(C.light_state_tracking(spark, sf_tiny), ["light_id", "seq", "running_count"])
    for got in (
        run_batch(cmds, _EchoWithTotals()),
        _run_user_stream(spark, sf_tiny, tmp_path),
    ):
        echo = rows(got.filter(F.col("kind") == "echo"), ["light_id", "seq", "n"])
        total = rows(got.filter(F.col("kind") == "total"), ["light_id", "seq", "n"])
        assert echo == total == want


class _Echo(KeyedProcessor):
    """Test logic: every command as it came."""

    key = ("light_id",)
    order = ("seq",)
    state_schema = T.StructType([T.StructField("seen", T.LongType())])
    output_schema = T.StructType(
        [T.StructField("light_id", T.StringType()), T.StructField("seq", T.LongType()), T.StructField("issued_at", T.TimestampType())]
    )
    input_columns = ("light_id", "seq", "issued_at")

    def initial_state(self):
        return (0,)

    def process(self, key, events, state):
        return events[list(self.input_columns)], state


def test_user_logic_keeps_times_in_a_repeated_hour(spark):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    times = [1_793_509_200_000_000 + i * 600_000_001 for i in range(20)]  # 1 November 2026, 05:00 UTC and later
    df = spark.createDataFrame([("a", i, t) for i, t in enumerate(times)] + [("a", 99, None)], "light_id string, seq long, t long")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out = run_batch(df.withColumn("issued_at", F.timestamp_micros("t")), _Echo())
        got = {r[0]: r[1] for r in out.select("seq", F.unix_micros("issued_at")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {**dict(enumerate(times)), 99: None}


def _run_user_stream(spark, root, tmp_path):
    logic, out = _EchoWithTotals(), str(tmp_path / "out")
    run_stream(S.commands_stream(spark, root), logic, out, str(tmp_path / "ck"))
    return emitted_rows(spark, out, logic)
