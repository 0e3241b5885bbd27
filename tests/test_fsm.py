"""State machine: transition table, golden traces and random command sequences against a plain fold."""

from __future__ import annotations

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lumen.functions import fsm
from lumen.plans import commands as C
from lumen.schemas import COMMANDS, SAVED_STATE

TRACE = ["seq", "light_id", "action", "prev_state", "state", "changed", "running_count"]


def commands_df(spark, rows):
    return spark.createDataFrame([(s, l, a, None) for s, l, a in rows], COMMANDS)


def fold(rows, start=None):
    """Plain sequential fold: apply commands one by one in seq order per light."""
    start = start or {}
    state, count, out, seen = {}, {}, [], set()
    for seq, light, action in sorted(rows, key=lambda r: r[0]):
        if action not in fsm.ACTIONS or seq in seen:
            continue
        seen.add(seq)
        cur = state.get(light, start.get(light, (fsm.UNKNOWN, 0))[0])
        n = count.get(light, start.get(light, (fsm.UNKNOWN, 0))[1]) + 1
        nxt = fsm.TRANSITIONS[(cur, action)]
        out.append((seq, light, action, cur, nxt, nxt != cur, n))
        state[light], count[light] = nxt, n
    return sorted(out)


def trace_rows(df):
    return sorted(tuple(r) for r in df.select(*TRACE).collect())


def test_transition_table_is_complete():
    for cur in (fsm.UNKNOWN, fsm.ON, fsm.OFF):
        for action in fsm.ACTIONS:
            assert fsm.TRANSITIONS[(cur, action)] == (fsm.ON if action == fsm.TURN_ON else fsm.OFF)


def test_next_state_matches_table(spark):
    rows = [(c, a) for c in (fsm.UNKNOWN, fsm.ON, fsm.OFF, None, "on", "") for a in fsm.ACTIONS]
    df = spark.createDataFrame(rows, "cur string, action string")
    got = {(r.cur, r.action): r.nxt for r in df.select("cur", "action", fsm.next_state("cur", "action").alias("nxt")).collect()}
    for (c, a), n in got.items():
        known = c if c in fsm.STORED_STATES else fsm.UNKNOWN
        assert n == fsm.TRANSITIONS[(known, a)]


def test_golden_three_events(spark):
    df = commands_df(spark, [(0, "1", "TURN_ON"), (1, "2", "TURN_OFF"), (2, "1", "TURN_OFF")])
    got = trace_rows(C.trace_commands(df))
    assert got == [
        (0, "1", "TURN_ON", "UNKNOWN", "ON", True, 1),
        (1, "2", "TURN_OFF", "UNKNOWN", "OFF", True, 1),
        (2, "1", "TURN_OFF", "ON", "OFF", True, 2),
    ]


def test_all_six_transitions_interleaved(spark):
    rows = [(0, "a", "TURN_ON"), (1, "b", "TURN_OFF"), (2, "a", "TURN_ON"), (3, "b", "TURN_OFF"),
            (4, "a", "TURN_OFF"), (5, "b", "TURN_ON")]
    got = trace_rows(C.trace_commands(commands_df(spark, rows), slice_width=2))
    assert got == [
        (0, "a", "TURN_ON", "UNKNOWN", "ON", True, 1),
        (1, "b", "TURN_OFF", "UNKNOWN", "OFF", True, 1),
        (2, "a", "TURN_ON", "ON", "ON", False, 2),
        (3, "b", "TURN_OFF", "OFF", "OFF", False, 2),
        (4, "a", "TURN_OFF", "ON", "OFF", True, 3),
        (5, "b", "TURN_ON", "OFF", "ON", True, 3),
    ]


def test_odd_rows_copies_ids_and_bad_actions(spark):
    rows = [
        (10, "", "TURN_ON"),
        (11, "lamp", "TURN_ON"),
        (11, "lamp", "TURN_ON"),  # a redelivered copy of seq 11
        (12, "Lamp", "TURN_OFF"),  # differs by case: another light
        (13, "lamp ", "TURN_OFF"),  # trailing blank: another light
        (14, "lamp", "turn_off"),  # not exactly an action: left out
        (15, "lamp", " TURN_OFF"),
        (16, "", "TURN_ON"),
        (17, "lamp", "TURN_OFF"),
    ]
    got = trace_rows(C.trace_commands(commands_df(spark, rows), slice_width=3))
    assert got == fold(rows)
    assert [r for r in got if r[1] == ""] == [
        (10, "", "TURN_ON", "UNKNOWN", "ON", True, 1),
        (16, "", "TURN_ON", "ON", "ON", False, 2),
    ]


@pytest.mark.parametrize("width", [1, 3, 50, 1 << 20])
def test_random_sequences_against_fold(spark, width):
    rnd = random.Random(width)
    lights = ["hot"] * 8 + ["a", "b", "c", "", "ä", "ä"]
    rows, seq = [], 0
    for _ in range(400):
        seq += rnd.randint(1, 4)
        rows.append((seq, rnd.choice(lights), rnd.choice(["TURN_ON", "TURN_OFF", "TURN_OFF", "DIM"])))
        if rnd.random() < 0.05:
            rows.append(rows[-1])
    rnd.shuffle(rows)
    got = trace_rows(C.trace_commands(commands_df(spark, rows), slice_width=width))
    assert got == fold(rows)


def test_resume_from_saved_state(spark):
    rows = [(1, "a", "TURN_ON"), (2, "b", "TURN_ON"), (3, "a", "TURN_ON"), (4, "c", "TURN_OFF"), (5, "d", "TURN_ON")]
    saved = spark.createDataFrame(
        [("a", "ON", 5, None), ("b", "OFF", None, None), ("c", "DIM", 2, None), ("z", "ON", 9, None)], SAVED_STATE
    )
    got = trace_rows(C.trace_commands(commands_df(spark, rows), slice_width=2, start=C.saved_start(saved)))
    assert got == fold(rows, start={"a": ("ON", 5), "b": ("OFF", 0), "c": (fsm.UNKNOWN, 2)})


def test_merge_state_upserts_and_keeps_others(spark):
    rows = [(1, "a", "TURN_OFF"), (2, "a", "TURN_OFF"), (2, "a", "TURN_OFF"), (3, "new", "TURN_ON")]
    saved = spark.createDataFrame(
        [("a", "ON", 5, None), ("kept", "OFF", 3, None)], SAVED_STATE
    ).withColumn("saved_at", F.to_timestamp(F.lit("2026-02-01 00:00:00")))
    got = {r.light_id: r for r in C.merge_state(saved, commands_df(spark, rows)).collect()}
    assert (got["a"].state, got["a"].command_count, got["a"].updated) == ("OFF", 7, True)
    assert (got["new"].state, got["new"].command_count, got["new"].updated) == ("ON", 1, True)
    assert (got["kept"].state, got["kept"].command_count, got["kept"].updated) == ("OFF", 3, False)
    assert str(got["kept"].saved_at).startswith("2026-02-01")
    assert got["a"].saved_at is not None and got["a"].saved_at > got["kept"].saved_at


def test_merge_job_rerun_does_not_double_count(spark, tmp_path):
    rows = [(1, "a", "TURN_OFF"), (2, "b", "TURN_ON")]
    saved = spark.createDataFrame([("a", "ON", 5, None)], SAVED_STATE)
    saved.write.parquet(str(tmp_path / "v0"))
    cmds = commands_df(spark, rows)
    first = C.write_merged_state(spark, str(tmp_path / "v0"), cmds, str(tmp_path / "v1"))
    a = sorted((r.light_id, r.command_count) for r in first.collect())
    assert a == [("a", 6), ("b", 1)]
    again = C.write_merged_state(spark, str(tmp_path / "v0"), cmds, str(tmp_path / "v1"))
    assert sorted((r.light_id, r.command_count) for r in again.collect()) == a


def test_transition_query_laws(spark, sf_small):
    df = C.fsm_transition(spark, sf_small)
    assert df.filter(F.col("next_state") == fsm.UNKNOWN).count() == 0
    per_light = df.groupBy("light_id").agg(F.count_if(~F.col("changed")).alias("unchanged"), F.count("*").alias("n"))
    assert per_light.filter((F.col("unchanged") > 1) | (F.col("n") != 2)).count() == 0


def test_hot_light_is_spread_over_tasks(spark):
    """A light holding a third of the commands is split by seq slices across partitions."""
    from lumen.operators import keyed

    rnd = random.Random(7)
    rows = [(i, "hot" if i % 3 == 0 else f"l{rnd.randint(0, 200)}", rnd.choice(fsm.ACTIONS)) for i in range(6000)]
    df = commands_df(spark, rows)
    clustered = C.clustered_commands(df, slice_width=250)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = (
            clustered.filter(F.col("light_id") == "hot")
            .select(F.spark_partition_id().alias("p"), keyed.SLICE)
            .groupBy("p")
            .agg(F.count("*").alias("n"))
            .collect()
        )
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(parts) > 1 and max(r.n for r in parts) < 2000
    assert trace_rows(C.trace_commands(df, slice_width=250)) == fold(rows)

_command = st.tuples(
    st.integers(min_value=0, max_value=60),
    st.sampled_from(["a", "A", "a ", "", "é", "hot", "hot", "hot"]),
    st.sampled_from(["TURN_ON", "TURN_OFF", "TURN_ON ", "DIM"]),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(_command, min_size=1, max_size=40), width=st.integers(min_value=1, max_value=20))
def test_trace_property_against_fold(spark, rows, width):
    # One action per seq, so repeated seqs are true copies.
    first = {}
    for seq, light, action in rows:
        first.setdefault(seq, (light, action))
    rows = [(seq, *first[seq]) for seq, _, _ in rows]
    assert trace_rows(C.trace_commands(commands_df(spark, rows), slice_width=width)) == fold(rows)
