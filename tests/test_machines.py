"""State machines given as tables, against a fold over each key's events."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lumen.functions import fsm
from lumen.operators import machines
from lumen.operators.machines import Machine, run_machine
from lumen.plans import commands as C

TOGGLE = Machine({("up", "press"): "down", ("down", "press"): "up", ("up", "hold"): "up", ("down", "hold"): "down"}, "up")


def folded(events, machine):
    state, out = {}, []
    for key, place, action in sorted(events, key=lambda e: e[1]):
        before = state.get(key, machine.start)
        state[key] = machine.transitions[before, action]
        out.append((key, place, action, before, state[key], before != state[key]))
    return sorted(out, key=str)


@pytest.mark.parametrize("block", [2, 7, 1024])
def test_toggle_of_a_busy_key_equals_a_fold(spark, monkeypatch, block):
    monkeypatch.setattr(machines, "BLOCK", block)
    rng = random.Random(block)
    number = {"busy": 3000, "": 5, "é": 1, "other": 40, "full": block}
    events = [(key, i, rng.choice(TOGGLE.actions)) for key, n in number.items() for i in range(n)]
    table = spark.createDataFrame(rng.sample(events, len(events)), "k string, block long, rows string").repartition(5)
    got = run_machine(table, "k", F.col("block"), F.col("rows"), TOGGLE)
    assert sorted(map(tuple, got.collect()), key=str) == folded(events, TOGGLE)
    assert "Python" not in got._jdf.queryExecution().toString() and run_machine(table.limit(0), "k", F.col("block"), F.col("rows"), TOGGLE).count() == 0


def test_dimmer_over_commands_equals_a_fold(spark, sf_small, monkeypatch):
    monkeypatch.setattr(machines, "BLOCK", 50)
    events = [(r.light_id, r.seq, r.action) for r in C.ingest_light_commands(spark, sf_small).collect()]
    got = C.custom_state_machine(spark, sf_small).select("light_id", "seq", "action", "prev_state", "state", "changed")
    assert sorted(map(tuple, got.collect()), key=str) == folded(events, C.DIMMER)


@pytest.mark.parametrize("folder", ["sf_tiny", "odd_dir"])
def test_the_light_machine_as_a_table_gives_the_trace(spark, folder, request):
    root = request.getfixturevalue(folder)
    got = C.custom_state_machine(spark, root, Machine(fsm.TRANSITIONS, fsm.UNKNOWN))
    want = C.light_state_tracking(spark, root).select(got.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_copies_count_once_and_commands_without_a_light_or_action_are_left_out(spark, tmp_path):
    on, off = fsm.TURN_ON, fsm.TURN_OFF
    commands = [(1, "a", on), (1, "a", on), (2, None, on), (3, "a", None), (4, "", off), (5, "a", on)]
    spark.createDataFrame(commands, "seq long, light_id string, action string").write.parquet(str(tmp_path / "light_commands.parquet"))
    got = sorted(map(tuple, C.custom_state_machine(spark, str(tmp_path)).collect()))
    assert got == [(1, "a", on, "UNKNOWN", "LOW", True), (4, "", off, "UNKNOWN", "OFF", True), (5, "a", on, "LOW", "HIGH", True)]


def test_machines_must_be_whole():
    with pytest.raises(ValueError, match="missing"):
        Machine({("a", "x"): "b"}, "a")
    with pytest.raises(ValueError):
        Machine({}, "a")
