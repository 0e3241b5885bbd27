"""Batch jobs over the tables compared with their DuckDB SQL, on normal and odd data."""

from __future__ import annotations

import pytest

from lumen.plans import commands as C
from lumen.plans import counter as K
from lumen.plans import messages as M
from lumen.plans import text as X
from lumen.plans import usage as U
from lumen.sources.tables import read_counter_ticks
from oracle import assert_same

CASES = {
    "trace": (C.light_state_tracking, C.LIGHT_STATE_TRACE_SQL),
    "trace_sliced": (lambda s, r: C.light_state_tracking(s, r, slice_width=97), C.LIGHT_STATE_TRACE_SQL),
    "changes": (lambda s, r: C.state_changes(s, r, slice_width=500), C.STATE_CHANGES_SQL),
    "redundant": (C.redundant_commands, C.REDUNDANT_COMMANDS_SQL),
    "current_state": (C.current_state, C.CURRENT_STATE_SQL),
    "key_counts": (C.key_counts, C.KEY_COUNTS_SQL),
    "summary": (lambda s, r: C.light_change_summary(s, r, slice_width=300), C.LIGHT_CHANGE_SUMMARY_SQL),
    "as_of": (C.light_state_as_of_seq, C.LIGHT_STATE_AS_OF_SEQ_SQL),
    "resume": (lambda s, r: C.resume_light_state(s, r, slice_width=200), C.RESUME_LIGHT_STATE_SQL),
    "merge": (C.merge_light_state, C.MERGE_LIGHT_STATE_SQL),
    "fsm_transition": (C.fsm_transition, C.FSM_TRANSITION_SQL),
    "fsm_dry_run": (C.fsm_dry_run, C.FSM_DRY_RUN_SQL),
    "ingest_commands": (C.ingest_light_commands, C.INGEST_LIGHT_COMMANDS_SQL),
    "late_commands": (C.late_commands, C.LATE_COMMANDS_SQL),
    "late_commands_sliced": (lambda s, r: C.late_commands(s, r, slice_width=50), C.LATE_COMMANDS_SQL),
    "idle_saved_lights": (C.idle_saved_lights, C.IDLE_SAVED_LIGHTS_SQL),
    "on_durations": (U.light_on_durations, U.LIGHT_ON_DURATIONS_SQL),
    "on_durations_sliced": (lambda s, r: U.light_on_durations(s, r, slice_width=90), U.LIGHT_ON_DURATIONS_SQL),
    "daily_usage": (U.daily_light_usage, U.DAILY_LIGHT_USAGE_SQL),
    "flapping": (U.flapping_lights, U.FLAPPING_LIGHTS_SQL),
    "flapping_sliced": (
        lambda s, r: U.flapping(C.trace_commands(C.read_commands(s, r), keep=("issued_at",)).where("changed"), slice_micros=1),
        U.FLAPPING_LIGHTS_SQL,
    ),
    "encode": (C.encode_commands, C.ENCODE_COMMANDS_SQL),
    "ingest_messages": (M.ingest_light_messages, M.INGEST_LIGHT_MESSAGES_SQL),
    "duplicates": (M.duplicate_deliveries, M.DUPLICATE_DELIVERIES_SQL),
    "offsets": (M.topic_offset_summary, M.TOPIC_OFFSET_SUMMARY_SQL),
    "late": (M.late_messages, M.LATE_MESSAGES_SQL),
    "late_sliced": (lambda s, r: M.late_messages(s, r, offset_slice=64), M.LATE_MESSAGES_SQL),
    "restarts": (K.counter_restarts, K.COUNTER_RESTARTS_SQL),
    "restarts_sliced": (lambda s, r: K.counter_runs(read_counter_ticks(s, r), 45_000_000), K.COUNTER_RESTARTS_SQL),
    "per_minute": (K.counter_ticks_per_minute, K.COUNTER_TICKS_PER_MINUTE_SQL),
    "resumed_values": (lambda s, r: K.resumed_values(read_counter_ticks(s, r), 20_000_000), K.COUNTER_RESUME_SQL),
    "hello": (X.hello_world, X.HELLO_WORLD_SQL),
    "lines": (X.text_lines_to_console, X.TEXT_LINES_TO_CONSOLE_SQL),
    "literal": (X.literal_source, X.LITERAL_SOURCE_SQL),
    "literal_sliced": (lambda s, r: X.literal_source(s, r, slice_width=7), X.LITERAL_SOURCE_SQL),
}


@pytest.mark.parametrize("which", ["sf_tiny", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_against_expected_sql(spark, name, which, request):
    root = request.getfixturevalue(which)
    fn, sql = CASES[name]
    assert_same(fn(spark, root), root, sql)


def test_laws_of_trace(spark, sf_small):
    from pyspark.sql import functions as F

    t = C.light_state_tracking(spark, sf_small, slice_width=1000)
    assert t.filter(F.col("state") == "UNKNOWN").count() == 0
    assert t.filter((F.col("running_count") == 1) & ~F.col("changed")).count() == 0
    per = t.groupBy("light_id").agg(F.count("*").alias("n"), F.max("running_count").alias("m"))
    assert per.filter(F.col("n") != F.col("m")).count() == 0


def test_counter_source_shape(spark, sf_small):
    from pyspark.sql import functions as F

    out = K.counter_source(spark, sf_small, n=1000, chunk=64)
    readers = read_counter_ticks(spark, sf_small).select("reader").distinct().count()
    assert out.count() == readers * 1000
    per = out.groupBy("reader").agg(F.min("value"), F.max("value"), F.countDistinct("value"), F.count_if(F.col("ingest_ts").isNull()))
    for r in per.collect():
        assert tuple(r)[1:] == (1, 1000, 1000, 0)
    assert K.counter_source(spark, sf_small, n=0).count() == 0


def test_stamp_ingest_time_within_run(spark, sf_small):
    import datetime

    before = datetime.datetime.now()
    rows = X.stamp_ingest_time(spark, sf_small).collect()
    after = datetime.datetime.now()
    assert rows and all(r.ingest_ts is not None for r in rows)
    assert all(before - datetime.timedelta(seconds=1) <= r.ingest_ts <= after + datetime.timedelta(seconds=1) for r in rows)


def test_dry_run_reports_every_command(spark, sf_small):
    m = C.fsm_dry_run(spark, sf_small).first()
    assert m.commands == C.light_state_tracking(spark, sf_small).count()
    assert m.changes + m.redundant == m.commands
