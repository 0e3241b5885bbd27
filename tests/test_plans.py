"""Physical plan checks: one data shuffle for a trace, filters and columns pushed to the scan,
no Python in batch jobs, and each payload parsed once."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from lumen.operators import keyed, machines
from lumen.plans import commands as C
from lumen.plans import counter as K
from lumen.plans import messages as M
from lumen.plans import streams as S
from lumen.plans import text as X


def final_plan(df) -> str:
    """The executed adaptive plan after the run (without AQE's initial-plan section)."""
    df.collect()
    adaptive = df._jdf.queryExecution().executedPlan()
    return adaptive.executedPlan().toString() if hasattr(adaptive, "executedPlan") else adaptive.toString()


def test_trace_shuffles_the_data_once(spark, sf_tiny):
    plan = final_plan(C.light_state_trace(spark, sf_tiny))
    lines = plan.splitlines()
    data_exchanges = [
        line for line in lines
        if re.search(r"Exchange hashpartitioning\(light_id#\d+, _slice#\d+L", line) and "ReusedExchange" not in line
    ]
    assert len(data_exchanges) == 1
    assert sum("FileScan parquet" in line for line in lines) == 1
    assert any("ReusedExchange" in line for line in lines)


def relay_plan(spark, root):
    messages = M.read_messages(spark, root)
    return M.relay_output(M.trace_records(M.valid_records(messages), keyed.time_width_for(messages, "timestamp")))


def resumed_plan(spark, root):
    return K.resumed_values(K.read_counter_ticks(spark, root))


@pytest.mark.parametrize("job", [relay_plan, resumed_plan, M.late_messages, C.late_commands, X.literal_source])
def test_scans_read_and_shuffle_the_table_once(spark, sf_tiny, job):
    lines = final_plan(job(spark, sf_tiny)).splitlines()
    assert sum("FileScan parquet" in line for line in lines) == 1
    assert sum("REPARTITION_BY_COL" in line and "ReusedExchange" not in line for line in lines) == 1


def numbers_distinct_records(df) -> bool:
    """The plan reads and shuffles the records once, and doesn't group them by their id to find copies."""
    lines = final_plan(df).splitlines()
    grouped = [line for line in lines if re.search(r"Aggregate\(keys=\[[^\]]*offset#", line)]
    return not grouped and sum("FileScan parquet" in line for line in lines) == 1


def test_the_backfill_looks_for_copies_once(spark, sf_tiny, tmp_path, monkeypatch):
    relayed, output = [], M.relay_output
    monkeypatch.setattr(M, "relay_output", lambda trace: relayed.append(output(trace)) or relayed[0])
    M.relay_backfill_job(M.read_messages(spark, sf_tiny), str(tmp_path))
    assert numbers_distinct_records(relayed[0])


def test_the_relay_looks_for_copies_once(spark, sf_tiny):
    assert numbers_distinct_records(S.counting_relay(spark, sf_tiny))


def test_a_custom_machine_shuffles_the_commands_into_blocks_once(spark, sf_tiny, monkeypatch):
    monkeypatch.setattr(machines, "BLOCK", 10)
    commands = C.clustered_commands(C.read_commands(spark, sf_tiny).select("seq", "light_id", "action"), 500)
    numbered = keyed.ordered_trace(commands, "light_id", ["seq"], ["seq"], None)
    spark.sparkContext.setJobGroup("machine", "building the plan")
    try:
        traced = machines.run_machine(numbered, "light_id", F.col("running_count") - 1, F.col("action"), C.DIMMER)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("machine")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    lines = final_plan(traced).splitlines()
    assert sum("FileScan parquet" in line for line in lines) == 1
    assert sum("partial_collect_list" in line and "event" in line for line in lines) == 1
    assert sum("ReusedExchange" in line for line in lines) >= 2


def test_filters_and_columns_reach_the_scan(spark, sf_tiny):
    plan = C.light_state_trace(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(action, [TURN_OFF,TURN_ON])" in plan
    assert "ReadSchema: struct<seq:bigint,light_id:string,action:string>" in plan
    assert "issued_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_batch_jobs_stay_in_the_jvm(spark, sf_tiny):
    for df in (C.light_state_trace(spark, sf_tiny), C.key_counts(spark, sf_tiny), M.light_state_from_messages(spark, sf_tiny)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_payload_parsed_once_and_filter_not_pushed_into_scan(spark, sf_tiny):
    plan = final_plan(M.message_counts_per_light(spark, sf_tiny))
    assert plan.count("from_json(") == 2  # the two fields, and the keys
    scan_line = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "from_json" not in scan_line


def test_merge_reads_a_bucketed_state_table_in_place(spark, sf_tiny, tmp_path):
    commands, buckets = C.read_commands(spark, sf_tiny), 8
    middle = C.seq_midpoint(commands)
    spark.read.parquet(f"{sf_tiny}/saved_light_state.parquet").createOrReplaceTempView("saved_lights")
    first = C.merge_state_table(spark, "saved_lights", commands.where(F.col("seq") <= middle), "lights_1", str(tmp_path / "1"), buckets)
    second = C.merge_state(first.drop("updated"), commands.where(F.col("seq") > middle))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = final_plan(second).splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    scan = next(i for i, line in enumerate(lines) if "lights_1" in line or "Bucketed: true" in line)
    join = max(i for i, line in enumerate(lines[:scan]) if "Join" in line)
    assert not any("Exchange" in line for line in lines[join:scan])
    merged = C.merge_state_table(spark, "lights_1", commands.where(F.col("seq") > middle), "lights_2", str(tmp_path / "2"), buckets)
    want = C.merge_state(C.read_saved_state(spark, sf_tiny), commands)
    columns = ["light_id", "state", "command_count"]
    assert sorted(merged.select(columns).collect()) == sorted(want.select(columns).collect())
