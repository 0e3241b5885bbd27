"""Batch jobs that write tables: landing, merging and replaying, and their reruns."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

import payload_rules as R
from lumen.plans import commands as C
from lumen.plans import messages as M
from lumen.sources.sinks import write_once


def test_ingest_commands_rerun_adds_nothing(spark, sf_tiny, tmp_path):
    table, quarantine = str(tmp_path / "commands"), str(tmp_path / "rejected")
    cmds = C.read_commands(spark, sf_tiny)
    n1 = C.ingest_commands_job(spark, cmds, table, quarantine)
    n2 = C.ingest_commands_job(spark, cmds, table, quarantine)
    assert n1 == n2 == C.ingest_light_commands(spark, sf_tiny).count()
    rejected = spark.read.parquet(quarantine).collect()
    assert all(r.action not in ("TURN_ON", "TURN_OFF") and r.error == "bad_action" for r in rejected)


def test_ingest_messages_rerun_adds_nothing(spark, sf_tiny, tmp_path):
    table = str(tmp_path / "raw")
    msgs = M.read_messages(spark, sf_tiny)
    n1 = M.ingest_messages_job(spark, msgs, table)
    n2 = M.ingest_messages_job(spark, msgs, table)
    assert n1 == n2 == msgs.select("topic", "partition", "offset").distinct().count()


def bad_payloads(root):
    raw = pq.read_table(f"{root}/light_messages.parquet").to_pylist()
    return {(r["topic"], r["partition"], r["offset"]): e for r in raw if (e := R.decode(r["value"])[0]) is not None}


def quarantined(spark, folder):
    return {(r.topic, r.partition, r.offset): r.error for r in spark.read.parquet(f"{folder}/quarantine").collect()}


def test_relay_backfill_writes_values_and_quarantine(spark, sf_tiny, tmp_path):
    returned = M.counting_relay_backfill(spark, sf_tiny, folder=str(tmp_path))
    written = spark.read.parquet(str(tmp_path / "topic")).collect()
    assert len(written) == returned.count() > 0
    assert all(r.key is None and set(json.loads(bytes(r.value))) == {"lightId", "action"} for r in written)
    assert quarantined(spark, tmp_path) == bad_payloads(sf_tiny)


def test_jobs_write_what_they_return(spark, sf_tiny, tmp_path):
    jobs = {"commands": C.ingest_light_commands, "messages": M.ingest_light_messages, "trace": C.light_state_tracking, "state": C.merge_light_state}
    for table, job in jobs.items():
        folder = str(tmp_path / table)
        first = job(spark, sf_tiny, folder=folder)
        rows = sorted(map(str, first.collect()))
        assert rows == sorted(map(str, spark.read.parquet(f"{folder}/{table}").select(first.columns).collect()))
        assert rows == sorted(map(str, job(spark, sf_tiny, folder=folder).collect()))  # a rerun changes nothing
    assert all(r.error == "bad_action" for r in spark.read.parquet(str(tmp_path / "commands/quarantine")).collect())
    M.light_state_from_messages(spark, sf_tiny, folder=str(tmp_path / "trace2"))
    assert quarantined(spark, tmp_path / "trace2") == bad_payloads(sf_tiny)


def test_merging_the_same_commands_again_counts_them_once(spark, sf_tiny, tmp_path):
    commands = C.read_commands(spark, sf_tiny)
    first = C.write_merged_state(spark, f"{sf_tiny}/saved_light_state.parquet", commands, str(tmp_path / "1"))
    again = C.write_merged_state(spark, str(tmp_path / "1"), commands, str(tmp_path / "2"))
    cols = ["light_id", "state", "command_count", "saved_at", "merged_seq"]
    assert sorted(first.select(*cols).collect()) == sorted(again.select(*cols).collect())
    assert again.where("updated").isEmpty()


def test_unfinished_write_is_not_doubled(spark, tmp_path):
    path = tmp_path / "out"
    assert write_once(spark.range(5), str(path)) and not write_once(spark.range(5), str(path))
    (path / "_SUCCESS").unlink()
    with pytest.raises(FileExistsError):
        write_once(spark.range(5), str(path))
    assert spark.read.parquet(str(path)).count() == 5
