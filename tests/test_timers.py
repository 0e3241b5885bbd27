"""Forgotten lights: the continuous job over any order of arrival against plain Python."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow.parquet as pq
import pytest

import payload_rules as R
from lumen.plans import timers as T
from lumen.streaming import jobs
from test_streaming import stage

HOUR = dt.timedelta(hours=1)


def forgotten(records: list[dict], limit: dt.timedelta) -> list[tuple]:
    lights, latest = {}, max(r["timestamp"] for r in records)
    for r in records:
        error, light, action = R.decode(r["value"])
        if error is None:
            lights.setdefault(light, set()).add((r["timestamp"], r["partition"], r["offset"], r["topic"], action))
    found = []
    for light, events in lights.items():
        ordered = sorted(events)
        for event, following in zip(ordered, [*ordered[1:], None]):
            due = event[0] + limit
            if event[4] == "TURN_ON" and due <= latest and (following is None or following[0] > due):
                found.append((event[3], event[1], event[2], light, due.timestamp()))
    return sorted(found)


def rows(commands) -> list[tuple]:
    got = commands.collect()
    assert all(R.decode(bytes(r.value)) == (None, r.light_id, "TURN_OFF") for r in got)
    return sorted((r.topic, r.partition, r.offset, r.light_id, r.due_at.timestamp()) for r in got)


@pytest.mark.parametrize("which", ["sf_tiny", "odd_dir"])
def test_whole_topic(spark, which, request):
    root = request.getfixturevalue(which)
    want = forgotten(pq.read_table(f"{root}/light_messages.parquet").to_pylist(), 12 * HOUR)
    assert want and rows(T.auto_off_timer(spark, root)) == want


@pytest.mark.parametrize("hours, by_time", [(1, True), (5, False), (30, True)])
def test_batches_issue_and_withdraw(spark, sf_tiny, tmp_path, hours, by_time):
    """After each batch the standing commands are those of all records so far, whatever their order."""
    table = pq.read_table(f"{sf_tiny}/light_messages.parquet")
    order = np.argsort(table["timestamp"].to_numpy()) if by_time else np.random.default_rng(5).permutation(len(table))
    parts = np.array_split(order, 4)
    parts[3] = np.concatenate([parts[3], parts[0][:50]])  # records that come again
    log, checkpoint, source = (str(tmp_path / name) for name in ("log", "checkpoint", "in"))
    (tmp_path / "in").mkdir()
    records = []
    for i, part in enumerate(parts):
        stage(table, source, f"light_messages-{i}", [part])
        records += table.take(part).to_pylist()
        T.auto_off_job(spark, jobs.table_stream(spark, source, "light_messages"), log, checkpoint, hours * T.HOUR_MICROS)
        assert rows(T.standing_commands(spark, log)) == forgotten(records, hours * HOUR)
    changes = spark.read.parquet(log)
    assert by_time or changes.where("not issued").count() > 0
    assert changes.groupBy("topic", "partition", "offset", "issued").count().where("count > 1").isEmpty()


def test_nothing_issued_yet(spark, tmp_path):
    assert T.standing_commands(spark, str(tmp_path / "none")).isEmpty()
