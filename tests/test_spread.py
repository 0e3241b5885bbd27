"""Larger tables give more tasks, not larger ones."""

from __future__ import annotations

import re

import pytest

from lumen.operators import keyed
from lumen.plans import faults, messages, streams


@pytest.fixture()
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr(keyed, "TASK_ROWS", 100)


@pytest.mark.parametrize(
    "job",
    [
        messages.late_messages,
        faults.channel_conflicts,
        faults.stale_command_overrides,
        messages.decode_payloads,
        messages.lights_across_partitions,
    ],
)
def test_shuffles_follow_the_rows(spark, sf_tiny, small_tasks, capsys, job):
    job(spark, sf_tiny).explain()
    tasks = re.findall(r"partitioning\(.*, (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)
    assert tasks and min(map(int, tasks)) >= 30


@pytest.mark.parametrize("job", [messages.ingest_light_messages, messages.rekey_topic, streams.keyed_stateful_flat_map])
def test_written_tables_follow_the_rows(spark, sf_tiny, small_tasks, job):
    assert len(job(spark, sf_tiny).inputFiles()) >= 25
