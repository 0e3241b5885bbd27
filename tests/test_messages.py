"""Per-light jobs over topic records, checked against a brute-force pass in plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import payload_rules as R
from lumen.plans import messages as M
from lumen.plans import streams as S


def _records(root):
    """Distinct records with their decoded payloads, computed row by row in Python."""
    rows = pq.read_table(f"{root}/light_messages.parquet").to_pylist()
    seen = {}
    for r in rows:
        k = (r["topic"], r["partition"], r["offset"])
        if k not in seen:
            err, light, action = R.decode(r["value"])
            seen[k] = dict(r, error=err, light_id=light, action=action)
    return list(seen.values())


@pytest.fixture(scope="module", params=["sf_tiny", "odd_dir"])
def case(request):
    root = request.getfixturevalue(request.param)
    return root, _records(root)


def _valid(recs):
    return [r for r in recs if r["error"] is None]


def _ts(r):
    t = r["timestamp"]
    return t.replace(tzinfo=None) if t.tzinfo else t


def _brute_trace(recs):
    by_light = defaultdict(list)
    for r in _valid(recs):
        by_light[r["light_id"]].append(r)
    out = {}
    for light, rs in by_light.items():
        rs.sort(key=lambda r: (_ts(r), r["partition"], r["offset"], r["topic"]))
        prev = "UNKNOWN"
        for i, r in enumerate(rs, 1):
            st = "ON" if r["action"] == "TURN_ON" else "OFF"
            out[(r["topic"], r["partition"], r["offset"])] = (light, r["action"], prev, st, st != prev, i)
            prev = st
    return out


@pytest.mark.parametrize("slice_micros", [60_000_000, 7_000_000])
def test_trace_from_messages(spark, case, slice_micros):
    root, recs = case
    want = _brute_trace(recs)
    got = M.light_state_from_messages(spark, root, slice_micros).collect()
    assert len(got) == len(want)
    for r in got:
        assert (r.light_id, r.action, r.prev_state, r.state, r.changed, r.running_count) == want[
            (r.topic, r.partition, r.offset)
        ]


def test_relay_backfill(spark, case):
    import json

    root, recs = case
    want = _brute_trace(recs)
    got = M.counting_relay_backfill(spark, root).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[(r.topic, r.partition, r.offset)]
        assert (r.light_id, r.action, r.running_count) == (w[0], w[1], w[5])
        assert json.loads(bytes(r.value)) == {"lightId": r.light_id, "action": r.action}
        assert bytes(r.value).decode().startswith('{"lightId":')


def topic_with_copies(spark, folder):
    """A small topic made up for the tests: copies, equal times, an empty id, and payloads that are missing or broken."""
    on, off, broken = b'{"lightId":"a","action":"TURN_ON"}', b'{"action":"TURN_OFF"}', b'{"lightId":'
    found = [("t", 0, 1, 5, on), ("t", 0, 1, 5, on), ("t", 1, 1, 5, on), ("u", 0, 1, 5, on), ("t", 0, 2, 4, on), ("t", 0, 3, 9, off), ("t", 0, 4, 9, None), ("t", 0, 5, 9, broken), ("t", 0, 5, 9, broken)]
    table = spark.createDataFrame(found, "topic string, partition int, offset long, seconds long, value binary")
    table.withColumn("timestamp", F.timestamp_seconds("seconds")).drop("seconds").write.parquet(f"{folder}/light_messages.parquet")
    return str(folder)


@pytest.mark.parametrize("relay", [M.counting_relay_backfill, S.counting_relay])
def test_copies_are_relayed_and_counted_once(spark, tmp_path, relay):
    found = relay(spark, topic_with_copies(spark, tmp_path)).select(*M.RECORD_ID, "light_id", "running_count").collect()
    want = [("t", 0, 1, "a", 2), ("t", 0, 2, "a", 1), ("t", 0, 3, "", 1), ("t", 1, 1, "a", 4), ("u", 0, 1, "a", 3)]
    assert sorted(map(tuple, found)) == want


def test_per_light_totals(spark, case):
    root, recs = case
    valid = _valid(recs)
    counts = Counter(r["light_id"] for r in valid)
    last = {}
    for r in sorted(valid, key=lambda r: (_ts(r), r["partition"], r["offset"], r["topic"])):
        last[r["light_id"]] = "ON" if r["action"] == "TURN_ON" else "OFF"
    got = {r.light_id: r.commands for r in M.message_counts_per_light(spark, root).collect()}
    assert got == dict(counts)
    cur = {r.light_id: (r.state, r.records) for r in M.current_state_from_messages(spark, root).collect()}
    assert cur == {k: (last[k], counts[k]) for k in counts}


def test_error_counts(spark, case):
    root, recs = case
    want = Counter(r["error"] or "ok" for r in recs)
    got = {r.outcome: r.records for r in M.payload_error_counts(spark, root).collect()}
    assert got == dict(want)


def test_lights_across_partitions(spark, case):
    root, recs = case
    parts, n = defaultdict(set), Counter()
    for r in _valid(recs):
        parts[r["light_id"]].add((r["topic"], r["partition"]))
        n[r["light_id"]] += 1
    want = {k: (len(v), n[k]) for k, v in parts.items() if len(v) >= 2}
    got = {r.light_id: (r.partitions, r.records) for r in M.lights_across_partitions(spark, root).collect()}
    assert got == want


def test_key_payload_mismatch(spark, case):
    root, recs = case
    want = {
        (r["topic"], r["partition"], r["offset"]): (bytes(r["key"]), r["light_id"])
        for r in _valid(recs)
        if r["key"] is not None and bytes(r["key"]) != r["light_id"].encode("utf-8")
    }
    got = {(r.topic, r.partition, r.offset): (bytes(r.key), r.light_id) for r in M.key_payload_mismatch(spark, root).collect()}
    assert got == want


def test_approximate_lights(spark, case):
    root, recs = case
    valid = _valid(recs)
    exact = len({r["light_id"] for r in valid})
    est = M.distinct_lights_approx(spark, root).first().lights
    assert abs(est - exact) <= 0.05 * exact
    counts = Counter(r["light_id"] for r in valid)
    total = sum(counts.values())
    got = {r.light_id: r.share for r in M.hot_lights_approx(spark, root).collect()}
    for light, c in counts.items():
        share = c / total
        if share >= 0.01:
            assert light in got and abs(got[light] - share) <= 0.1 * share
        if share < 0.009:
            assert light not in got
