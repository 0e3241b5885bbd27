"""Sessions of activity, the topic keyed by light, and repaired payloads, against plain Python."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

import payload_rules as R
from lumen.operators import keyed
from lumen.plans import messages as M
from lumen.plans import usage as U


def valid_records(root: str) -> dict[tuple, tuple]:
    """Light, action and time of each valid record, by record id."""
    found = {}
    for r in pq.read_table(f"{root}/light_messages.parquet").to_pylist():
        error, light, action = R.decode(r["value"])
        if error is None:
            found[r["topic"], r["partition"], r["offset"]] = (light, action, r["timestamp"])
    return found


def micros(t) -> int:
    return round(t.timestamp() * 1_000_000)


@pytest.mark.parametrize("which", ["sf_tiny", "odd_dir"])
@pytest.mark.parametrize("slice_micros", [None, 3_600_000_000])
def test_sessions(spark, which, slice_micros, request):
    root = request.getfixturevalue(which)
    gap, want, last = 30 * 60_000_000, [], {}
    for light, _, t in sorted(valid_records(root).values(), key=lambda r: r[2]):
        at = micros(t)
        if light in last and at - last[light][2] < gap:
            last[light][2:] = [at, last[light][3] + 1]
        else:
            last[light] = [light, at, at, 1]
            want.append(last[light])
    found = U.sessions(M.valid_records(M.read_messages(spark, root)), slice_micros=slice_micros)
    got = found.selectExpr("light_id", "unix_micros(session_start)", "unix_micros(session_end)", "commands").collect()
    assert sorted(map(list, got)) == sorted(want)


@pytest.mark.parametrize("which", ["sf_tiny", "odd_dir"])
def test_topic_keyed_by_light(spark, which, request):
    root = request.getfixturevalue(which)
    records = valid_records(root)
    got = M.rekey_topic(spark, root).collect()
    assert {(r.topic, r.partition, r.offset) for r in got} == set(records) and len(got) == len(records)
    assert len({(r.target_partition, r.target_offset) for r in got}) == len(got)
    target, last = {}, {}
    for r in sorted(got, key=lambda r: (r.target_partition, r.target_offset)):
        light, action, at = records[r.topic, r.partition, r.offset]
        assert bytes(r.key) == light.encode() and R.decode(bytes(r.value)) == (None, light, action)
        assert target.setdefault(light, r.target_partition) == r.target_partition
        place = (at, r.partition, r.offset)
        assert light not in last or last[light] < place
        last[light] = place


# Made-up payloads for the test: rejected ones, with the command that they clearly mean, if any.
REPAIRS = [
    (b'{"LIGHTID":"a","Action":"turn_off"}', ("a", "TURN_OFF")),
    (b'{"lightId":"a","lightid":"b","room":{"x":1}}', ("b", "TURN_ON")),
    (b'{"lightId":"a","action":" Turn_Off\\n"}', ("a", "TURN_OFF")),
    (b'{"LightId":1.50,"floor":[1,2],"action":0}', ("1.50", "TURN_ON")),
    (b'{"lightId":"a","action":"DIM"}', None),
    ('{"lightId":"a","action":"turn_oﬀ"}'.encode(), None),
    (b'{"lightId":null,"action":"turn_on"}', None),
    (b'{"lightId":"a","ACTION":null}', None),
    (b'{"lightId":{"a":1},"x":1}', None),
    (b'{"lightId":"a","x":', None),
    (b"[1]", None),
    (b"null", None),
    (b"", None),
    (None, None),
]


def test_repairs(spark):
    rows = [("t", 0, i, value) for i, (value, _) in enumerate(REPAIRS)] * 2 + [("t", 0, 99, b'{"lightId":"fine"}')]
    got = M.repaired_records(spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")).collect()
    assert len(got) == len(REPAIRS)
    for r in got:
        payload, want = REPAIRS[r.offset]
        assert r.repaired == (want is not None), payload
        assert (r.light_id, r.action) == (want or (None, None)), payload
        assert r.error == R.decode(payload)[0]
        assert R.decode(bytes(r.value)) == (None, *want) if want else r.value is None


def test_repair_job_covers_all_rejected(spark, odd_dir):
    rejected = M.validate_payloads(spark, odd_dir).where("error is not null")
    got = M.repair_rejected_messages(spark, odd_dir)
    assert got.count() == rejected.count() == got.join(rejected, [*M.RECORD_ID, "error"]).count()


def test_slice_width_follows_rows_not_ids(spark):
    ids = spark.range(1000).selectExpr("id * 1000000007 as id")
    width = keyed.width_for(ids, ids.id, target_rows=100)
    assert 9 <= 999 * 1000000007 // width <= 10
