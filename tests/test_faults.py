"""Stale commands, rival controllers, look-alike ids and the load curve, against SQL and plain Python."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

import payload_rules as R
from lumen.plans import commands as C
from lumen.plans import faults as X
from lumen.plans import messages as M
from lumen.plans import usage as U
from oracle import assert_same


def micros(t) -> int:
    return (t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


@pytest.mark.parametrize("which", ["sf_tiny", "odd_dir"])
@pytest.mark.parametrize("slice_width", [None, 40])
def test_stale_commands(spark, which, slice_width, request):
    root = request.getfixturevalue(which)
    assert_same(X.stale_command_overrides(spark, root, slice_width), root, X.STALE_COMMAND_OVERRIDES_SQL)


@pytest.mark.parametrize("which", ["sf_tiny", "odd_dir"])
def test_load_curve(spark, which, request):
    root = request.getfixturevalue(which)
    assert_same(U.hourly_load_curve(spark, root), root, U.HOURLY_LOAD_CURVE_SQL)


def test_load_curve_of_long_and_touching_periods(spark):
    hour = U.HOUR_MICROS
    periods = [("a", 0, 5 * hour), ("b", hour, hour + 10), ("c", hour + 10, hour + 20), ("a", 8 * hour - 1, 8 * hour), ("d", -hour // 2, 1)]
    table = spark.createDataFrame(periods, "light_id string, a long, b long")
    for width in (None, 7, hour):
        got = U.load_curve(table, width).selectExpr("unix_micros(hour)", "peak_lights", "unix_micros(peak_from)", "on_us").collect()
        assert sorted(map(tuple, got)) == [
            (-hour, 1, -hour // 2, hour // 2),
            (0, 2, 0, hour + 1),
            (hour, 2, hour, hour + 20),
            *[(h * hour, 1, h * hour, hour) for h in (2, 3, 4)],
            (7 * hour, 1, 8 * hour - 1, 1),
        ]


@pytest.mark.parametrize("which", ["sf_tiny", "odd_dir"])
@pytest.mark.parametrize("within, slices", [(60_000_000, None), (3_600_000_000, 1), (0, 1_000_000)])
def test_channel_conflicts(spark, which, within, slices, request):
    root = request.getfixturevalue(which)
    rows = set()
    for r in pq.read_table(f"{root}/light_commands.parquet").to_pylist():
        if r["action"] in ("TURN_ON", "TURN_OFF") and r["issued_at"]:
            rows.add((r["light_id"], micros(r["issued_at"]), 0, r["seq"], 0, "", r["action"]))
    for r in pq.read_table(f"{root}/light_messages.parquet").to_pylist():
        error, light, action = R.decode(r["value"])
        if error is None:
            rows.add((light, micros(r["timestamp"]), 1, r["partition"], r["offset"], r["topic"], action))
    ordered, want = sorted(rows), []
    for a, b in zip(ordered, ordered[1:]):
        if a[0] == b[0] and a[2] != b[2] and a[6] != b[6] and b[1] - a[1] <= within:
            log, record = (a, b) if b[2] else (b, a)
            want.append((a[0], log[3], record[5], record[3], record[4], b is record, b[6][5:], b[1] - a[1]))
    got = X.conflicts(C.read_commands(spark, root), M.read_messages(spark, root), within, slices).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_ids_that_read_alike(spark):
    composed, split, blank = "Café", "café ", "　\t"
    ids = [(composed, 3), (split, 3), ("CAFÉ", 1), ("cafe", 9), ("", 0), (blank, 2), ("a b", 1), ("a  b", 1), ("STRASSE", 0), ("straße", 0), ("\x1f", 5)]
    got = X.alike(spark.createDataFrame(ids, "light_id string, commands long")).collect()
    assert {r.light_id: r.suggested_id for r in got} == {
        **dict.fromkeys([composed, split, "CAFÉ"], composed),
        **dict.fromkeys(["", blank], blank),
        **dict.fromkeys(["STRASSE", "straße"], "STRASSE"),
    }


@pytest.mark.parametrize("which", ["sf_tiny", "odd_dir"])
def test_confusable_ids_of_all_sources(spark, which, request):
    root = request.getfixturevalue(which)
    counts = {r.light_id: 0 for r in C.read_saved_state(spark, root).collect()}
    for table in (C.key_counts(spark, root), M.message_counts_per_light(spark, root)):
        for r in table.collect():
            counts[r.light_id] = counts.get(r.light_id, 0) + r.commands
    groups = {}
    for light in counts:
        groups.setdefault(X.read_as(light), []).append(light)
    want = []
    for lights in groups.values():
        best = min(lights, key=lambda i: (-counts[i], i.encode()))
        want += [(i, counts[i], best) for i in lights if len(lights) > 1]
    assert sorted(map(tuple, X.confusable_light_ids(spark, root).collect())) == sorted(want)
