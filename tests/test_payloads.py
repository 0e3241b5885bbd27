"""Payload decoding, validation and encoding."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import payload_rules as R
from lumen.functions import payloads as P
from lumen.plans import messages as M

# Made-up payloads for the test, one per rule.
CASES = [
    (b"{}", (None, "", "TURN_ON")),
    (b'{"lightId":null}', ("null_field", None, None)),
    (b'{"lightId":"1","action":null}', ("null_field", None, None)),
    (b'{"lightId":7,"action":1}', (None, "7", "TURN_OFF")),
    (b'{"lightId":"x","action":0}', (None, "x", "TURN_ON")),
    (b'{"lightId":true}', (None, "true", "TURN_ON")),
    (b'{"lightId":"1","action":"DIM"}', ("bad_action", None, None)),
    (b'{"lightId":"1","action":"turn_on"}', ("bad_action", None, None)),
    (b'{"lightId":"1","action":" TURN_ON"}', ("bad_action", None, None)),
    (b'{"lightId":"1","action":""}', ("bad_action", None, None)),
    (b'{"lightId":"1","action":2}', ("bad_action", None, None)),
    (b'{"lightId":"1","action":true}', ("bad_action", None, None)),
    (b'{"lightId":"1","x":1}', ("unknown_field", None, None)),
    (b'{"LIGHTID":"1"}', ("unknown_field", None, None)),
    (b'{"lightId":{"a":1}}', ("bad_light_id", None, None)),
    (b'{"lightId":[1,2]}', ("bad_light_id", None, None)),
    (b'{"lightId":"1","lightId":"2"}', (None, "2", "TURN_ON")),
    (b'{"lightId":"1"} junk', (None, "1", "TURN_ON")),
    (b'{"lightId":"1","action":"TURN_OFF"} \x00trailer', (None, "1", "TURN_OFF")),
    (b"{'lightId':'1'}", ("malformed", None, None)),
    (b'[{"lightId":"1"}]', ("malformed", None, None)),
    (b"null", ("malformed", None, None)),
    (b'"text"', ("malformed", None, None)),
    (b'{"lightId":', ("malformed", None, None)),
    (b'{"lightId":"1",}', ("malformed", None, None)),
    (b"   ", ("malformed", None, None)),
    (b"", ("empty", None, None)),
    (None, ("empty", None, None)),
    (b' \n {"action":"TURN_OFF"}', (None, "", "TURN_OFF")),
    (b'{"lightId":"a\\u00e9\\"b\\\\c"}', (None, 'aé"b\\c', "TURN_ON")),
    ('{"lightId":"  salón "}'.encode(), (None, "  salón ", "TURN_ON")),
    (b'{"lightId":1.50}', (None, "1.50", "TURN_ON")),
    (b' {"lightId":1E+3 , "action":1} {"lightId":2}', (None, "1E+3", "TURN_OFF")),
    (b'{"lightId":"a,b","action":0,"lightId":-0.70}', (None, "-0.70", "TURN_ON")),
    (b'{"light\\u0049d":7.0}', (None, "7.0", "TURN_ON")),
    (b'{"lightId":1234567890123456789012345678901234567890123}', (None, "1234567890123456789012345678901234567890123", "TURN_ON")),
    (b'{"lightId":12345678901234567890123}', (None, "12345678901234567890123", "TURN_ON")),
    (b'{"lightId":NaN}', ("malformed", None, None)),
    (b'{"lightId":01}', ("malformed", None, None)),
    (b'{"lightId":"1","x":null,"action":"DIM"}', ("unknown_field", None, None)),
]

# Made-up payloads of a size or nesting that no device sends.
LARGE = [
    (b"{" + b'"action":"TURN_ON",' * 100_000 + b'"lightId":1.50}', (None, "1.50", "TURN_ON")),
    (b'{"lightId":1.50' + b',"lightId":0.70' * 100_000 + b"}", (None, "0.70", "TURN_ON")),
    (b'{"lightId":"' + rb"\\" * 100_000 + b'","lightId":2.0}', (None, "2.0", "TURN_ON")),
    (b'{"lightId":' + b"7" * 1500 + b"}", (None, "7" * 1500, "TURN_ON")),
    (b'{"lightId":{"a":[1,{"lightId":2}]},"lightId":1.50}', (None, "1.50", "TURN_ON")),
    (b'{"lightId":"}{:","lightId":1.50}', (None, "1.50", "TURN_ON")),
    (b'{"lightId":' + b"[" * 900 + b"]" * 900 + b"}", ("bad_light_id", None, None)),
]


def test_large_and_nested_payloads(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(LARGE)], "i int, value binary")
    for decoded in (P.decode_columns(df), df.select("i", F.inline(F.array(P.decode_payload("value"))))):
        for row in decoded.collect():
            assert (row.error, row.light_id, row.action) == LARGE[row.i][1], LARGE[row.i][0][:60]


def test_repair_keeps_numbers_beside_other_fields(spark):
    # made-up payloads with fields that are ignored
    cases = {b'{"lightId":1.50,"other":{"a":{"b":1}}}': "1.50", b'{"LIGHTID":1.50,"x":[[1]]}': "1.50", b'{"x":"}{:","lightId":2.50,"y":":"}': "2.50", b'{"lightId":7,"x":1,"lightID":1.0}': "1.0"}
    df = P.repair_columns(spark.createDataFrame([(v,) for v in cases], "value binary"))
    assert {bytes(r.value): r.light_id for r in df.collect()} == cases


def test_cases_against_rules(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(CASES)], "i int, value binary")
    out = df.select("i", P.decode_payload("value").alias("d"), P.payload_error("value").alias("e")).collect()
    for row in out:
        payload, expected = CASES[row.i]
        assert (row.d.error, row.d.light_id, row.d.action) == expected, payload
        assert row.e == expected[0], payload
        assert R.decode(payload) == expected, payload


def test_encode_is_compact_and_escaped(spark):
    ids = ["lamp-1", "", 'q"uote', "back\\slash", "tab\tnew\nline\x01", "salón", "ä", "😀", " pad "]
    df = spark.createDataFrame([(i, "TURN_OFF") for i in ids], "light_id string, action string")
    got = [bytes(r.v) for r in df.select(P.encode_event("light_id", "action").alias("v")).collect()]
    for light, value in zip(ids, got):
        text = value.decode("utf-8")
        assert text.startswith('{"lightId":') and text.endswith(',"action":"TURN_OFF"}')
        assert " " not in text.replace(light, "") and "\n" not in text and "\t" not in text
        assert json.loads(text) == {"lightId": light, "action": "TURN_OFF"}
        if light in ("salón", "😀"):
            assert light in text


def test_encode_then_decode_round_trip(spark, sf_small):
    from lumen.plans import commands as C

    enc = C.encode_commands(spark, sf_small).join(C.ingest_light_commands(spark, sf_small), "seq")
    back = enc.select("light_id", "action", P.decode_payload("value").alias("d"))
    bad = back.filter(
        F.col("d.error").isNotNull() | (F.col("d.light_id") != F.col("light_id")) | (F.col("d.action") != F.col("action"))
    )
    assert bad.count() == 0


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_decode_matches_plain_rules_on_tables(spark, which, request):
    root = request.getfixturevalue(which)
    rows = pq.read_table(f"{root}/light_messages.parquet", columns=["topic", "partition", "offset", "value"]).to_pylist()
    want = {(r["topic"], r["partition"], r["offset"]): R.decode(r["value"]) for r in rows}
    dec = M.decode_payloads(spark, root).collect()
    val = {(r.topic, r.partition, r.offset): r.error for r in M.validate_payloads(spark, root).collect()}
    assert len(dec) == len(want) == len(val)
    for r in dec:
        k = (r.topic, r.partition, r.offset)
        e, light, action = want[k]
        assert (r.valid, r.light_id, r.action) == (e is None, light, action), k
        assert val[k] == e, k


# Made-up compact payloads: the first three take the regex path, the rest only look compact.
COMPACT = [
    (b'{"lightId":"lobby-main","action":"TURN_OFF"}', (None, "lobby-main", "TURN_OFF")),
    ('{"lightId":"salón 94","action":"TURN_ON"} tail'.encode(), (None, "salón 94", "TURN_ON")),
    (b'{"lightId":"","action":"TURN_ON"}', (None, "", "TURN_ON")),
    (b'{"lightId":"a\\"b","action":"TURN_ON"}', (None, 'a"b', "TURN_ON")),
    (b'{"lightId":"a\\u0041","action":"TURN_OFF"}', (None, "aA", "TURN_OFF")),
    (b'{"lightId":"x","action":"TURN_ON","lightId":"y"}', (None, "y", "TURN_ON")),
    (b'{"lightId":"x","action":"TURN_ON","extra":1}', ("unknown_field", None, None)),
    (b'{"lightId":"x","action":"TURN_ONX"}', ("bad_action", None, None)),
    (b'{"lightId":"x\ty","action":"TURN_ON"}', ("malformed", None, None)),
]


def test_staged_decoder_with_compact_path(spark):
    cases = CASES + COMPACT
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], "i int, value binary")
    for row in P.decode_columns(df).collect():
        payload, expected = cases[row.i]
        assert (row.error, row.light_id, row.action) == expected, payload
        assert R.decode(payload) == expected, payload
