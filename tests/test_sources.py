"""Sources and sinks: literal and counter sources, topic option mapping, console and no-op sinks, strict relay."""

from __future__ import annotations

import io

import pytest
from pyspark.sql import functions as F

from lumen.sources import kafka
from lumen.sources.counter import counter_stream
from lumen.sources.literal import literal_table, stamp_ingest
from lumen.sources.sinks import packed_rows, print_rows, run_without_sink
from lumen.streaming import jobs


def test_literal_table_keeps_argument_order(spark):
    rows = literal_table(spark, ["Hello, World!", "", "  b ", "Hello, World!"]).orderBy("seq").collect()
    assert [(r.seq, r.value) for r in rows] == [(0, "Hello, World!"), (1, ""), (2, "  b "), (3, "Hello, World!")]


def test_stamp_ingest_is_one_time_per_query(spark):
    rows = stamp_ingest(literal_table(spark, ["a", "b", "c"])).collect()
    assert len({r.ingest_ts for r in rows}) == 1 and rows[0].ingest_ts is not None


def test_print_rows_prints_everything_untruncated(spark):
    long_text = "x" * 5000
    df = literal_table(spark, [long_text] + [str(i) for i in range(30)]).orderBy("seq").select("value")
    out = io.StringIO()
    assert print_rows(df, out) == 31
    lines = out.getvalue().splitlines()
    assert lines[0] == long_text and len(lines) == 31


def test_rows_to_print_travel_compressed(spark):
    ticks = spark.range(20_000).select("id", F.timestamp_micros(F.col("id") * 1_000_037).alias("at"))
    out = io.StringIO()
    assert print_rows(ticks, out) == 20_000
    assert out.getvalue().splitlines() == [f"{r.id}\t{r.at}" for r in ticks.collect()]
    assert sum(map(len, packed_rows(ticks).collect())) < 10 * 20_000


def test_run_without_sink_evaluates(spark):
    run_without_sink(literal_table(spark, ["a"]).withColumn("n", F.length("value")))


def test_topic_settings_and_environment_override(monkeypatch):
    s = kafka.TopicSettings(source_topic="in", sink_topic="out", bootstrap_servers="PLAINTEXT://a:9092", group_id="g")
    monkeypatch.delenv(kafka.SERVERS_ENV, raising=False)
    opts = kafka.source_options(s)
    assert opts["subscribe"] == "in" and opts["startingOffsets"] == "earliest"
    assert opts["kafka.bootstrap.servers"] == "PLAINTEXT://a:9092" and opts["kafka.group.id"] == "g"
    monkeypatch.setenv(kafka.SERVERS_ENV, "PLAINTEXT://b:9093")
    assert kafka.source_options(s)["kafka.bootstrap.servers"] == "PLAINTEXT://b:9093"
    sink = kafka.sink_options(s, "/ck")
    assert sink == {"kafka.bootstrap.servers": "PLAINTEXT://b:9093", "topic": "out", "checkpointLocation": "/ck"}


def test_counter_stream_copies_per_reader_and_resumes(spark, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for _ in range(2):
        df = counter_stream(spark, readers=2, repeatable=True, rows_per_batch=5)
        jobs.run_available(jobs.append_to_folder(df, out), ck)
    rows = spark.read.parquet(out).collect()
    per_reader = {}
    for r in rows:
        per_reader.setdefault(r.reader, []).append(r.value)
        assert r.ingest_ts is not None
    assert sorted(per_reader) == [0, 1]
    for values in per_reader.values():
        assert sorted(values) == list(range(1, len(values) + 1)) and len(values) >= 5


def test_strict_relay_stops_at_first_invalid_record(spark, sf_tiny, tmp_path):
    from lumen.plans import streams as S

    src = S.messages_stream(spark, sf_tiny)
    with pytest.raises(Exception, match="invalid payload"):
        S.counting_relay_job(
            spark, src, str(tmp_path / "out"), str(tmp_path / "q"), str(tmp_path / "ck"), strict=True
        )


def test_write_once_never_replaces_committed_output(spark, tmp_path):
    from lumen.sources.sinks import write_once

    path = str(tmp_path / "t")
    assert write_once(literal_table(spark, ["first"]), path) is True
    assert write_once(literal_table(spark, ["second", "third"]), path) is False
    assert [r.value for r in spark.read.parquet(path).collect()] == ["first"]
