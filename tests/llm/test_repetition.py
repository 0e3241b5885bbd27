"""Runs of repeated words against a search by every period."""

import random
import re

import pytest
from pyspark.sql import functions as F

from lumen.llm.repetition import repetition


def every_run(words, repeats, shortest):
    found = []
    for period in range(1, len(words) // repeats + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if length >= max(shortest, repeats * period) and not any(a <= start and a + n >= start + length for a, n, _ in found):
                found.append((start, length, period))
            i = max(i, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize(("repeats", "shortest"), [(4, 6), (3, 2), (5, 20)])
def test_runs_equal_a_search_by_every_period(spark, docs, texts, repeats, shortest):
    # invented texts of few words, which repeat by chance, and copies that break off
    rng = random.Random(2)
    rows = [t for _, t in texts if t is None or len(t) < 5000]
    for _ in range(300):
        words = [rng.choice("abc") for _ in range(rng.randint(0, 60))]
        part = words[: rng.randint(1, 9)]
        rows.append(rng.choice([" ", "\n\t", "  "]).join((words + part * rng.randint(2, 9) + part[:2] + words[:3])) + rng.choice(["", " "]))
    rows += ["x " * 3000, "a b " * 2 + "a", "é é é é é é"]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(rows)], "i int, text string, runs int").repartition(3)
    for r in table.select("i", repetition(F.col("text"), repeats, shortest).alias("found")).collect():
        words = re.findall(r"[^\x20\x09-\x0d]+", rows[r["i"]] or "")
        want = every_run(words, repeats, shortest)
        assert r["found"]["n_words"] == len(words) and [tuple(x) for x in r["found"]["runs"]] == want, rows[r["i"]]
        gone = {k for start, length, period in want for k in range(start + period, start + length)}
        assert r["found"]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_no_rows_and_bad_parameters(nothing):
    assert nothing.select(repetition(F.col("text"))).count() == 0
    with pytest.raises(ValueError):
        repetition(F.col("text"), repeats=2)
