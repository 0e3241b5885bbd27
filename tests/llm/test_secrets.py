"""Secrets against Python's regular expressions, on invented texts dense with made-up credentials."""

import math
import random
import re

from pyspark.sql import functions as F

from lumen.llm import secrets

# a model by which digits and capitals speak for a random string
MODEL = [1.0 if chr(p % 128).isdigit() or chr(p % 128).isupper() else -1.0 for p in range(128 * 128)]


def by_hand(text):
    text, base = text or "", []
    for rank, kind in enumerate(("assign", "access", "hex")):
        for m in re.finditer(secrets.PATTERNS[kind], text):
            if kind != "assign" or len(m[2]) >= secrets.SHORTEST_VALUE:
                base.append((m.start(), rank, m.end(), kind))
    more = [(m.start(), 3, m.end(), "random") for m in re.finditer(secrets.PATTERNS["random"], text) if math.fsum(MODEL[ord(a) * 128 + ord(b)] for a, b in zip(m[0], m[0][1:])) >= 20]
    return sorted(base + [m for m in more if not any(b[0] < m[2] and m[0] < b[2] for b in base)])


def masked_by_hand(text, spans):
    out, at = "", 0
    for start, _, end, _ in spans:
        if start >= at:
            out += text[at:start] + "[secret]"
        at = max(at, end)
    return text if not spans else out + text[at:]


def made_up(rng, n):
    hexes = lambda k: "".join(rng.choice("0123456789abcdef") for _ in range(k))
    parts = [lambda: f"password = {hexes(rng.randint(5, 20))}", lambda: f"api_key:'{hexes(14)}'", lambda: "AKIA" + "".join(rng.choice("ABC123") for _ in range(rng.randint(10, 20))),
             lambda: hexes(rng.randint(8, 40)), lambda: "".join(rng.choice("ABCxyz0123/+") for _ in range(rng.randint(15, 50))), lambda: "é😀 wörter", lambda: "plain words", lambda: "deadbeefdeadbeefapi_key=secretsecret1"]
    return "".join(rng.choice(parts)() + rng.choice([" ", "\n", "", ","]) for _ in range(n))


def test_spans_and_masks_equal_python(spark):
    rng = random.Random(8)
    texts = [None, "", *(made_up(rng, rng.randint(1, 40)) for _ in range(300)), made_up(rng, 3000)]
    table = spark.createDataFrame([(i, t, "kept", 5) for i, t in enumerate(texts)], "i int, text string, secrets string, base int").repartition(4)
    want = [by_hand(t) for t in texts]
    for r in secrets.find_secrets(table, "text", MODEL).collect():
        assert [tuple(s) for s in r["secrets"]] == want[r["i"]], texts[r["i"]]
    masked = secrets.mask_secrets(table, "text", MODEL)
    assert masked.columns == table.columns
    for r in masked.collect():
        assert r["text"] == masked_by_hand(texts[r["i"]], want[r["i"]]) and (r["secrets"], r["base"]) == ("kept", 5)


def test_a_long_text_of_digests_is_read_in_seconds(spark):
    digests = " ".join(f"{i:040x}" for i in range(100_000))  # made up
    table = spark.createDataFrame([(digests,)], "text string")
    row = secrets.find_secrets(table, "text", MODEL).select(F.size("secrets").alias("n"), F.element_at("secrets", -1)["end"].alias("end")).first()
    assert (row["n"], row["end"]) == (100_000, len(digests))
    assert secrets.mask_secrets(table, "text", MODEL).first()["text"] == " ".join(["[secret]"] * 100_000)
