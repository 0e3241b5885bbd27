"""Long words, lines and tags, short items and special tokens: nothing in a text is left out."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lumen.llm import decontamination, license_scan, packing, toxicity
from lumen.llm.tokens import encoder, tokenizer_path


def test_special_tokens_get_the_ids_of_a_fresh_tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_path())
    special = "<|endoftext|>"
    texts = [special, f"a {special} b", f" {special}x", f"a\n{special}\n{special}b  ", "<|endof", "text|>", f"é{special}", None, f"end{special}."]
    rng = random.Random(1)
    texts += ["".join(rng.choice([special, "<|", "|>", " ", "\n", "word", "endoftext", "é"]) for _ in range(20)) for _ in range(200)]
    found = [x.tolist() for _, flat, n in encoder(tokenizer_path()).encode(pa.array(texts)) for x in np.split(flat, np.cumsum(n)[:-1])]
    assert found == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_workers_keep_no_token_tables_after_packing(spark, docs):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")

    def kept(batches):
        import gc

        for _ in batches:
            yield pa.RecordBatch.from_pydict({"n": [sum(type(x).__name__ == "TextEncoder" for x in gc.get_objects())]})

    assert packing.pack(docs, tokenizer_path()).count() > 0
    assert {r["n"] for r in docs.select("doc_id").mapInArrow(kept, "n long").collect()} == {0}


def test_short_items_are_found_wherever_they_stand(spark):
    rng = random.Random(3)
    words = lambda n: [f"{rng.choice('abcdefgh')}{rng.randrange(400)}" for _ in range(n)]
    items = [(i, " ".join(words(rng.randint(1, 14)))) for i in range(300)]
    docs = []
    for i in range(200):
        text = words(rng.randint(0, 300))
        text[rng.randint(0, len(text)) : 0] = rng.choice(items)[1].split()
        docs.append((i, " ".join(text)))
    parts = lambda t, n: {tuple(t.split()[k : k + n]) for k in range(len(t.split()) - n + 1)}
    want = set()
    for j, item in items:
        n = min(5, len(item.split()))
        own = parts(item, n)
        want |= {(i, j) for i, t in docs if len(own & parts(t, n)) >= 0.8 * len(own)}
    found = decontamination.leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == want and len(want) >= 200


def test_long_licence_expressions_are_read_to_the_end_of_the_line(spark):
    many = " AND ".join(["MIT", *(f"Licence-{i}" for i in range(2000)), "GPL-3.0"])
    row = spark.createDataFrame([(f"SPDX-License-Identifier:\t({many})\nOR MIT",)], "t string").select(license_scan.license_notices(F.col("t")).alias("f")).first()["f"]
    assert len(row["labels"]) == 2002 and "gpl-3.0" in row["labels"] and row["score"] == 0


def test_words_without_blanks_are_judged_to_their_end():
    # made-up characters stand for abuse, at the end of an unbroken run of text
    plain = "".join(chr(0x4E00 + i) for i in range(30))
    pieces = [w.text(i) for w in toxicity._read(pa.array([plain * 3, "", "x" * 100, "a b"])) for i in range(len(w.start))]
    assert "".join(pieces) == plain * 3 + "x" * 100 + "ab" and max(len(p.encode()) for p in pieces) <= toxicity.LONGEST_WORD
    assert all(re.fullmatch(r"[^�]+", p) for p in pieces)
