"""Licence notices and identifier tags in texts.

An Aho-Corasick automaton over word numbers finds notice phrases and identifier tags, whatever
stands between their words.  The expression after a tag (``MIT OR (Apache-2.0 AND BSD-3-Clause)``)
is turned into postfix order by the shunting-yard method and evaluated: it gives its licences as
labels, and whether the reader can choose to use the text under permissive terms alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.llm.words import LETTERS_DIGITS, Words, read_words

#: Notices that every scan reports: phrase and label.
BASE_NOTICES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Further notices, whose labels are added.
MORE_NOTICES = {
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
#: Labels whose texts may be used with little more than attribution.
PERMISSIVE = {"mit", "apache-2", "apache-2.0", "bsd", "bsd-2-clause", "bsd-3-clause", "isc", "zlib", "unlicense", "cc0-1.0", "cc-by", "cc-by-4.0", "public-domain"}

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_ITEM = re.compile(rb"[()]|[A-Za-z0-9.+-][A-Za-z0-9.+:-]*|\n")
SCHEMA = "struct<n_words:long,n_base:long,first_word:long,last_word:long,base_labels:array<string>,labels:array<string>,score:double>"


def _items(text: bytes, start: int, end: int) -> Iterator[str]:
    """Licences, operators and brackets from ``start`` to the end of the line."""
    for found in _ITEM.finditer(text, start, end):
        if found[0] == b"\n":
            return
        yield found[0].decode()


def evaluate(expression: str) -> tuple[set[str], bool] | None:
    """Labels of a licence expression, and whether permissive terms suffice; null if it is malformed.

    ``with`` binds an exception to its licence and doesn't change what the licence asks for.  An
    expression ends where two licences follow each other without an operator, or with the line.
    """
    text = expression.encode()
    return _evaluate(_items(text, 0, len(text)))


def _evaluate(items: Iterator[str]) -> tuple[set[str], bool] | None:
    output: list[str] = []
    operators: list[str] = []
    operand = False  # whether the last item ends an operand
    for item in items:
        word = item.lower()
        if word in _PRECEDENCE:
            if not operand:
                return None
            while operators and operators[-1] != "(" and _PRECEDENCE[operators[-1]] >= _PRECEDENCE[word]:
                output.append(operators.pop())
            operators.append(word)
            operand = False
        elif item == ")":
            if not operand or "(" not in operators:
                break
            while operators[-1] != "(":
                output.append(operators.pop())
            operators.pop()
        elif operand:
            break
        elif item == "(":
            operators.append(item)
        else:
            output.append(word.rstrip(".:"))
            operand = True
    if not operand or "(" in operators:
        return None
    values: list[tuple[set[str], bool]] = []
    for item in output + operators[::-1]:
        if item not in _PRECEDENCE:
            values.append(({item}, item in PERMISSIVE))
            continue
        (right, free_right), (left, free_left) = values.pop(), values.pop()
        free = {"or": free_left or free_right, "and": free_left and free_right, "with": free_left}[item]
        values.append((left if item == "with" else left | right, free))
    return values[0]


class NoticeScanner:
    """Finds the phrases as runs of words; built once in each task."""

    def __init__(self, base: dict[str, str], more: dict[str, str]):
        import ahocorasick

        phrases = {**{p: (True, label) for p, label in base.items()}, **{p: (False, label) for p, label in more.items() if p not in base}, TAG: (False, None)}
        known = sorted({w for p in phrases for w in p.split()})
        hashes = next(read_words(pa.array([" ".join(known)]), LETTERS_DIGITS)).hashes()
        order = np.argsort(hashes)
        self.hashes, self.numbers = hashes[order], order + 1
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for phrase, (is_base, label) in phrases.items():
            words = phrase.split()
            self.automaton.add_word(tuple(known.index(w) + 1 for w in words), (len(words), is_base, label))
        self.automaton.make_automaton()
        self.shortest = min(len(p.split()) for p in phrases)

    def found(self, w: Words) -> dict[int, list[tuple[int, int, bool, str | None]]]:
        """By text: first word, number of words, whether it is a base notice, and label (null: a tag)."""
        hashes = w.hashes()
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        numbers = np.where(self.hashes[at] == hashes, self.numbers[at], 0)
        # runs of known words that are long enough; all other words end any phrase
        known = np.concatenate([[0], numbers > 0, [0]])
        begin, end = np.flatnonzero(np.diff(known) == 1), np.flatnonzero(np.diff(known) == -1)
        out: dict[int, list] = {}
        for a, b in zip(begin[end - begin >= self.shortest].tolist(), end[end - begin >= self.shortest].tolist()):
            for last, (size, is_base, label) in self.automaton.iter(tuple(numbers[a:b].tolist())):
                first = a + last - size + 1
                text = int(np.searchsorted(w.first, first, "right")) - 1
                if first + size <= w.first[text + 1]:  # not across two texts
                    out.setdefault(text, []).append((first - int(w.first[text]), size, is_base, label))
        return out

    def scan(self, texts: pa.Array) -> list[dict]:
        rows = []
        for w in read_words(texts, LETTERS_DIGITS, lower=True):
            found, body = self.found(w), b""
            for text, n_words in enumerate(w.counts().tolist()):
                notices = found.get(text, ())
                base = [n for n in notices if n[2]]
                labels, score = {n[3] for n in notices if n[3]}, 0.0
                if notices:
                    score = 1.0 if labels <= PERMISSIVE else 0.0
                for first, size, _, label in notices:
                    if label is None:
                        body = body or w.data.tobytes()
                        if result := _evaluate(_items(body, int(w.end[w.first[text] + first + size - 1]), int(w.bounds[text + 1]))):
                            labels |= result[0]
                            score = float(result[1])
                rows.append({
                    "n_words": n_words, "n_base": len(base), "first_word": min((n[0] for n in base), default=None), "last_word": max((n[0] for n in base), default=None),
                    "base_labels": sorted({n[3] for n in base}), "labels": sorted(labels), "score": score if labels else 0.5,
                })
        return rows


def license_notices(text: Column, base: dict[str, str] = BASE_NOTICES, more: dict[str, str] = MORE_NOTICES) -> Column:
    """What a text says about its licence.

    ``n_base`` counts the places of base notices, ``first_word`` and ``last_word`` are the first
    words of the first and last one (null without any).  ``labels`` adds those of further notices
    and of identifier tags.  ``score`` tells whether permissive terms suffice: 1 yes, 0 no, 0.5
    without any notice; a tag's expression outweighs notices.  A null text counts as empty.
    """
    scanners: list[NoticeScanner] = []

    @F.arrow_udf(SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        if not scanners:
            scanners.append(NoticeScanner(base, more))
        names = ["n_words", "n_base", "first_word", "last_word"]
        kinds = [(n, pa.int64()) for n in names] + [("base_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("score", pa.float64())]
        return pa.array(scanners[0].scan(texts), pa.struct(kinds))

    return scan(text)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", license_notices(F.col("text")).alias("found"))
    joined = [F.concat_ws(",", f"found.{c}").alias(c) for c in ("base_labels", "labels")]
    return docs.select("doc_id", "found.n_words", "found.n_base", "found.first_word", "found.last_word", *joined, "found.score")
