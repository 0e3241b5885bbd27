"""Runs of words that repeat with a period, as stuck generators and broken scrapers leave them.

The search builds a dictionary of basic factors: for each length 1, 2, 4, ... every stretch of so
many words gets a name, equal stretches the same one.  Occurrences of a factor that lie within
twice its length form an arithmetic progression, whose step is a period.  Places that follow each
other and have their next occurrence at the same distance are one run, which no neighbouring word
extends.  A period belongs to the shortest factor that is no shorter, so each run is found once.

A factor can only occur again where its first half does, so few places are left after the first
lengths, and memory grows with the number of words alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lumen.llm.words import BLANK_SEPARATED, Words, kept_texts, list_array, mix, read_words

SCHEMA = "struct<n_words:long,runs:array<struct<start:long,length:long,period:long>>,collapsed:string>"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _stretches(at: np.ndarray, gap: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and period of each row of neighbouring places with one gap."""
    order = np.argsort(at)
    at, gap = at[order], gap[order]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(gap) != 0)])) if len(at) else at
    last = np.append(new[1:], len(at))[: len(new)] - 1
    return at[new], at[last] - at[new] + size + gap[new], gap[new]


def find_runs(words: Words, repeats: int, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word (of all texts), number of words and smallest period of each run, by first word, then period."""
    names, n = words.hashes(), words.counts()
    end, longest = np.repeat(words.first[1:], n), np.repeat(n // repeats, n)  # longest period that repeats so often
    at, size = np.flatnonzero(longest), 1
    found = [(np.zeros(0, np.int64),) * 3]
    while len(at):
        order = at[np.argsort(names[at], kind="stable")]
        here, gap = order[:-1], np.diff(order)
        again = (names[here] == names[order[1:]]) & (gap <= longest[here]) & (here + gap < end[here])
        here, gap = here[again], gap[again]
        whole = (gap + size <= 2 * size) & (gap > size // 2)  # shorter periods were found with shorter factors
        found.append(_stretches(here[whole], gap[whole], size))
        alive = np.zeros(len(names) + size, dtype=bool)
        alive[here] = alive[here + gap] = True
        at = np.flatnonzero(alive[: len(names)])
        at = at[(at + 2 * size <= end[at]) & (longest[at] > size) & alive[at + size]]
        names[at] = mix(names[at] * _FACTOR + names[np.minimum(at + size, len(names) - 1)])
        size *= 2
    start, length, period = (np.concatenate(x) for x in zip(*found))
    kept = length >= np.maximum(shortest, repeats * period)
    order = np.lexsort((period[kept], start[kept]))
    return start[kept][order], length[kept][order], period[kept][order]


def repetition(text: Column, repeats: int = 4, shortest: int = 6) -> Column:
    """Number of words, runs and ``collapsed`` text of each text.

    A run is a stretch of ``shortest`` words or more that repeats its first ``period`` words at
    least ``repeats`` times (3 or more; the last time may break off anywhere), can't be extended and
    has no smaller period.  Runs can overlap; they come by ``start`` (words from 0), then period.
    In ``collapsed`` only the first period of each run is left, with one blank between words,
    which are separated by blanks and control blanks.  A null text counts as empty.
    """
    if repeats < 3:
        raise ValueError("only runs that repeat their period three times or more are found")

    @F.arrow_udf(SCHEMA)
    def search(texts: pa.Array) -> pa.Array:
        parts = []
        for w in read_words(texts, BLANK_SEPARATED):
            start, length, period = find_runs(w, repeats, shortest)
            change = np.zeros(len(w.start) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            text = np.searchsorted(w.first, start, "right") - 1
            fields = [pa.array(x, pa.int64()) for x in (start - w.first[text], length, period)]
            lists = list_array(np.arange(len(text)), np.bincount(text, minlength=w.high - w.low), pa.int64())
            runs = pa.ListArray.from_arrays(lists.offsets, pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            collapsed = pa.array(kept_texts(w, np.cumsum(change)[:-1] == 0), pa.binary()).cast(pa.string())
            parts.append(pa.StructArray.from_arrays([pa.array(w.counts(), pa.int64()), runs, collapsed], ["n_words", "runs", "collapsed"]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("n_words", pa.int64()), ("runs", pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))), ("collapsed", pa.string())]))

    return search(text)
