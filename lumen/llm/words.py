"""Words of Arrow text columns as numpy arrays: positions, 64-bit hashes and shingles.

A word is a maximal run of word bytes.  All separators used here are ASCII, so working on
UTF-8 bytes gives the same words as working on characters.  Texts are taken in slices of
about ``SLICE_BYTES``, which bounds the working memory of a task whatever the batch size;
null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20


def _table(separators: list[int]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[separators] = False
    return table


#: Words end at blanks and control blanks only: ``[^\x20\x09-\x0D]+``.
BLANK_SEPARATED = _table([0x20, *range(0x09, 0x0E)])
#: Words are ASCII letters, digits and everything beyond ASCII.
LETTERS_DIGITS = _table([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * _B
    x = (x ^ (x >> np.uint64(29))) * _A
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """Words of the texts ``low`` to ``high`` of a column."""

    low: int
    high: int
    data: np.ndarray  #: the texts' bytes, after lower-casing if asked for
    start: np.ndarray  #: first byte of each word
    end: np.ndarray  #: byte after each word
    first: np.ndarray  #: for each text the index of its first word; one more entry at the end
    bounds: np.ndarray  #: for each text its first byte; one more entry at the end

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, eight bytes at a time."""
        size = self.end - self.start
        eight = np.ndarray((len(self.data) + 1,), "<u8", np.concatenate([self.data, np.zeros(8, np.uint8)]), strides=(1,))
        out = size.astype(np.uint64) * _A
        todo, at = np.arange(len(size)), 0
        while len(todo):
            left = np.minimum(size[todo] - at, 8).astype(np.uint64)
            block = eight[self.start[todo] + at] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - left * np.uint64(8)))
            out[todo] = mix(out[todo] ^ block)
            at += 8
            todo = todo[size[todo] > at]
        return out

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text(self, word: int) -> str:
        return self.data[self.start[word] : self.end[word]].tobytes().decode("utf-8", "replace")


def read_words(texts: pa.Array, word_bytes: np.ndarray, lower: bool = False, slice_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """The words of a string column, a slice of texts at a time, in order and without gaps."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    body = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + slice_bytes, "right")) - 1)
        bounds = offsets[low : high + 1] - offsets[low]
        data = body[offsets[low] : offsets[high]]
        data = _LOWER[data] if lower else data
        inside = word_bytes[data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edge = bounds[(bounds > 0) & (bounds < len(data))]
        begins[edge] = inside[edge]
        ends[edge - 1] = inside[edge - 1]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        yield Words(low, high, data, start, end, np.searchsorted(start, bounds), bounds)
        low = high


def shingles(hashes: np.ndarray, first: np.ndarray, size: int, short_as_one: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words of one text, and for each text where its own begin.

    A text with fewer words gives one shingle of all its words if ``short_as_one``, else none.
    """
    counts = np.diff(first)
    number = np.maximum(counts - size + 1, 0)
    short = (counts > 0) & (counts < size)
    if short_as_one:
        number = number + short
    begins = np.concatenate([[0], np.cumsum(number)])
    total = max(0, len(hashes) - size + 1)
    rolled = np.zeros(total, np.uint64)
    for j in range(size if total else 0):
        rolled = rolled * _A + hashes[j : j + total]
    at = np.arange(begins[-1]) - np.repeat(begins[:-1], number) + np.repeat(first[:-1], number)
    if not short_as_one or not short.any():
        return mix(rolled[at]), begins
    out = np.zeros(len(at), np.uint64)
    whole = np.repeat(~short, number)
    out[whole] = mix(rolled[at[whole]])
    for text in np.flatnonzero(short):
        value = np.uint64(0)
        for h in hashes[first[text] : first[text + 1]]:
            value = np.uint64((int(value) * int(_A) + int(h) + 1) & 0xFFFFFFFFFFFFFFFF)
        out[begins[text]] = mix(np.array([value]))[0]
    return out, begins


def list_array(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A column of lists from all lists' values in order and each list's length."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def kept_texts(words: Words, kept: np.ndarray) -> list[bytes]:
    """The texts with the words marked in ``kept`` alone, with one blank between them."""
    marks = np.zeros(len(words.data) + 1, np.int8)  # of each kept word, with one separator after it
    marks[words.start[kept]] += 1
    marks[np.minimum(words.end + 1, np.repeat(words.bounds[1:], words.counts()))[kept]] -= 1
    inside = np.cumsum(marks[:-1], dtype=np.int8) > 0
    data = words.data.copy()
    blank = words.end[words.end < len(data)]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[words.bounds] = True
    data[blank[~edge[blank]]] = 0x20
    chosen, ends = data[inside].tobytes(), np.concatenate([[0], np.cumsum(inside)])[words.bounds]
    return [chosen[a:b].removesuffix(b" ") for a, b in zip(ends[:-1], ends[1:])]
