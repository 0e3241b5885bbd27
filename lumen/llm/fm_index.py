"""Compressed full-text index over word numbers, searched backward for many texts at once."""

from __future__ import annotations

import numpy as np


def _suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of the ``depth`` words that begin there, by doubling."""
    rank, size = text.astype(np.int64), 1
    while size < depth:
        after = np.concatenate([rank[size:], np.zeros(min(size, len(rank)), np.int64)])[: len(rank)]
        _, rank = np.unique(rank * (int(rank.max()) + 1) + after, return_inverse=True)
        size *= 2
    return np.argsort(rank, kind="stable")


class FMIndex:
    """Passages with their documents' ids; patterns may have up to ``depth`` - 1 words.

    The Burrows-Wheeler transform lies in a wavelet tree of bit vectors, one for each binary digit
    of a word's number, with the counts of ones before every 64 bits.
    """

    def __init__(self, passages: list[np.ndarray], doc_ids: np.ndarray, depth: int = 128):
        self.sizes = np.fromiter(map(len, passages), np.int64, len(passages))
        self.vocabulary, numbers = np.unique(np.concatenate(passages), return_inverse=True)
        begins = np.cumsum(self.sizes + 1) - self.sizes - 1
        text = np.zeros(int(self.sizes.sum()) + len(passages), np.int64)  # 0 closes a passage
        passage = np.repeat(np.arange(len(passages)), self.sizes)
        text[np.arange(len(numbers)) + passage] = numbers + 1
        order = _suffixes(text, depth)
        self.length, self.before = len(text), np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels = []
        rest = text[order - 1]
        for digit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = (rest >> digit & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(-len(ones) % 64 + 64, bool)), bitorder="little").view(np.uint64)
            counted = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])[:-1]
            self.levels.append((digit, packed, counted, len(ones) - int(ones.sum())))
            rest = np.concatenate([rest[~ones], rest[ones]])
        symbols = np.arange(len(self.before) - 1)
        self.base = self._descend(symbols, np.zeros(len(symbols), np.int64))
        # smallest id in each run of 1, 2, 4, ... suffixes
        least = np.repeat(doc_ids, self.sizes + 1)[order]
        self.least, span = [least], 1
        while 2 * span <= len(least):
            self.least.append(np.minimum(self.least[-1][:-span], self.least[-1][span:]))
            span *= 2
        self.begins, self.text = begins, text

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for digit, packed, counted, zeros in self.levels:
            block, bit = at >> 6, (at & 63).astype(np.uint64)
            ones = counted[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << bit) - np.uint64(1)))
            at = np.where(symbol >> digit & 1, zeros + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that begin with ``symbol`` and go on as those from ``low`` to ``high``."""
        both = self._descend(np.concatenate([symbol, symbol]), np.concatenate([low, high]))
        start = self.before[symbol] - self.base[symbol]
        return start + both[: len(low)], start + both[len(low) :]

    def smallest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Smallest document id of the suffixes from ``low`` to ``high``; the largest number if there are none."""
        size = high - low
        out = np.full(len(low), np.iinfo(np.int64).max)
        level = np.frexp(np.maximum(size, 1).astype(float))[1] - 1
        for k in np.unique(level[size > 0]):
            i = np.flatnonzero((level == k) & (size > 0))
            out[i] = np.minimum(self.least[k][low[i]], self.least[k][high[i] - (1 << int(k))])
        return out

    def repeats(self, passages: list[np.ndarray], doc_ids: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Stretches of at least ``window`` words that the index has from a smaller document id.

        Returns each one's passage, first word and end; together they cover all such windows.
        Each turn of the loop reads one more word, backward, for every passage at work.  A search
        that fails at a word rules out all windows from there to its end.
        """
        sizes = np.fromiter(map(len, passages), np.int64, len(passages))
        begins = np.cumsum(sizes) - sizes
        words = np.concatenate(passages)
        place = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        symbols = np.where(self.vocabulary[place] == words, place + 1, 0)
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        lane = np.flatnonzero(sizes >= window)
        next_start = np.zeros(len(lane), np.int64)  # windows before it are decided
        known = sizes[lane] - window + 1  # windows from here on are decided
        end, limit = sizes[lane].copy(), np.zeros(len(lane), np.int64)
        at, low, high = end.copy(), np.zeros(len(lane), np.int64), np.full(len(lane), self.length)
        kind = np.zeros(len(lane), np.int8)  # 0: the whole passage, 1: one window, 2: a longer stretch
        while len(lane):
            symbol = symbols[begins[lane] + at - 1]
            new_low, new_high = self.extend(symbol, low, high)
            alive = (symbol > 0) & (self.smallest(new_low, new_high) < doc_ids[lane])
            low, high = new_low, new_high
            at = at - alive
            done = ~alive | (at == limit)
            if not done.any():
                continue
            i = np.flatnonzero(done)
            long = i[end[i] - at[i] >= window]
            found.append((lane[long], at[long], end[long]))
            whole, one, stretch = i[kind[i] == 0], i[kind[i] == 1], i[kind[i] == 2]
            known[whole] = np.minimum(known[whole], at[whole])
            met = alive[one]
            next_start[one] = np.where(met, next_start[one], at[one])  # the word before `at` failed
            next_start[stretch] = np.where(alive[stretch], end[stretch] - window + 1, next_start[stretch] + 1)
            # what each lane does next
            longer = np.zeros(len(lane), bool)
            longer[one[met]] = True
            more = next_start[i] < known[i]
            kind[i] = np.where(longer[i], 2, 1)
            limit[i] = next_start[i]
            end[i] = np.where(longer[i], np.maximum(next_start[i] + window + 1, known[i] - 1), next_start[i] + window)
            over = end[i] > sizes[lane[i]]
            at[i], low[i], high[i] = end[i], 0, self.length
            keep = np.ones(len(lane), bool)
            keep[i[~more | over]] = False
            lane, next_start, known, end, limit, at, low, high, kind = (x[keep] for x in (lane, next_start, known, end, limit, at, low, high, kind))
        return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
