"""Token ids of whole texts with a byte-level BPE file of the ``tokenizers`` library.

Byte-level BPE never merges across the point where white space follows other text, nor where a
punctuation mark follows a letter.  A text is cut at such points, and the ids of each distinct piece are looked up in a table of fixed size
or else asked of the tokenizer.  The ids equal those of encoding the whole text at once, with the
ids of special tokens where their strings stand in a text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from lumen.llm.words import Words, read_words

#: Slots of the table of known pieces, which a newer piece may take over (about 50 MB).
SLOTS_BITS = 22
#: The known pieces' ids are forgotten together when there are so many.
KEPT_IDS = 20_000_000
#: Byte-level vocabularies write a byte that has no printable character as 256 plus its rank among those.
_BYTE_NAMES = {b: 256 + i for i, b in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}
#: A slice has a piece for every few bytes, and several arrays with a number for each piece.
SLICE_BYTES = 1 << 18
_ANY = np.ones(256, dtype=bool)
_LETTER, _MARK = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_MARK[[b for b in range(0x21, 0x7F) if not chr(b).isalnum() and b != ord("'")]] = True  # an apostrophe may join letters


def _pieces(w: Words, special: re.Pattern | None) -> Words:
    """``w`` with pieces for words: cut before blanks and line ends that follow other text, and between letter and mark.

    What ``special`` matches is a piece of its own.
    """
    data = w.data
    blank = (data == 0x20) | (data == 0x0A)
    cut = blank.copy()
    cut[1:] &= ~(blank | ((data >= 0x09) & (data <= 0x0D)))[:-1]
    at = np.flatnonzero(cut)
    # white space beyond ASCII begins with one of these bytes; what it begins is left uncut
    odd = (data[at - 1] >= 0x80) & ((data[at - 2] == 0xC2) | ((data[at - 3] >= 0xE1) & (data[at - 3] <= 0xE3)))
    cut = np.zeros(len(data), dtype=bool)
    cut[1:] = _MARK[data[1:]] & _LETTER[data[:-1]]
    cut[at[~odd]] = True
    for found in special.finditer(data.tobytes()) if special else ():
        if found.end() <= w.bounds[np.searchsorted(w.bounds, found.start(), "right")]:  # not across two texts
            cut[found.start() : found.end()] = False
            cut[found.start()] = True
            if found.end() < len(cut):
                cut[found.end()] = True
    cut[w.bounds[:-1][np.diff(w.bounds) > 0]] = True
    start = np.flatnonzero(cut)
    return Words(w.low, w.high, data, start, np.append(start[1:], len(data)), np.searchsorted(start, w.bounds), w.bounds)


class TextEncoder:
    """Encodes columns of texts."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = sorted((t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile(b"|".join(map(re.escape, added))) if added else None
        self.marks = {c: self.tokenizer.encode(c, add_special_tokens=False).ids for c in ("", ",", ".", "\n")}
        self._clear()

    def _clear(self) -> None:
        self.keys, self.slots = np.zeros(1 << SLOTS_BITS, np.uint64), np.zeros(1 << SLOTS_BITS, np.int32)
        self.ids, self.n_ids = np.zeros(1 << 20, np.uint32), 0
        self.ends, self.n = np.zeros(1 << 18, np.int64), 0  # of piece i: self.ends[i] to self.ends[i + 1]

    def _word(self, piece: str) -> list[int] | None:
        """Ids of a blank or line end, letters, and a comma or full stop (all but the letters may lack).

        The tokenizer need not search such a piece for its parts, which takes half of the time.
        """
        head = "\n" if piece[0] == "\n" else ""
        tail = piece[-1] if piece[-1] in ",." else ""
        word = piece[len(head) : len(piece) - len(tail)]
        if not word.removeprefix("" if head else " ").isalpha():
            return None
        name = word.encode().decode("latin-1").translate(_BYTE_NAMES)
        return [*self.marks[head], *(t.id for t in self.tokenizer.model.tokenize(name)), *self.marks[tail]]

    def _learn(self, pieces: list[str]) -> None:
        new = [self._word(p) for p in pieces]
        rest = [i for i, ids in enumerate(new) if ids is None]
        for i, x in zip(rest, self.tokenizer.encode_batch([pieces[i] for i in rest], add_special_tokens=False)):
            new[i] = x.ids
        ends = self.n_ids + np.cumsum(np.fromiter(map(len, new), np.int64, len(new)))
        while ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while self.n + len(new) >= len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        self.ids[self.n_ids : ends[-1]] = np.fromiter((i for x in new for i in x), np.uint32, int(ends[-1]) - self.n_ids)
        self.ends[self.n + 1 : self.n + 1 + len(new)] = ends
        self.n, self.n_ids = self.n + len(new), int(ends[-1])

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For slices of the column: first text's position, all ids in order (uint32), each text's number of ids."""
        for w in (_pieces(w, self.special) for w in read_words(texts, _ANY, slice_bytes=SLICE_BYTES)):
            if self.n_ids > KEPT_IDS:
                self._clear()
            keys = w.hashes() | np.uint64(1)
            slot = (keys >> np.uint64(64 - SLOTS_BITS)).astype(np.int64)
            codes = self.slots[slot].astype(np.int64)
            missed = np.flatnonzero(self.keys[slot] != keys)
            if len(missed):
                _, at, which = np.unique(keys[missed], return_index=True, return_inverse=True)
                at = missed[at]
                codes[missed] = self.n + which
                self.keys[slot[at]], self.slots[slot[at]] = keys[at], self.n + np.arange(len(at))
                self._learn([w.text(i) for i in at])
            begin, count = self.ends[codes], self.ends[codes + 1] - self.ends[codes]
            after = np.concatenate([[0], np.cumsum(count)])
            ids = self.ids[np.arange(after[-1]) + np.repeat(begin - after[:-1], count)]
            yield w.low, ids, np.diff(after[w.first])


def encoder(path: str) -> TextEncoder:
    """A new encoder for one task: kept longer, its tables would take memory from the worker's next tasks."""
    return TextEncoder(path)


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """The file ``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
