"""Find benchmark items inside documents: size-partitioned MinHash containment search.

An item of a few dozen words has next to no Jaccard similarity with a long document, so the
items are partitioned by size, and each partition compares its items with windows of text about
as long as they are.  The smallest hash of a window's shingles equals the item's with a
probability of their Jaccard similarity, for each of ``hashes`` hash functions; one match makes
a candidate, whose shingles are then looked up in the whole document, exactly.  Items of so few
shingles that this could miss them are looked up by each shingle instead, those shorter than a
shingle by all their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.llm.words import LETTERS_DIGITS, read_words, shingles

SHORTEST = 16  #: shingles in the blocks that windows are made of
FEW = 8  #: items with fewer shingles are looked up by each of them


class Lookup:
    """Which items have a shingle; an item can be listed under several."""

    def __init__(self, shingles: np.ndarray, items: np.ndarray):
        order = np.argsort(shingles, kind="stable")
        self.shingles, self.items = shingles[order], items[order]
        self.seen = np.zeros(1 << 16, dtype=bool)
        self.seen[(shingles >> np.uint64(48)).astype(np.int64)] = True

    def find(self, values: np.ndarray) -> Iterator[tuple[int, int]]:
        """Position in ``values`` and item, for each shingle that an item has."""
        hits = np.flatnonzero(self.seen[(values >> np.uint64(48)).astype(np.int64)])
        low, high = np.searchsorted(self.shingles, values[hits], "left"), np.searchsorted(self.shingles, values[hits], "right")
        for hit, a, b in zip(hits[high > low].tolist(), low[high > low].tolist(), high[high > low].tolist()):
            for item in self.items[a:b].tolist():
                yield hit, item


class ItemIndex:
    """MinHash values of the items, by size class: class ``c`` has up to ``SHORTEST << c`` shingles."""

    def __init__(self, items: list[tuple[int, str]], size: int, share: float, hashes: int):
        self.size, self.share = size, share
        rng = np.random.default_rng(7)
        self.factors = rng.integers(1, 1 << 63, hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.ids, self.sets = [], []
        brief: dict[int, list] = {}
        at = 0
        for w in read_words(pa.array([t for _, t in items], pa.string()), LETTERS_DIGITS, lower=True):
            hashes = w.hashes()
            for first, n in zip(w.first, w.counts()):
                if n:
                    own, _ = shingles(hashes[first : first + n], np.array([0, n]), min(size, int(n)), short_as_one=False)
                    if n < size:
                        brief.setdefault(int(n), []).append((own[0], items[at][0]))
                    else:
                        self.ids.append(items[at][0])
                        self.sets.append(np.unique(own))
                at += 1
        self.brief = {n: Lookup(np.array([h for h, _ in found]), np.array([i for _, i in found])) for n, found in brief.items()}
        few = [i for i, s in enumerate(self.sets) if len(s) < FEW]
        self.few = Lookup(np.concatenate([self.sets[i] for i in few]), np.repeat(few, [len(self.sets[i]) for i in few])) if few else None
        classes = [-1 if len(s) < FEW else max(0, int(np.ceil(np.log2(len(s) / SHORTEST)))) for s in self.sets]
        self.classes = {}
        for c in sorted(set(classes) - {-1}):
            members = np.array([i for i, k in enumerate(classes) if k == c])
            self.classes[c] = []
            for f in self.factors:
                least = np.array([(self.sets[i] * f).min() for i in members])
                order = np.argsort(least, kind="stable")
                seen = np.zeros(1 << 16, dtype=bool)
                seen[(least >> np.uint64(48)).astype(np.int64)] = True
                self.classes[c].append((least[order], members[order], seen))

    def candidates(self, values: np.ndarray, begins: np.ndarray) -> set[tuple[int, int]]:
        """(text, item) wherever a window of the text and the item share a smallest hash."""
        counts = np.diff(begins)
        texts = np.flatnonzero(counts)
        if not len(texts) or not self.classes:
            return set()
        blocks = -(-counts[texts] // SHORTEST)
        text = np.repeat(texts, blocks)
        inside = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        starts = np.repeat(begins[texts], blocks) + inside * SHORTEST
        found = set()
        for k, factor in enumerate(self.factors):
            least = np.minimum.reduceat(values * factor, starts)
            span = 1
            for c in range(max(self.classes) + 1):
                # windows of 2^(c+1) blocks, one at each block: some window holds the whole item but for one block's edge
                ahead = np.minimum(np.arange(len(least)) + span, len(least) - 1)
                least = np.where(text[ahead] == text, np.minimum(least, least[ahead]), least)
                span *= 2
                if c not in self.classes:
                    continue
                own, members, seen = self.classes[c][k]
                hits = np.flatnonzero(seen[(least >> np.uint64(48)).astype(np.int64)])
                low, high = np.searchsorted(own, least[hits], "left"), np.searchsorted(own, least[hits], "right")
                for h, a, b in zip(hits[high > low], low[high > low], high[high > low]):
                    found.update((int(text[h]), int(members[i])) for i in range(a, b))
        return found

    def search(self, texts: pa.Array) -> pa.Array:
        """For each text the items of which it holds at least the share asked for, with that share."""
        rows = []
        for w in read_words(texts, LETTERS_DIGITS, lower=True):
            hashes = w.hashes()
            values, begins = shingles(hashes, w.first, self.size, short_as_one=False)
            held: dict[int, list] = {}
            found = self.candidates(values, begins)
            if self.few:
                found |= {(int(np.searchsorted(begins, at, "right")) - 1, item) for at, item in self.few.find(values)}
            for text, item in sorted(found):
                share = float(np.isin(self.sets[item], values[begins[text] : begins[text + 1]]).mean())
                if share >= self.share:
                    held.setdefault(text, []).append({"item": self.ids[item], "share": share})
            for n, lookup in self.brief.items():
                whole, starts = shingles(hashes, w.first, n, short_as_one=False)
                for text, item in sorted({(int(np.searchsorted(starts, at, "right")) - 1, item) for at, item in lookup.find(whole)}):
                    held.setdefault(text, []).append({"item": item, "share": 1.0})
            rows += [held.get(i, []) for i in range(len(begins) - 1)]
        return pa.array(rows, pa.list_(pa.struct([("item", pa.int64()), ("share", pa.float64())])))


def held_items(text: Column, items: DataFrame, id_column: str = "item_id", text_column: str = "text",
               size: int = 5, share: float = 0.8, hashes: int = 64, most_items: int = 50_000) -> list[Column]:
    """Columns of ``array<struct<item, share>>``: the items of which a text holds at least ``share``.

    The share is that of the item's distinct shingles of ``size`` words (lower-case letters and
    digits) that the text has; an item with fewer words is held where they stand in a row, so leave
    out of the table what is too common to tell anything.  Null and empty texts hold nothing and,
    as items, are never found; items repeated in the table are reported as often.  Each column covers up to
    ``most_items`` items, which bounds what a task holds; together they cover them all.
    """
    index_rows = items.select(F.col(id_column).cast("long"), F.col(text_column)).where(F.col(text_column).isNotNull())
    columns, block = [], []

    def add(rows: list) -> None:
        index = ItemIndex(rows, size, share, hashes)

        @F.arrow_udf("array<struct<item:long,share:double>>")
        def held(texts: pa.Array) -> pa.Array:
            return index.search(texts)

        columns.append(held(text))

    for row in index_rows.toLocalIterator():
        block.append((row[0], row[1]))
        if len(block) == most_items:
            add(block)
            block = []
    if block or not columns:
        add(block)
    return columns


def leaks(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """One row for each document and benchmark item that it holds: ``doc_id``, ``item_id``, ``share``."""
    columns = held_items(F.col("text"), items, **options)
    found = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).select("doc_id", F.concat(*columns).alias("held"))
    return found.select("doc_id", F.explode("held").alias("held")).select("doc_id", F.col("held.item").alias("item_id"), "held.share")


def without_leaks(docs: DataFrame, items: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item; rows and columns are else unchanged."""
    for held in held_items(F.col(text_column), items, **options):
        docs = docs.where(F.size(held) == 0)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, over all documents."""
    return leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
