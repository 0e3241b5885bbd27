"""Pack tokenized documents into training windows of near-equal length (Karmarkar-Karp).

Each task packs the documents it reads, so nothing is shuffled.  What fills a window alone is
cut off first; the rest of each document is cut into short pieces, which are balanced over the
windows of a block by multiway differencing: the two partial partitions with the largest
imbalance are merged again and again, the heavy windows of one with the light ones of the other.
If a window then exceeds the capacity, the block is balanced again over one window more.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.llm.tokens import encoder, tokenizer_path

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def balance(sizes: list[int], windows: int) -> list[list[int]]:
    """Positions of ``sizes`` dealt to ``windows`` groups with near-equal sums.

    Equal sizes are taken in their order; more windows than sizes leaves groups empty.
    """
    if not sizes:
        return [[] for _ in range(windows)]
    # a partial partition: its windows as (sum less the smallest sum, positions), heaviest first
    heap = [(-size, i, [(size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    order = len(sizes)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        a = a + [(0, [])] * (windows - len(a))
        kept = windows - len(b)
        merged = a[:kept] + [(x + y, p + q) for (x, p), (y, q) in zip(a[kept:], reversed(b))]
        merged.sort(key=lambda w: -w[0])
        least = merged[-1][0]
        if least:
            merged = [(x - least, p) for x, p in merged]
        while merged and merged[-1] == (0, []):
            merged.pop()
        heapq.heappush(heap, (-merged[0][0], order, merged))
        order += 1
    out = [p for _, p in heap[0][2]]
    return out + [[] for _ in range(windows - len(out))]


def fill(sizes: list[int], capacity: int) -> list[list[int]]:
    """``balance`` over the fewest windows, from the sum's share on, of which none exceeds ``capacity``."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        groups = balance(sizes, windows)
        if all(sum(sizes[i] for i in g) <= capacity for g in groups):
            return [g for g in groups if g]
        windows += 1


class _Packer:
    """Turns documents into rows of pieces, a block of windows at a time."""

    def __init__(self, capacity: int, piece: int, block: int, slack: int, task: int):
        self.capacity, self.piece = capacity, piece
        self.target = block * (capacity - slack)  # what a block holds before it is balanced
        self.sequence = task << 33
        self.held: list[tuple] = []
        self.size = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        n, at = len(ids), 0
        while n - at >= self.capacity:
            self._row((doc_id, at, self.capacity, zlib.crc32(ids[at : at + self.capacity]), n, ids[at : at + self.capacity]), 0)
            self.sequence += 1
            at += self.capacity
        while at < n:
            length = min(self.piece, n - at, self.target - self.size)
            self.held.append((doc_id, at, length, zlib.crc32(ids[at : at + length]), n, ids[at : at + length]))
            at += length
            self.size += length
            if self.size == self.target:
                self.flush()

    def _row(self, piece: tuple, offset: int) -> None:
        self.rows.append((*piece[:5], self.sequence, offset, piece[5]))

    def flush(self) -> None:
        for group in fill([p[2] for p in self.held], self.capacity) if self.held else []:
            offset = 0
            for i in sorted(group):
                self._row(self.held[i], offset)
                offset += self.held[i][2]
            self.sequence += 1
        self.held, self.size = [], 0

    def take(self, with_ids: bool) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [[]] * 8
        self.rows = []
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        arrays = [pa.array(c, pa.int64()) for c in columns[:7]]
        if with_ids:
            names, arrays = [*names, "ids"], [*arrays, pa.array(list(columns[7]), pa.list_(pa.int32()))]
        return pa.RecordBatch.from_arrays(arrays, names)


def pack(
    docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 2048, piece: int = 512, block: int = 64,
    slack: int = 4, id_column: str = "doc_id", text_column: str = "text", with_ids: bool = True,
) -> DataFrame:
    """One row for each piece of a document: where it begins in the document and in its window.

    ``ids`` holds the piece's token ids (left out unless ``with_ids``), ``ids_crc32`` their
    checksum as little-endian unsigned 32-bit numbers.  Every document ends with ``end_id``, so a
    null or empty text is one piece of that id.  Repeated rows and null ids are packed like any
    other row, an empty table gives no rows, and other columns are ignored.  ``slack`` is the
    room left in each window of a block of ``block`` windows for what the balance leaves uneven.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, encode = _Packer(capacity, piece, block, slack, TaskContext.get().partitionId()), encoder(tokenizer).encode
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for low, ids, counts in encode(batch.column(1)):
                at = 0
                for i, n in enumerate(counts.tolist()):
                    packer.add(doc_ids[low + i], np.append(ids[at : at + n], np.uint32(end_id)))
                    at += n
                yield packer.take(with_ids)
        packer.flush()
        yield packer.take(with_ids)

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, PIECES + (", ids array<int>" if with_ids else ""))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in windows of 2,048 tokens: each piece's place, length and checksum."""
    return pack(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_path(), with_ids=False)
