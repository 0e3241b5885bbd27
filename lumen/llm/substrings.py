"""Remove passages that an earlier document has: every window of 50 words is compared, exactly.

A window's anchor is the smallest hash of its 16-word parts, so equal windows have equal anchors,
and neighbouring windows mostly share theirs.  Windows of one anchor that follow each other make a
segment.  Only segments whose anchor occurs in several documents can repeat anything:

* a segment that an earlier document has in full is repeated;
* all others are dealt to shards by anchor, where an FM-index of the anchor's segments finds the
  stretches that they share with earlier documents;
* an anchor with too many words for one index has its windows grouped by hash instead, so that no
  task holds all its segments.

A shard holds each distinct segment once, however many documents have it, for the first of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.llm.fm_index import FMIndex
from lumen.llm.tables import MOST_BROADCAST, saved
from lumen.llm.words import BLANK_SEPARATED, list_array, mix, read_words, shingles
from lumen.session import work_dir

ANCHOR_WORDS = 16
SHARD_WORDS = 500_000  #: words in one index; windows of an anchor with more are grouped by hash


def _segments(w, hashes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Text, first word (in its text), number of words, anchor and content hash of each segment."""
    parts, begins = shingles(hashes, w.first, ANCHOR_WORDS, short_as_one=False)
    inside = window - ANCHOR_WORDS + 1
    if len(parts) < inside:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    text = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    start = np.flatnonzero(text[: len(parts) - inside + 1] == text[inside - 1 :])
    anchor = start + np.lib.stride_tricks.sliding_window_view(parts, inside)[start].argmin(axis=1)
    first = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(text[start]) != 0)])) if len(start) else start
    size = np.diff(np.append(first, len(start))) + window - 1
    text, anchor, start = text[start[first]], anchor[first], start[first]
    word = start - begins[text]
    # a content hash from sums of the words' hashes, each times a power for its place
    power = np.cumprod(np.full(len(hashes) + 1, 0x9E3779B97F4A7C15, np.uint64))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes) * power[:-1])])
    at = w.first[text] + word
    inverse = np.cumprod(np.full(len(hashes) + 1, pow(0x9E3779B97F4A7C15, -1, 1 << 64), np.uint64))
    return text, word, size, parts[anchor], mix((sums[at + size] - sums[at]) * inverse[at] + size.astype(np.uint64))


def _described(docs: DataFrame, window: int) -> DataFrame:
    """Each text's number of words, a 128-bit key of their sequence, and its segments."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in read_words(batch.column(2), BLANK_SEPARATED):
                hashes = w.hashes()
                n = w.counts()
                place = np.arange(len(hashes)) - np.repeat(w.first[:-1], n)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes * np.uint64(2 * k + 1) + place.astype(np.uint64)))]) for k in (1, 2)]
                keys = [pa.array((s[w.first[1:]] - s[w.first[:-1]]).view(np.int64)) for s in sums]
                text, word, size, anchor, content = _segments(w, hashes, window)
                lists = list_array(np.arange(len(text)), np.bincount(text, minlength=len(n)), pa.int64())
                fields = [anchor.view(np.int64), content.view(np.int64), word.astype(np.int32), size.astype(np.int32)]
                values = pa.StructArray.from_arrays([pa.array(f) for f in fields], ["anchor", "content", "word", "size"])
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(w.low, len(n)) for i in (0, 1)), pa.array(n, pa.int64()), *keys, pa.ListArray.from_arrays(lists.offsets, values)],
                    ["doc_id", "text_key", "n_words", "key_1", "key_2", "segments"],
                )

    return docs.mapInArrow(run, "doc_id long, text_key long, n_words long, key_1 long, key_2 long, segments array<struct<anchor:long,content:long,word:int,size:int>>")


def _with_words(texts: DataFrame) -> DataFrame:
    """The wanted segments of each text, with the hashes of their words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column(3)
            ends, parts = wanted.offsets.to_numpy(), wanted.values
            anchor, content, word, size = (parts.field(i).to_numpy() for i in range(4))
            for w in read_words(batch.column(2), BLANK_SEPARATED):
                hashes = w.hashes().view(np.int64)
                low, high = ends[w.low], ends[w.high]
                text = np.repeat(np.arange(w.high - w.low), np.diff(ends[w.low : w.high + 1]))
                n = size[low:high].astype(np.int64)
                at = np.repeat(w.first[text] + word[low:high] - np.cumsum(n) + n, n) + np.arange(n.sum())
                owner = batch.column(0).take(pa.array(text + w.low))
                yield pa.RecordBatch.from_arrays([pa.array(anchor[low:high]), owner, pa.array(content[low:high]), list_array(hashes[at], n, pa.int64())], ["anchor", "owner", "content", "words"])

    return texts.mapInArrow(run, "anchor long, owner long, content long, words array<long>")


def _stretches(segments: DataFrame, window: int) -> DataFrame:
    """What each segment shares with documents before its ``owner``: first word and end, within the segment."""

    def search(rows: list[tuple], indexes: list[FMIndex]) -> Iterator[pa.RecordBatch]:
        anchor, owner, content = (np.array([r[i] for r in rows]) for i in range(3))
        for index in indexes:
            which, start, end = index.repeats([r[3] for r in rows], owner, window)
            columns = [anchor[which], content[which], owner[which], start.astype(np.int32), end.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "content", "owner", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size, last, earlier = 0, None, []  # earlier: indexes of the anchor that `rows` begin with
        for batch in batches:
            ends, words = batch.column(3).offsets.to_numpy(), batch.column(3).values.to_numpy().view(np.uint64)
            for i, row in enumerate(zip(*(c.to_pylist() for c in batch.columns[:3]))):
                if size >= SHARD_WORDS:
                    index = FMIndex([r[3] for r in rows], np.array([r[1] for r in rows]))
                    yield from search(rows, [index, *earlier])
                    # rows come by rising id, so only later rows can repeat what is indexed
                    earlier = ([*earlier, index] if rows[0][0] == last else [index]) if row[0] == last else []
                    rows, size = [], 0
                rows.append((*row, words[ends[i] : ends[i + 1]].copy()))
                size += int(ends[i + 1] - ends[i])
                last = row[0]
        if rows:
            yield from search(rows, [FMIndex([r[3] for r in rows], np.array([r[1] for r in rows])), *earlier])

    dealt = segments.repartition("anchor").sortWithinPartitions("anchor", "owner")
    return dealt.mapInArrow(run, "anchor long, content long, owner long, start int, end int")


def _windows(segments: DataFrame, window: int) -> DataFrame:
    """A row for each window of each segment: its first word and a hash of its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            ends = lists.offsets.to_numpy().astype(np.int64)
            words = lists.values.to_numpy().view(np.uint64)[ends[0] : ends[-1]]
            values, begins = shingles(words, ends - ends[0], window, short_as_one=False)
            which = np.repeat(np.arange(len(batch)), np.diff(begins))
            start = (np.arange(len(values)) - begins[which]).astype(np.int32)
            columns = [*(batch.column(i).take(pa.array(which)) for i in (0, 2, 1)), pa.array(start), pa.array(values.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "content", "owner", "start", "hash"])

    return segments.mapInArrow(run, "anchor long, content long, owner long, start int, hash long")


def _repeated_windows(segments: DataFrame, window: int, folder: str) -> DataFrame:
    """As ``_stretches``, a row for each window, for anchors of any number of segments."""
    windows = saved(_windows(segments, window), f"{folder}/windows")
    ends = F.min("owner").alias("low"), F.max("owner").alias("high")
    first = saved(windows.groupBy("anchor", "hash").agg(*ends).where("low < high").drop("high"), f"{folder}/first-windows")
    again = _joined(windows, first, first.count(), ["anchor", "hash"]).where("owner > low")
    return again.select("anchor", "content", "owner", "start", (F.col("start") + window).alias("end"))


def _by_text(intervals: DataFrame) -> DataFrame:
    """All intervals of a text in one row, with overlapping ones merged."""

    @F.arrow_udf("array<struct<start:long,end:long>>")
    def merged(lists: pa.Array) -> pa.Array:
        out = []
        for spans in lists.to_pylist():
            spans = sorted((s["start"], s["end"]) for s in spans)
            kept = [list(spans[0])]
            for start, end in spans[1:]:
                if start <= kept[-1][1]:
                    kept[-1][1] = max(kept[-1][1], end)
                else:
                    kept.append([start, end])
            out.append([{"start": s, "end": e} for s, e in kept])
        return pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))

    return intervals.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans")).select("doc_id", "text_key", merged("spans").alias("spans"))


def _joined(left: DataFrame, right: DataFrame, rows: int, on: list[str], how: str = "inner") -> DataFrame:
    return left.join(F.broadcast(right) if rows <= MOST_BROADCAST else right, on, how)


def repeated_spans(rows: DataFrame, window: int, folder: str) -> DataFrame:
    """Words of each text (``doc_id``, ``text_key``) in windows that an earlier document has, as ``spans``."""
    texts = saved(_described(rows.where("doc_id is not null"), window), f"{folder}/texts")
    keys = ["key_1", "key_2", "n_words"]
    long = texts.where(F.col("n_words") >= window)
    first = saved(long.groupBy(*keys).agg(F.min("doc_id").alias("first"), F.count("*").alias("texts")).where("texts > 1").drop("texts"), f"{folder}/copied")
    own = _joined(long, first, first.count(), keys, "left")
    copies = own.where("doc_id > first").select("doc_id", "text_key", F.lit(0).cast("long").alias("start"), F.col("n_words").alias("end"))

    # segments of texts that aren't whole copies; repeats within a text count once
    parts = own.where("first is null or doc_id = first").select("doc_id", "text_key", F.inline("segments"))
    where = F.struct("doc_id", "text_key", "word", "size")
    contents = parts.groupBy("anchor", "content").agg(F.min(where).alias("at"), F.max("doc_id").alias("last"))
    shared = contents.groupBy("anchor").agg(F.min("at.doc_id").alias("low"), F.max("last").alias("high"), F.count("*").alias("contents"), F.sum("at.size").alias("words")).where("low < high").select("anchor", "contents", "words")
    contents = saved(contents.join(shared, "anchor").select("anchor", "content", "at.*", "last", "contents", "words"), f"{folder}/contents")

    def read(partly: DataFrame, n: int) -> DataFrame:
        wanted = partly.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("anchor", "content", "word", "size")).alias("wanted"))
        return _with_words(_joined(rows, wanted, n, ["doc_id", "text_key"]))

    partly, large = contents.where("contents > 1"), F.col("words") > SHARD_WORDS
    n, n_large = partly.agg(F.count("*"), F.count_if(large)).first()
    found = _stretches(read(partly.where(~large), n - n_large), window)
    if n_large:
        found = found.union(_repeated_windows(read(partly.where(large), n_large), window, folder))
    whole = contents.where("doc_id < last").select("anchor", "content", F.col("doc_id").alias("owner"), F.lit(0).alias("start"), F.col("size").alias("end"))
    known = saved(whole.withColumn("later", F.lit(True)).union(found.withColumn("later", F.lit(False))), f"{folder}/known")
    again = _joined(parts, known, known.count(), ["anchor", "content"]).where("if(later, doc_id > owner, doc_id = owner)")
    again = again.select("doc_id", "text_key", *((F.col("word") + F.col(c)).cast("long").alias(c) for c in ("start", "end")))
    return saved(_by_text(copies.union(again)), f"{folder}/spans")


def without_repeats(docs: DataFrame, window: int = 50, id_column: str = "doc_id", text_column: str = "text", with_text: bool = True) -> DataFrame:
    """For each row ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and ``kept``: the words left, joined by blanks.

    A word is removed if it lies in ``window`` consecutive words that also stand in a document
    with a smaller id; all windows are judged on the texts as given.  Words are separated by
    blanks.  Null texts count as empty, texts with fewer words are kept, rows with equal ids never
    remove anything from each other, and rows with a null id are kept and remove nothing.
    ``kept`` is left out unless ``with_text``.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    spans = repeated_spans(rows, window, work_dir(docs.sparkSession, "repeats"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            ends = lists.offsets.to_numpy()
            start, end = (lists.values.field(i).to_numpy() for i in (0, 1))
            for w in read_words(batch.column(1), BLANK_SEPARATED):
                n = w.counts()
                change = np.zeros(len(w.start) + 1, np.int64)
                low, high = ends[w.low], ends[w.high]
                first = np.repeat(w.first[:-1], np.diff(ends[w.low : w.high + 1]))
                np.add.at(change, first + start[low:high], 1)
                np.add.at(change, first + end[low:high], -1)
                kept = np.cumsum(change)[:-1] == 0
                before = np.concatenate([[0], np.cumsum(kept)])
                # bytes of the kept words, each with one separator, which becomes a blank
                marks = np.zeros(len(w.data) + 1, np.int8)
                marks[w.start[kept]] += 1
                marks[np.minimum(w.end + 1, np.repeat(w.bounds[1:], n))[kept]] -= 1
                inside = np.cumsum(marks)[: len(w.data)] > 0
                data = np.where(BLANK_SEPARATED[w.data], w.data, np.uint8(0x20))
                chosen, sizes = data[inside].tobytes(), np.concatenate([[0], np.cumsum(inside)])[w.bounds]
                texts = [chosen[a:b].rstrip(b" ") for a, b in zip(sizes[:-1], sizes[1:])]
                left = before[w.first[1:]] - before[w.first[:-1]]
                columns = [batch.column(0).slice(w.low, len(n)), pa.array(n, pa.int64()), pa.array(n - left, pa.int64()), pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string())]
                names = ["doc_id", "n_words", "n_removed", "kept_sha256"]
                if with_text:
                    columns, names = [*columns, pa.array([t.decode("utf-8", "replace") for t in texts], pa.string())], [*names, "kept"]
                yield pa.RecordBatch.from_arrays(columns, names)

    joined = _joined(rows, spans, spans.count(), ["doc_id", "text_key"], "left")
    none = F.array().cast("array<struct<start:long,end:long>>")
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string" + (", kept string" if with_text else "")
    return joined.select("doc_id", "text", F.coalesce("spans", none).alias("spans")).mapInArrow(run, schema)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document keeps once passages of earlier documents are gone."""
    return without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"), with_text=False)
