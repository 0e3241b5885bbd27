"""SpotSigs fingerprints: chains of content words that follow common words.

Common words run through all prose but are rare in navigation, tables and boilerplate, so the
chains after them say what a text tells.  A fingerprint is the set of a text's chains; two are
compared by Jaccard similarity, which the sets' lengths alone can rule out.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.llm.ranges import id_starts, range_of
from lumen.llm.tables import saved
from lumen.llm.words import LETTERS_DIGITS, mix, read_words
from lumen.session import work_dir

#: Common words of four languages: a chain begins after each of them and holds none.
COMMON = (
    "the a an is was are be and of to in on at by for it that with as from or this "
    "der die das ein ist und in den von zu mit auf le la les un est de et en des du que el los una es y del por"
).split()


def _hashes(words: list[str]) -> np.ndarray:
    return np.unique(next(read_words(pa.array([" ".join(words)]), LETTERS_DIGITS)).hashes())


def spot_sets(texts: pa.Array, chain: int = 2) -> list[np.ndarray]:
    """Each text's chains of ``chain`` content words after a common word, as sorted 32-bit numbers.

    A text that has words but no such chain gives its single words, a text without words (or
    null) an empty set.
    """
    common = _hashes(COMMON)
    sets: list[np.ndarray] = []
    for w in read_words(texts, LETTERS_DIGITS, lower=True):
        hashes = w.hashes()
        content = ~np.isin(hashes, common)
        before = np.concatenate([[0], np.cumsum(content)])  # content words before each word
        chains = hashes[content]
        at = np.flatnonzero(~content)
        text = np.searchsorted(w.first, at, "right") - 1
        whole = before[at] + chain <= before[w.first[text + 1]]
        at, text = before[at[whole]], text[whole]
        value = np.zeros(len(at), np.uint64)
        for i in range(chain):
            value = mix(value + chains[at + i])
        found = np.unique(text.astype(np.uint64) << np.uint64(32) | value >> np.uint64(32))
        bounds = np.searchsorted(found, np.arange(w.high - w.low + 1).astype(np.uint64) << np.uint64(32))
        numbers = found.astype(np.uint32)
        for i, (low, high) in enumerate(zip(bounds[:-1], bounds[1:])):
            own = hashes[w.first[i] : w.first[i + 1]]
            if low == high and len(own):
                sets.append(np.unique(mix(own) >> np.uint64(32)).astype(np.uint32))
            else:
                sets.append(numbers[low:high])
    return sets


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two sorted sets; 0 where their lengths show that it is under ``least``."""
    short, long = sorted((len(a), len(b)))
    if not long:
        return 1.0
    if short < least * long or not short:
        return 0.0
    both = np.concatenate([a, b])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return shared / (len(both) - shared)


def _text(spots: np.ndarray) -> str:
    return base64.b64encode(spots.astype("<u4").tobytes()).decode()


def fingerprint(text: Column) -> Column:
    """The text's set of chains as base64 of sorted 32-bit numbers; empty for a text without words."""

    @F.arrow_udf("string")
    def spots(texts: pa.Array) -> pa.Array:
        return pa.array([_text(s) for s in spot_sets(texts)], pa.string())

    return spots(text)


def length_parts(longest: int, percent: int) -> list[int]:
    """First set length of each partition; sets alike by ``percent`` lie in one or in neighbouring ones."""
    starts = [1]
    while starts[-1] <= longest:
        starts.append(starts[-1] * 100 // percent + 1)
    return starts


def near_duplicates(docs: DataFrame, percent: int = 60, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All pairs of ids ``a`` < ``b`` whose sets of chains have a ``likeness`` of at least ``percent`` / 100.

    Sets are partitioned by length.  Sets of the same or neighbouring partitions are compared if
    they share one of their rarest chains, so many that a similar set can't lack them all.  Texts
    without words and rows with a null id are in no pair; of texts with equal ids the most alike counts.
    """
    folder = work_dir(docs.sparkSession, "spots")

    @F.arrow_udf("array<long>")
    def spots(texts: pa.Array) -> pa.Array:
        return pa.array([s.astype(np.int64) for s in spot_sets(texts)], pa.list_(pa.int64()))

    sets = docs.select(F.col(id_column).cast("long").alias("id"), spots(text_column).alias("spots")).where("id is not null and size(spots) > 0")
    sets = saved(sets.distinct().select("id", F.xxhash64("spots").alias("key"), F.size("spots").alias("n"), "spots"), f"{folder}/sets")
    starts = length_parts(sets.agg(F.max("n")).first()[0] or 1, percent)
    part = F.size(F.filter(F.array(*map(F.lit, starts)), lambda s: s <= F.col("n")))

    chains = sets.select("id", "key", "n", F.explode("spots").alias("chain"))
    counts = chains.groupBy("chain").agg(F.count("*").alias("count"))
    ordered = chains.join(counts, "chain").groupBy("id", "key", "n").agg(F.array_sort(F.collect_list(F.struct("count", "chain"))).alias("chains"))
    may_lack = F.col("n") - F.ceil(F.col("n") * percent / 100 - 1e-9)
    first = ordered.select("id", "n", part.alias("part"), F.explode(F.slice("chains", 1, (may_lack + 1).cast("int"))).alias("c")).where("c.count > 1")
    first = saved(first.select("id", "n", "part", "c.chain"), f"{folder}/chains")

    short = first.select("chain", F.col("id").alias("x"), F.col("n").alias("n_x"), F.explode(F.array("part", F.col("part") + 1)).alias("part"))
    long = first.select("chain", F.col("id").alias("y"), F.col("n").alias("n_y"), "part")
    met = short.join(long, ["chain", "part"]).where(F.expr("x <> y and n_x <= n_y") & (F.col("n_x") * 100 >= F.col("n_y") * percent))
    pairs = saved(met.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), f"{folder}/pairs")

    @F.arrow_udf("double")
    def alike(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([likeness(np.array(x.as_py()), np.array(y.as_py()), percent / 100 - 1e-9) for x, y in zip(a, b)], pa.float64())

    side = lambda name: sets.select(F.col("id").alias(name), F.col("spots").alias(f"spots_{name}"))
    compared = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", alike("spots_a", "spots_b").alias("likeness"))
    return compared.groupBy("a", "b").agg(F.max("likeness").alias("likeness")).where(F.col("likeness") >= percent / 100 - 1e-9)


def with_next(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows in order of id within ranges, each range followed by the row after it (``follows`` is true there).

    The last range is followed by the first row of all.  Rows with equal ids are ordered by text,
    null ids come first.  Texts are shuffled once.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    starts = id_starts(rows, "doc_id")
    place = F.coalesce("doc_id", F.lit(-(1 << 63)))
    ranges = rows.select(range_of("doc_id", starts).alias("r"), place.alias("p")).groupBy("r").agg(F.min("p").alias("p")).orderBy("r").collect()  # one row for each range
    first, previous = [None] * (len(starts) + 1), [None] * (len(starts) + 1)
    for i, row in enumerate(ranges):
        first[row["r"]], previous[row["r"]] = row["p"], ranges[i - 1]["r"]
    own = rows.withColumn("id_range", range_of("doc_id", starts)).withColumn("place", place)
    at = lambda values, kind: F.element_at(F.array(*[F.lit(v).cast(kind) for v in values]), F.col("id_range") + 1)
    here = F.struct(F.col("id_range"), F.lit(False).alias("follows"))
    ahead = F.struct(at(previous, "int").alias("id_range"), F.lit(True).alias("follows"))
    dealt = own.withColumn("to", F.explode(F.when(F.col("place") == at(first, "long"), F.array(here, ahead)).otherwise(F.array(here))))
    return dealt.select("doc_id", "text", "to.follows", "to.id_range", "place").repartition("id_range").sortWithinPartitions("id_range", "follows", "place", "text").drop("place")


def compare_with_edit(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How a fingerprint changes if the last quarter of a text gives way to the next document's beginning.

    For each row: its fingerprint, that of the edited text, and the likeness of the first to the
    second and to the next document's.  A null text counts as empty; an only row is its own next.
    """
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"

    def compare(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        texts = [r[1] for r in rows]
        quarter = [len(t) // 4 for t in texts[:-1]]
        edited = [t[: len(t) - q] + after[:q] for t, q, after in zip(texts, quarter, texts[1:])]
        own, changed = spot_sets(pa.array(texts, pa.string())), spot_sets(pa.array(edited, pa.string()))
        out = [
            (r[0], len(r[1]), hashlib.sha256(e.encode()).hexdigest(), _text(a), _text(c), likeness(a, c), likeness(a, b))
            for r, after, e, a, b, c in zip(rows, rows[1:], edited, own, own[1:], changed)
            if not r[2] and r[3] == after[3]
        ]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []  # the last row waits for the one after it
        size = 0
        for batch in batches:
            for low in range(0, len(batch), 200):
                for row in zip(*(c.to_pylist() for c in batch.slice(low, 200).columns)):
                    held.append(row)
                    size += len(row[1])
                    if size > 1 << 20 and len(held) > 1:
                        yield from compare(held)
                        held, size = held[-1:], len(row[1])
        if len(held) > 1:
            yield from compare(held)

    return with_next(docs, id_column, text_column).mapInArrow(run, schema)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, and how it compares with an edited text and the next document."""
    return compare_with_edit(spark.read.parquet(f"{data_dir}/documents.parquet"))
