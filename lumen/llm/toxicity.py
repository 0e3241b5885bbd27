"""Toxicity of texts: class-conditional Kneser-Ney models of words and how they begin.

One model holds the words of toxic documents, one those of ordinary documents.  Both read a word
byte by byte, each byte in the context of all before it, with absolute discounting.  What a class
has not seen is left to spelling probabilities from continuation counts that both classes share,
so a rare expression speaks for a class only as far as its beginning is known.  A text's evidence
is the difference of the two log-likelihoods divided by its number of words; a logistic curve
turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.llm.words import LETTERS_DIGITS, Words, mix, read_words

SHARED_ORDER = 4  #: bytes in the longest part that the shared counts know
DISCOUNT = 0.75
FLOOR = 1.5  #: a word of less evidence counts as none: so little may come from the topics and languages of a class
LONGEST_WORD = 40  #: bytes; a longer word, as scripts without blanks have, counts as several
SLOTS_BITS = 21  #: slots for the evidence of words that a task has seen


def _read(texts: pa.Array, **options) -> Iterator[Words]:
    """The words of the texts in lower case, long ones in pieces of whole characters."""
    for w in read_words(texts, LETTERS_DIGITS, lower=True, **options):
        cuts = []
        for i in np.flatnonzero(w.end - w.start > LONGEST_WORD):
            at, end = int(w.start[i]), int(w.end[i])
            while end - at > LONGEST_WORD:
                at += LONGEST_WORD
                while w.data[at] & 0xC0 == 0x80:
                    at -= 1
                cuts.append(at)
        if cuts:
            start, end = np.sort(np.append(w.start, cuts)), np.sort(np.append(w.end, cuts))
            w = replace(w, start=start, end=end, first=np.searchsorted(start, w.bounds))
        yield w


def _spell(words: Words, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the chosen words, each closed by a blank, with their beginnings' hashes; first byte of each word."""
    size = np.minimum(words.end[at] - words.start[at], LONGEST_WORD) + 1
    begin = np.cumsum(size) - size
    source = np.repeat(words.start[at] - begin, size)
    source += np.arange(len(source))
    text = words.data[np.minimum(source, len(words.data) - 1, out=source)]
    del source
    text[begin + size - 1] = 0x20
    hashes, rolled, todo = np.zeros(len(text), np.uint64), np.zeros(len(at), np.uint64), np.arange(len(at))
    for place in range(LONGEST_WORD + 1):
        todo = todo[size[todo] > place]
        rolled[todo] = mix(rolled[todo] + text[begin[todo] + place] + np.uint64(1))
        hashes[begin[todo] + place] = rolled[todo]
    return text, hashes, begin


def _numbered(values: np.ndarray) -> np.ndarray:
    """The rank of each value among the distinct ones."""
    return np.searchsorted(np.unique(values), values).astype(np.int32)


def _shared_chance(text: np.ndarray) -> np.ndarray:
    """Probability of each byte after the few before it, by the number of distinct contexts that it continues."""
    chance = np.full(len(text), 1 / 256)
    before = np.zeros(len(text), np.uint32)  # the last bytes before each byte, packed
    for order in range(1, SHARED_ORDER + 1):
        part, context = _numbered(before << np.uint32(8) | text), _numbered(before)
        reach = np.full(len(text), 0x20, np.uint8)
        reach[order:] = text[:-order]
        longer = part.astype(np.uint64)
        longer <<= np.uint64(8)
        longer |= reach
        continued = np.bincount((np.unique(longer) >> np.uint64(8)).astype(np.int64), minlength=part.max() + 1)
        del longer
        within = np.zeros(len(continued), np.int32)  # the context of each part
        within[part] = context
        total, kinds = np.bincount(within, continued), np.bincount(within)
        chance *= (DISCOUNT * kinds)[context]
        chance += np.maximum(continued - DISCOUNT, 0)[part]
        chance /= total[context]
        before |= reach.astype(np.uint32) << np.uint32(8 * (order - 1))
    return chance


@dataclass
class SpellingModel:
    """Log-likelihood ratios of word beginnings, toxic against ordinary."""

    keys: np.ndarray  #: sorted hashes of the known beginnings
    evidence: np.ndarray  #: of a beginning, with all its bytes
    unknown: np.ndarray  #: what is added if the word goes on in a way that neither class has

    @staticmethod
    def fit(words: list[str], counts: np.ndarray, least: float) -> SpellingModel:
        """``counts`` has a row for each word: how often ordinary and toxic texts have it.

        Beginnings seen fewer than ``least`` times help to count, but aren't kept.  Without words
        of both classes nothing is evidence.
        """
        none = SpellingModel(np.zeros(0, np.uint64), np.zeros(0, np.float32), np.zeros(0, np.float32))
        w = next(_read(pa.array([" ".join(words)]), slice_bytes=1 << 40), none)
        if w is none or not len(w.start) or not counts.sum(axis=0).all():
            return none
        text, hashes, begin = _spell(w, np.arange(len(w.start)))
        size = np.diff(np.append(begin, len(text)))
        chance = _shared_chance(text)  # before the tables below take memory
        keys, first = np.unique(hashes, return_index=True)
        chance, which = chance[first], np.searchsorted(keys, hashes).astype(np.int32)
        del text, hashes
        place = first - begin[np.searchsorted(begin, first, "right") - 1]
        parent = np.where(place == 0, len(keys), which[first - 1])  # the last place is the empty beginning
        share, rest, seen = np.zeros((2, len(keys))), np.zeros((2, len(keys))), np.zeros(len(keys))
        for k in (0, 1):
            number = np.bincount(which, np.repeat(counts[:, k].astype(float), size), minlength=len(keys))
            seen += number
            total = np.append(number, counts[:, k].sum())
            kinds = np.bincount(parent, number > 0, minlength=len(keys) + 1)
            t = total[parent]
            share[k] = np.where(t > 0, (np.maximum(number - DISCOUNT, 0) + DISCOUNT * kinds[parent] * chance) / np.maximum(t, 1), chance)
            rest[k] = np.where(number > 0, DISCOUNT * kinds[:-1] / np.maximum(number, 1), 1)
        step = np.log(share[1] / share[0])
        del share, which, chance, first, number, total, kinds, t
        evidence = np.zeros(len(keys) + 1)
        for p in range(LONGEST_WORD + 1):
            now = np.flatnonzero(place == p)
            evidence[now] = evidence[parent[now]] + step[now]
        kept = seen >= least
        rest = rest[:, kept]
        ends = (rest == 0).any(axis=0)  # a closed word doesn't go on
        unknown = np.where(ends, 0, np.log(np.where(ends, 1, rest[1]) / np.where(ends, 1, rest[0])))
        return SpellingModel(keys[kept], evidence[:-1][kept].astype(np.float32), unknown.astype(np.float32))

    def of_words(self, words: Words, at: np.ndarray) -> np.ndarray:
        """Evidence of the chosen words: that of the longest known beginning."""
        if not len(self.keys):
            return np.zeros(len(at), np.float32)
        text, hashes, begin = _spell(words, at)
        place = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        known = self.keys[place] == hashes
        last = np.maximum.reduceat(np.where(known, np.arange(len(text)), -1), begin)
        value = np.where(last >= begin, self.evidence[place[last]], 0)
        value = value + np.where((last >= begin) & (text[last] != 0x20), self.unknown[place[last]], 0)
        return np.where(np.abs(value) < FLOOR, 0, value).astype(np.float32)


class Scorer:
    """Evidence of texts; the evidence of a word seen before is looked up."""

    def __init__(self, model: SpellingModel):
        self.model = model
        self.keys, self.values = np.zeros(1 << SLOTS_BITS, np.uint64), np.zeros(1 << SLOTS_BITS, np.float32)

    def score(self, texts: pa.Array) -> np.ndarray:
        out = []
        for w in _read(texts):
            keys = w.hashes() | np.uint64(1)
            slot = (keys >> np.uint64(64 - SLOTS_BITS)).astype(np.int64)
            value = self.values[slot]
            missed = np.flatnonzero(self.keys[slot] != keys)
            if len(missed):
                _, at, which = np.unique(keys[missed], return_index=True, return_inverse=True)
                new = self.model.of_words(w, missed[at])
                value[missed] = new[which]
                self.keys[slot[missed[at]]], self.values[slot[missed[at]]] = keys[missed[at]], new
            sums = np.concatenate([[0], np.cumsum(value, dtype=np.float64)])
            out.append(np.diff(sums[w.first]) / np.maximum(w.counts(), 1))
        return np.concatenate(out) if out else np.zeros(0)


@dataclass
class ToxicityModel:
    """Evidence of words, and the logistic curve from a text's evidence to its probability."""

    words: SpellingModel
    slope: float
    offset: float

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic.  A null text counts as empty, which has no evidence either way."""
        model = self
        scorers: list[Scorer] = []

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            if not scorers:
                scorers.append(Scorer(model.words))
            return pa.array(model.probability(scorers[0].score(texts)), pa.float64())

        return score(text)

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.offset, -500, 500)))


def _curve(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve, by Newton's method; targets are drawn in a little, so both stay finite."""
    target = np.where(toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    x, w = np.stack([evidence, np.ones(len(evidence))]), np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))) @ x.T + np.diag([1e-3, 1e-6]), x @ (target - p) - np.array([1e-3, 0]) * w)
        w = w + step * min(1.0, 10 / max(np.abs(step).max(), 1e-9))
    return float(max(w[0], 0)), float(w[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 label_column: str = "toxic", most_rows: int = 2000, least_share: float = 0.025) -> ToxicityModel:
    """Learn from labelled documents: ``labels`` has their ids and 1 for toxic, 0 for ordinary.

    Both classes give equally many documents, up to ``most_rows`` each, chosen by a hash of their
    ids; a fifth of them only sets the logistic curve.  Beginnings of words are known from
    ``least_share`` times the number of toxic documents on.  Null labels, null ids and labels
    without a document are left out; without documents of both classes every score is 0.5.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic")).where("id is not null and toxic in (0, 1)").distinct()
    number = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    rows = min(most_rows, number.get(0, 0), number.get(1, 0))
    turn = F.xxhash64("id")
    chosen = known.where("toxic = 1").orderBy(turn).limit(rows).union(known.where("toxic = 0").orderBy(turn).limit(rows))
    chosen = chosen.withColumn("curve", F.pmod(F.xxhash64("id", F.lit("curve")), F.lit(5)) == 0)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id")  # at most twice most_rows

    def count(batches):
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False)
            for w in _read(batch.column(0)):
                keys = w.hashes() ^ np.repeat(toxic[w.low : w.high].astype(np.uint64), w.counts())
                _, at, number = np.unique(keys, return_index=True, return_counts=True)
                text = np.searchsorted(w.first, at, "right") - 1
                yield pa.RecordBatch.from_arrays([pa.array([w.text(i) for i in at], pa.string()), pa.array(toxic[w.low + text], pa.int32()), pa.array(number, pa.int64())], ["word", "toxic", "n"])

    counted = texts.where("not curve").select("text", "toxic").mapInArrow(count, "word string, toxic int, n long")
    table = counted.groupBy("word").agg(F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("ordinary"), F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic")).toPandas().sort_values("word")
    words = SpellingModel.fit(table["word"].tolist(), table[["ordinary", "toxic"]].to_numpy(), max(2, least_share * rows))
    held = texts.where("curve").select("toxic", ToxicityModel(words, 1, 0).score(F.col("text")).alias("p")).toPandas()
    p = held["p"].to_numpy(float)
    slope, offset = _curve(np.log(p / (1 - p)), held["toxic"].to_numpy() == 1) if held["toxic"].nunique() == 2 else (1.0, 0.0)
    return ToxicityModel(words, slope, offset)


def held_out(doc_id: str = "doc_id") -> Column:
    """The third of the documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of those that aren't held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
