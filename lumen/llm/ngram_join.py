"""Near-duplicate documents: exact Jaccard join of word n-grams with adaptive multi-match prefixes.

If two sets are similar, then of the first tokens of each in any common order, ``l`` are shared,
provided that the prefixes hold ``l`` tokens more than a similar set may lack.  The join uses this
twice:

1. In hash order, every document gives a prefix with a small share of extra tokens.  A document
   with too few tokens that any other one has there has no partner.  Most documents leave here.
2. The others give all their tokens, whose counts order them, rare ones first.  Each document
   lengthens its prefix as the estimated number of candidates suggests, and a pair must share
   correspondingly more prefix tokens before it is verified.

Candidates aren't all pairs of a group: each document is first compared with the leader of its
groups alone.  What this links is one component, and only pairs between components remain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.llm.tables import components, join_ids, saved
from lumen.llm.words import BLANK_SEPARATED, list_array, mix, read_words, shingles
from lumen.session import work_dir

MOST_SHARED = 8  #: tokens that a pair must share at most before it is verified
SLICE_BYTES = 1 << 18  #: of texts whose shingles are sorted together, in several arrays with a number for each
VERIFYING = 0.3  #: weight of the pairs to verify against the rows of shared tokens; few pairs are left to verify


@dataclass(frozen=True)
class Likeness:
    """Sets of ``size``-word shingles are linked from ``percent`` of their union on."""

    size: int
    percent: int

    def least(self, n):
        """Tokens that a set of ``n`` shares with a similar one, at least."""
        return -(-self.percent * n // 100)


def _sets(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of the texts: distinct shingles by text, then value; each one's text; each text's number."""
    for w in read_words(texts, BLANK_SEPARATED, lower=True, slice_bytes=SLICE_BYTES):
        values, begins = shingles(w.hashes(), w.first, size, short_as_one=True)
        text = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
        order = np.lexsort((values, text))
        values, text = values[order], text[order]
        new = np.ones(len(values), dtype=bool)
        new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
        yield values[new], text[new], np.bincount(text[new], minlength=len(begins) - 1)


def shingle_sets(docs: DataFrame, like: Likeness, extra: float | None) -> DataFrame:
    """Each document's number of shingles, a 128-bit key of the set, and its smallest hashes.

    So many as a similar set may lack, one, and a share of ``extra`` more; all if that is null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = 0
            for values, text, n in _sets(batch.column(1), like.size):
                begins = np.concatenate([[0], np.cumsum(n)])
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(values + np.uint64(k)))]) for k in (1, 2)]
                keys = [pa.array((s[begins[1:]] - s[begins[:-1]]).view(np.int64)) for s in sums]
                taken = n if extra is None else np.minimum(n, n - like.least(n) + 1 + (extra * n).astype(np.int64))
                first = np.arange(len(values)) - begins[text] < taken[text]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, len(n)), pa.array(n, pa.int64()), *keys, list_array(values[first].view(np.int64), taken, pa.int64())],
                    ["doc_id", "n", "key_1", "key_2", "tokens"],
                )
                low += len(n)

    return docs.mapInArrow(run, "doc_id long, n long, key_1 long, key_2 long, tokens array<long>")


def _prefixes(sets: DataFrame, like: Likeness) -> DataFrame:
    """A row for each token of each document's adaptive prefix.

    ``sets`` holds the tokens that others share, as ``tokens`` of (count, token), rare ones first.
    Tokens that no other document has come before them all, so they shorten the prefix.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, lists = batch.column(1).to_numpy(), batch.column(2)
            ends = lists.offsets.to_numpy()
            flat = lists.values
            count, token = flat.field(0).to_numpy(), flat.field(1).to_numpy()
            rows = []
            for i, (low, high) in enumerate(zip(ends[:-1], ends[1:])):
                may_lack = (high - low) - int(like.least(n[i]))
                if may_lack < 0:
                    continue
                # l shared tokens asked for: reading the groups of the prefix, and verifying those met l times
                met = np.cumsum(count[low:high] - 1)[may_lack : may_lack + MOST_SHARED].astype(float)
                ask = int(np.argmin(met + met / np.arange(1, len(met) + 1) * VERIFYING)) + 1
                rows.append((i, low, may_lack + ask, ask, high - low))
            i, low, size, ask, shared = (np.array(c, np.int64) for c in zip(*rows)) if rows else [np.zeros(0, np.int64)] * 5
            at = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
            columns = [token[at], at - np.repeat(low, size), *(np.repeat(c, size) for c in (batch.column(0).to_numpy()[i], n[i], ask, shared))]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["token", "place", "doc_id", "n", "ask", "shared"])

    return sets.select("doc_id", "n", "tokens").mapInArrow(run, "token long, place long, doc_id long, n long, ask long, shared long")


def _candidates(met: DataFrame, like: Likeness) -> DataFrame:
    """Pairs ``a``, ``b`` from rows of shared prefix tokens, if they share enough of them.

    The two sizes tell how many tokens a similar pair shares.  That shortens both prefixes to what
    each side may lack of them, besides the tokens asked for.
    """
    need = F.ceil((F.col("n_a") + F.col("n_b")) * like.percent / (100 + like.percent) - 1e-9)
    ask = F.least("ask_a", "ask_b")
    near = met.where((F.col("place_a") < F.col("shared_a") - need + ask) & (F.col("place_b") < F.col("shared_b") - need + ask) & (F.least("shared_a", "shared_b") >= need))
    return near.groupBy("a", "b").agg(F.count("*").alias("met"), F.min(ask).alias("ask")).where("met >= ask").select("a", "b", "met")


def _verified(pairs: DataFrame, sets: DataFrame, like: Likeness) -> DataFrame:
    """The pairs whose sets are similar, by their exact intersection."""
    tokens = F.transform("tokens", lambda t: t["token"])
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("n").alias(f"n_{name}"), tokens.alias(f"tokens_{name}"))

    @F.arrow_udf("long")
    def shared(a: pa.Array, b: pa.Array) -> pa.Array:
        ends_a, ends_b, flat_a, flat_b = a.offsets.to_numpy(), b.offsets.to_numpy(), a.values.to_numpy(), b.values.to_numpy()
        return pa.array([len(np.intersect1d(flat_a[ends_a[i] : ends_a[i + 1]], flat_b[ends_b[i] : ends_b[i + 1]], assume_unique=True)) for i in range(len(a))], pa.int64())

    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "n_a", "n_b", shared("tokens_a", "tokens_b").alias("shared"))
    return both.where(F.col("shared") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("shared")) * like.percent).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text", extra: float = 0.05) -> DataFrame:
    """For each row ``doc_id``, ``n_shingles`` and ``component_id``: the smallest id reachable by links.

    A document's set holds its distinct shingles of ``size`` words (separated by blanks, A-Z
    lower-cased); fewer words make one shingle.  Documents are linked if the sets' intersection is
    at least ``percent`` of their union.  Texts without words are linked with nothing.  Rows that
    repeat an id link it wherever one of them does; a null id stays null and links nothing.
    """
    spark, like = docs.sparkSession, Likeness(size, percent)
    folder = work_dir(spark, "near-duplicates")
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    sets = saved(shingle_sets(rows, like, extra), f"{folder}/sets")

    # equal sets are one class, of which the smallest id goes on
    keys = ["key_1", "key_2", "n"]
    first = sets.where("n > 0 and doc_id is not null").groupBy(*keys).agg(F.min("doc_id").alias("first"))
    classes = saved(first, f"{folder}/classes")
    ids = classes.select(F.col("first").alias("doc_id"))
    prefix = join_ids(sets, ids, "doc_id", "left_semi").select("doc_id", "n", F.explode("tokens").alias("token"))

    # 1. who shares enough of the smallest hashes with anybody
    known = prefix.groupBy("token").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("token")
    met = prefix.join(known.hint("shuffle_hash"), "token", "left_semi").groupBy("doc_id", "n").count()
    few = F.floor(F.floor(F.col("n") * like.percent / 100) * extra)
    left = saved(met.where(F.col("count") > few).select("doc_id").distinct(), f"{folder}/left")

    # 2. all their tokens, rare ones first; key_1 keeps different texts of one id apart
    whole = shingle_sets(join_ids(rows, left, "doc_id", "left_semi"), like, None).select("doc_id", "n", "key_1", F.explode("tokens").alias("token"))
    counts = whole.groupBy("token").agg(F.count("*").alias("count")).where("count > 1")
    ordered = whole.join(counts.hint("shuffle_hash"), "token").groupBy("doc_id", "n", "key_1").agg(F.array_sort(F.collect_set(F.struct("count", "token"))).alias("tokens"))  # a set: rows may repeat
    sets_left = saved(ordered.where(F.size("tokens") * 100 >= F.col("n") * like.percent), f"{folder}/ordered")
    tokens = saved(_prefixes(sets_left, like), f"{folder}/prefixes")

    # each document with the leader of its groups that it meets most; a leader has the largest shared part
    rank = F.struct((-F.col("shared") / F.col("n")).alias("rank"), F.col("doc_id").alias("b"), F.col("n").alias("n_b"), F.col("ask").alias("ask_b"), F.col("shared").alias("shared_b"), F.col("place").alias("place_b"))
    leaders = tokens.groupBy("token").agg(F.min(rank).alias("leader"), F.count("*").alias("members")).where("members > 1").select("token", "leader.*")
    side = lambda name: [F.col("doc_id").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in ("n", "ask", "shared", "place"))]
    with_leader = _candidates(tokens.select("token", *side("a")).join(leaders, "token").where("a <> b"), like)
    best = with_leader.groupBy("a").agg(F.max_by("b", F.struct("met", "b")).alias("b"))
    links = saved(_verified(best, sets_left, like), f"{folder}/leader-links")
    parts = saved(components(links, f"{folder}/first"), f"{folder}/parts")

    # pairs between components: those outside a group's largest component with all others
    placed = tokens.join(parts.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("part", F.coalesce("component", "doc_id")).drop("component")
    sizes = placed.groupBy("token", "part").count().groupBy("token").agg(F.max_by("part", "count").alias("main"), F.count("*").alias("parts")).where("parts > 1").select("token", "main")
    mixed = saved(placed.join(sizes, "token"), f"{folder}/mixed")
    outside = mixed.where("part <> main").select("token", F.col("part").alias("part_a"), *side("a"))
    others = mixed.select("token", "main", F.col("part").alias("part_b"), *side("b"))
    between = outside.join(others, "token").where("part_a <> part_b and (part_b = main or a < b)")
    # a token's main component tells the sides, so a pair comes both ways; _candidates treats them alike
    between = between.withColumns({"a": F.least("a", "b"), "b": F.greatest("a", "b")})
    more = _verified(saved(_candidates(between, like).select("a", "b"), f"{folder}/pairs"), sets_left, like)

    # an id with several texts links their classes
    several = sets.where("doc_id is not null").groupBy("doc_id").agg(F.min("key_1").alias("low"), F.max("key_1").alias("high")).where("low < high").select("doc_id")
    theirs = join_ids(sets.select("doc_id", *keys), saved(several, f"{folder}/several"), "doc_id", "left_semi").join(classes, keys)
    same = theirs.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    found = saved(components(links.union(more).union(same), f"{folder}/all"), f"{folder}/components")

    joined = sets.select("doc_id", *keys).join(classes, keys, "left").withColumn("first", F.coalesce("first", "doc_id"))
    joined = joined.join(found.select(F.col("id").alias("first"), "component"), "first", "left")
    return joined.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first")).alias("component_id"))


def first_of_each(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the rows whose near duplicates include a smaller id; rows and columns are else unchanged."""
    found = near_duplicates(docs, id_column=id_column, **options)
    later = found.where("component_id < doc_id").select(F.col("doc_id").alias(id_column)).distinct()
    return join_ids(docs, saved(later, f"{work_dir(docs.sparkSession, 'later-copies')}/ids"), id_column, "left_anti")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all documents, by four-word shingles and a similarity of 0.85."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), size=4, percent=85)
