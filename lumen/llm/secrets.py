"""Secrets in texts, with SQL functions alone.

Patterns find assigned values, access keys and long hexadecimal numbers.  Two character Markov
models, of random strings and of ordinary words and identifiers, judge all other long strings:
one is reported if it is much likelier under the first.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What the first three kinds of spans match.  An assigned value counts from 12 characters on,
#: which is tested after matching; the other runs are taken whole, so the pattern can ask for their length.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    #: what the models judge: unbroken strings of letters, digits and a few signs
    "random": r"[A-Za-z0-9+/_=-]{20,}",
}
SHORTEST_VALUE = 12
WORD = r"[A-Za-z_]{8,}"


def _pairs(string: Column) -> Column:
    """Each pair of neighbouring characters as one number (ASCII)."""
    codes = F.transform(F.split(string, ""), F.ascii)
    steps = F.greatest(F.length(string) - 1, F.lit(0))
    return F.zip_with(F.slice(codes, F.lit(1), steps), F.slice(codes, F.lit(2), steps), lambda a, b: a * 128 + b)


def fit_randomness(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each character pair, random against ordinary.

    ``samples`` has the columns ``string`` (ASCII) and ``random`` (boolean).  Each model gives the
    next character's probability after the last one, with a fraction of a count added to each; a
    pair that no sample has, or a table without samples, is evidence of nothing.
    """
    rows = samples.where("string is not null and random is not null").select("random", F.explode(_pairs(F.col("string"))).alias("pair"))
    counts = {(r["random"], r["pair"]): r["count"] for r in rows.groupBy("random", "pair").count().collect()}  # at most 2 * 128 * 128 rows
    total: dict[tuple[bool, int], int] = {}
    for (kind, pair), n in counts.items():
        total[kind, pair // 128] = total.get((kind, pair // 128), 0) + n
    chance = lambda kind, pair: (counts.get((kind, pair), 0) + 0.1) / (total.get((kind, pair // 128), 0) + 0.1 * 70)
    seen = {pair for _, pair in counts}
    return [round(math.log(chance(True, p) / chance(False, p)), 3) if p in seen else 0.0 for p in range(128 * 128)]


def string_samples(docs: DataFrame, text_column: str = "text", most_documents: int = 2000) -> DataFrame:
    """Labelled strings: long words of about ``most_documents`` documents, and digests of these words as random ones."""
    share = max(1, docs.count() // most_documents)
    chosen = docs.select(F.col(text_column).alias("text")).where(F.pmod(F.xxhash64("text"), F.lit(share)) == 0).distinct().limit(2 * most_documents)
    words = chosen.select(F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))).alias("word"))
    digest = F.sha2(F.col("word"), 256)
    made = F.array(
        F.struct(F.col("word").alias("string"), F.lit(False).alias("random")),
        F.struct(F.base64(F.unhex(F.substring(digest, 1, 48))).alias("string"), F.lit(True).alias("random")),
        F.struct(F.substring(digest, 1, 16).alias("string"), F.lit(True).alias("random")),
    )
    return words.select(F.inline(made))


SPAN = "struct<start:int,rank:int,end:int,kind:string>"
BLOCK, PART = 128, 4096  #: numbers and characters that are gone through one by one


def _staged(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with more columns, each computed once for a row.

    They come out of a generator.  In a mere projection Spark could put a column's expression in
    the place where it is used, which in a lambda would compute it again for each element.
    """
    kept = [c for c in df.columns if c not in columns]
    return df.select(*kept, F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def _running(df: DataFrame, **how: Callable[[Column, Column], Column]) -> DataFrame:
    """``df`` with each named array of numbers replaced by its running sum or maximum (from 0).

    Blocks are folded first, so an element costs its place in its block and not all before it.
    """
    fold = lambda values, f: F.aggregate(values, F.lit(0), lambda a, b: f(a, b))

    def blocks(c: str, f: Callable) -> Column:
        numbers = F.sequence(F.lit(0), F.expr(f"greatest(size({c}) - 1, 0) div {BLOCK}").cast("int"))
        return F.transform(numbers, lambda b: fold(F.slice(c, b * BLOCK + 1, F.lit(BLOCK)), f))

    def before(c: str, f: Callable) -> Column:
        return F.transform(f"{c}_blocks", lambda _, b: fold(F.slice(f"{c}_blocks", F.lit(1), b), f))

    def values(c: str, f: Callable) -> Column:
        def value(_: Column, i: Column) -> Column:
            block = F.floor(i / BLOCK).cast("int")
            return f(F.get(f"{c}_before", block), fold(F.slice(c, block * BLOCK + 1, i - block * BLOCK + 1), f))

        return F.transform(c, value)

    df = _staged(df, **{f"{c}_blocks": blocks(c, f) for c, f in how.items()})
    df = _staged(df, **{f"{c}_before": before(c, f) for c, f in how.items()})
    df = _staged(df, **{c: values(c, f) for c, f in how.items()})
    return df.drop(*[f"{c}_{part}" for c in how for part in ("blocks", "before")])


def find_secrets(df: DataFrame, text_column: str, randomness: list[float], least_evidence: float = 20.0) -> DataFrame:
    """``df`` with a column ``secrets``: ``array<struct<start, rank, end, kind>>`` by start, then kind.

    Positions count characters from 0, the end exclusive.  Matches of one kind don't overlap.
    Strings that the models find random by ``least_evidence`` (natural logarithm) are added where
    no other span is.  A null text has no secrets.  A column ``secrets`` of ``df`` is replaced.
    The time grows with a text's length and hardly with how its matches are spread.
    """
    kept = {f"_{i}": c for i, c in enumerate(df.columns) if c != "secrets"}  # under names that clash with none below
    text = F.coalesce(F.col(text_column), F.lit(""))
    table = F.split(F.lit(",".join(map(str, randomness))), ",").cast("array<double>")
    rows = df.select(*[F.col(c).alias(name) for name, c in kept.items()], text.alias("text"))
    rows = _staged(rows, **{k: F.regexp_extract_all("text", F.lit(p), F.lit(0)) for k, p in PATTERNS.items()})
    # from the start of one match to that of the next: the match, and what stands between
    between = {k: F.when(F.size(k) > 0, F.transform(F.split("text", p, -1), F.length)).otherwise(F.array().cast("array<int>")) for k, p in PATTERNS.items()}
    rows = _staged(rows, **{f"{k}_start": c for k, c in between.items()}).drop("text")

    def step(kind: str) -> Column:
        return F.transform(kind, lambda _, i: F.get(f"{kind}_start", i) + F.coalesce(F.length(F.get(kind, i - 1)), F.lit(0)))

    steps = {f"{k}_start": step(k) for k in PATTERNS}
    rows = _running(_staged(rows, **steps), **dict.fromkeys(steps, operator.add))

    def spans(rank: int, kind: str) -> Column:
        def place(match: Column, i: Column) -> Column:
            start = F.get(f"{kind}_start", i)
            return F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + F.length(match)).alias("end"), F.lit(kind).alias("kind"), match.alias("match"))

        return F.transform(kind, place)

    tests = {
        "assign": lambda s: F.length(F.regexp_extract(s["match"], PATTERNS["assign"], 2)) >= SHORTEST_VALUE,
        "random": lambda s: F.aggregate(_pairs(s["match"]), F.lit(0.0), lambda a, p: a + F.element_at(table, p + 1)) >= least_evidence,
    }
    bare = lambda found: F.transform(found, lambda s: s.dropFields("match"))
    found = [bare(F.filter(spans(i, k), tests[k]) if k in tests else spans(i, k)) for i, k in enumerate(PATTERNS)]
    rows = _staged(rows, base=F.array_sort(F.concat(*found[:3])), more=found[3]).select(*kept, "base", "more")
    rows = _running(_staged(rows, reached=F.transform("base", lambda s: s["end"])), reached=F.greatest)

    def free(span: Column) -> Column:
        # how many of the other spans begin before this one's end, by halving
        halves = F.array(*[F.lit(1 << k) for k in range(26, -1, -1)])
        begun = F.aggregate(halves, F.lit(0), lambda n, half: F.when(F.coalesce(F.get("base", n + half - 1)["start"] < span["end"], F.lit(False)), n + half).otherwise(n))
        return F.coalesce(F.get("reached", begun - 1) <= span["start"], F.lit(True))

    found = F.array_sort(F.concat("base", F.filter("more", free))).cast(f"array<{SPAN}>")
    return _staged(rows, found=found).select(*[F.col(name).alias(c) for name, c in kept.items()], F.col("found").alias("secrets"))


def mask_secrets(df: DataFrame, text_column: str, randomness: list[float], mask: str = "[secret]") -> DataFrame:
    """``df`` with each secret in the text replaced by ``mask``; overlapping ones become one."""
    kept = {f"_{i}": c for i, c in enumerate(df.columns)}
    found = find_secrets(df.select(*[F.col(c).alias(name) for name, c in kept.items()], F.col(text_column).alias("text")), "text", randomness)
    parts = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PART}}}"), F.lit(0))  # so that no piece is counted off from the start
    found = _staged(found, parts=F.when(F.size("secrets") > 0, parts), reached=F.transform("secrets", lambda s: s["end"]))
    found = _running(found, reached=F.greatest)

    def cut(start: Column, end: Column) -> Column:
        def of_part(i: Column) -> Column:
            low = F.greatest(start - i * PART, F.lit(0))
            return F.substring(F.get("parts", i), low + 1, end - i * PART - low)

        numbers = F.sequence(F.floor(start / PART).cast("int"), F.floor((end - 1) / PART).cast("int"))
        return F.when(end > start, F.array_join(F.transform(numbers, of_part), "")).otherwise("")

    def piece(span: Column, i: Column) -> Column:
        done = F.coalesce(F.get("reached", i - 1), F.lit(0))
        return F.when(span["start"] >= done, F.concat(cut(done, span["start"]), F.lit(mask))).otherwise("")

    last = cut(F.element_at("reached", -1), F.length("text"))
    masked = F.when(F.size("secrets") > 0, F.concat(F.array_join(F.transform("secrets", piece), ""), last)).otherwise(F.col("text"))
    return found.select(*kept, masked.alias("masked")).select(*[F.col("masked" if c == text_column else name).alias(c) for name, c in kept.items()])


def _joined(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the patterns' spans, and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, "text", fit_randomness(string_samples(docs)))
    kinds = F.transform("secrets", lambda s: s["kind"])
    number = [F.size(F.filter(kinds, F.lit(k).__eq__)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *number, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans"))
