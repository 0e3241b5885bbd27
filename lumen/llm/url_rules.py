"""Allow and block rules for URLs, held in a trie over reversed host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rules of the page filter: verdict and rule.
PAGE_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))


class _Node:
    __slots__ = ("labels", "segments", "ends")

    def __init__(self):
        self.labels: dict[str, _Node] = {}  # next host label, from the right
        self.segments: dict[str, _Node] = {}  # next whole path segment
        self.ends: dict[str, tuple[str, str]] = {}  # by the beginning of the next segment: rule and verdict


class RuleTrie:
    """A rule fits its host and all subdomains if the URL's path starts with the rule's path.

    The longest host wins, then the longest path.  Of rules that are equal the last one counts.
    A rule without a path fits every path.
    """

    def __init__(self, rules: Iterable[tuple[str, str]], most_rules: int = 1_000_000):
        self.root = _Node()
        for n, (verdict, rule) in enumerate(rules, 1):
            if n > most_rules:
                raise ValueError(f"more than {most_rules} rules: the trie would not fit each task's memory")
            host, slash, path = rule.partition("/")
            node = self.root
            for label in reversed(host.lower().split(".")) if host else ():
                node = node.labels.setdefault(label, _Node())
            *whole, last = (slash + path).split("/")
            for segment in whole:
                node = node.segments.setdefault(segment, _Node())
            node.ends[last] = (rule, verdict)

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """The winning rule and its verdict."""
        best, node = None, self.root
        for label in reversed(host.split(".")):
            node = node.labels.get(label)
            if node is None:
                break
            best = self._path(node, path) or best
        return best

    @staticmethod
    def _path(node: _Node, path: str) -> tuple[str, str] | None:
        best = None
        for segment in path.split("/"):
            if fits := [end for end in node.ends if segment.startswith(end)]:
                best = node.ends[max(fits, key=len)]
            node = node.segments.get(segment)
            if node is None:
                break
        return best


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], url_column: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with a column ``judged``: host, path, rule and verdict of each row's URL.

    The host goes from the first ``://`` to the next ``/``, ``?``, ``#`` or the end, with A-Z
    lower-cased, the path from there to ``?``, ``#`` or the end.  A null URL or one without
    ``://`` has neither.  Where no rule fits, ``rule`` is null and the verdict is ``otherwise``.
    The rules travel to each task as one trie, whose size their number bounds.
    """
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))
    rest = F.regexp_extract(F.col(url_column), r"(?s)^.*?://(.*)$", 1)

    @F.arrow_udf("struct<rule:string,verdict:string>")
    def match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        found = [trie.value.match(h or "", p or "") or (None, otherwise) for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
        return pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in zip(*found)] if found else [pa.array([], pa.string())] * 2, ["rule", "verdict"])

    host = F.coalesce(F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))
    path = F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))
    return pages.withColumn("judged", F.struct(host.alias("host"), path.alias("path"), match(host, path).alias("found"))).withColumn(
        "judged", F.struct("judged.host", "judged.path", "judged.found.rule", "judged.found.verdict")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's URL."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, PAGE_RULES).select("page_id", "judged.*")
