"""Allow or block URLs by the longest matching rule on their host and path."""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.workers import prepare

# Every worker holds the whole trie: some 1 GB at this many rules.
MAX_RULES = 5_000_000

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class RuleTrie:
    """Rules in a trie over host labels, last label first, and then path segments.

    A rule is written ``host/path``. It fits its host, all subdomains, and every path
    that starts with the rule's; without a path it also fits URLs that have none. The
    end of a rule's path needn't be a whole segment (``example.org/en/1`` fits
    ``/en/12``), so it is kept at the node of the segments before it.

    Nodes are numbers and edges one flat dictionary, so that the trie can be sent to
    workers however deep it is.
    """

    def __init__(self, rules: Iterable[tuple[str, str]]) -> None:
        self._edges: dict[tuple[int, str], int] = {}
        self._rules: dict[tuple[int, str], tuple[str, str]] = {}
        self._lengths: dict[int, list[int]] = {}
        for count, (verdict, rule) in enumerate(rules, 1):
            if verdict not in ("allow", "block"):
                raise ValueError(f"a rule allows or blocks; {rule!r} says {verdict!r}")
            if count > MAX_RULES:
                raise ValueError(f"more than {MAX_RULES} rules don't fit every worker")
            self._add(verdict, rule)

    def _add(self, verdict: str, rule: str) -> None:
        host, slash, path = rule.partition("/")
        *segments, end = (slash + path).split("/")
        node = 0
        for step in [*_labels(host.translate(_LOWER)), "/", *segments]:
            node = self._edges.setdefault((node, step), len(self._edges) + 1)
        lengths = self._lengths.setdefault(node, [])
        if len(end) not in lengths:
            lengths.append(len(end))
            lengths.sort(reverse=True)
        if self._rules.get((node, end), ("", ""))[1] != "block":
            self._rules[node, end] = (rule, verdict)

    def match(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The rule with the longest host, and then the longest path, with its verdict."""
        nodes = [0]
        for label in _labels(host):
            node = self._edges.get((nodes[-1], label))
            if node is None:
                break
            nodes.append(node)
        segments = path.split("/")
        return next(filter(None, (self._longest(n, segments) for n in reversed(nodes))), (None, None))

    def _longest(self, host: int, segments: list[str]) -> tuple[str, str] | None:
        node, best = self._edges.get((host, "/")), None
        for segment in segments:
            if node is None:
                break
            ends = (self._rules.get((node, segment[:n])) for n in self._lengths.get(node, ()))
            best = next(filter(None, ends), best)
            node = self._edges.get((node, segment))
        return best


_LOWER = str.maketrans(_CAPITALS, _CAPITALS.lower())


def _labels(host: str) -> list[str]:
    return host.split(".")[::-1] if host else []


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null and without ``://``.

    The host is all between ``://`` and the path, a port or user name included.
    """
    part = [F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit("")) for k in (1, 2)]
    return F.translate(part[0], _CAPITALS, _CAPITALS.lower()), part[1]


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], url: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """Judge every URL by pairs of a verdict (``allow`` or ``block``) and a rule.

    The longest matching rule wins: the one with the longest host, and of these the
    one with the longest path. If one rule is listed with both verdicts, it blocks.
    ``otherwise`` is the verdict where no rule fits. :class:`RuleTrie` says what a
    rule fits.

    Returns all rows and columns of ``pages``, and ``host``, ``path``, ``rule`` (null
    where none fits) and ``verdict``; existing columns of those names are replaced.
    Null, empty and broken URLs have an empty host and path. Repeated rows stay.
    """
    spark = prepare(pages.sparkSession)
    trie = spark.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judged(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        found = [trie.value.match(*parts) for parts in zip(host, path)]
        return pd.DataFrame(found, columns=["rule", "verdict"], dtype=object)

    host, path = host_and_path(url)
    return (pages.withColumns({"host": host, "path": path})
            .withColumn("rule", judged("host", "path"))
            .withColumns({"rule": F.col("rule.rule"),
                          "verdict": F.coalesce("rule.verdict", F.lit(otherwise))}))
