"""Reject junk texts by rules, cheapest rejections first."""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator
from functools import cached_property

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.workers import prepare

SAMPLE_ROWS = 500


# Characters of scripts that put no spaces between words: Thai, Lao, Tibetan, Myanmar,
# Khmer, kana and Han.
_UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff"
                       "\U00020000-\U000323af]+")


class TextCounts:
    """Counts of one text, each worked out when a rule first asks for it.

    Words are runs without ASCII white space. A null text has none.
    """

    def __init__(self, text: str | None) -> None:
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode("utf-8", "surrogatepass").split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Characters in words: all that aren't ASCII white space."""
        return len(self.text) - sum(map(self.text.count, " \t\n\v\f\r"))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, "#*$%&|<>"))

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = [line for line in self.text.split("\n") if line.strip(" \t\n\v\f\r")]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words covered by three-word runs that occur twice or more, all occurrences included."""
        words = self.words
        runs = list(zip(words, words[1:], words[2:]))
        if len(set(runs)) == len(runs):
            return 0
        first: dict[tuple, int] = {}
        hit = bytearray(len(words))
        for at, run in enumerate(runs):
            earlier = first.setdefault(run, at)
            if earlier != at:
                hit[at:at + 3] = hit[earlier:earlier + 3] = b"\1\1\1"
        return sum(hit)

    @cached_property
    def n_unspaced(self) -> int:
        """Characters of scripts written without spaces."""
        return 0 if self.text.isascii() else sum(map(len, _UNSPACED.findall(self.text)))

    @property
    def n_terms(self) -> int:
        """Words, of which unspaced scripts have about one in two characters."""
        return self.n_words + self.n_unspaced // 2

    @cached_property
    def upper_share(self) -> float:
        """Capital letters among the letters of the text."""
        upper = sum(map(str.isupper, self.text))
        return upper / max(1, sum(map(str.isalpha, self.text)))


# What each rule rejects. The first two are the base checks, which always count.
RULES: dict[str, Callable[[TextCounts], bool]] = {
    "few words": lambda t: t.n_words < 50,
    "repeated words": lambda t: 100 * t.n_repeat_words > 50 * t.n_words,
    "symbols": lambda t: 10 * t.n_symbols > t.n_words,
    "repeated lines": lambda t: t.n_dup_lines >= 5 and 10 * t.n_dup_lines > 3 * (t.text.count("\n") + 1),
    "capitals": lambda t: t.upper_share > 0.5,
    "word length": lambda t: not 2 <= t.word_chars / max(1, t.n_words) <= 15,
}
BASE = ("few words", "repeated words")

# The same rules for texts in any script: where words aren't spaced, they are estimated.
ANY_SCRIPT = RULES | {
    "few words": lambda t: t.n_words < 50 and t.n_terms < 50,
    "symbols": lambda t: 10 * t.n_symbols > t.n_words and 10 * t.n_symbols > t.n_terms,
    "word length": lambda t: RULES["word length"](t) and 2 * t.n_unspaced < t.word_chars,
}


def cascade_order(documents: DataFrame, text: str = "text", rules: dict | None = None,
                  sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Order the rules by rejections per second, estimated on up to ``sample_rows`` texts.

    The order decides how much work is saved, never which texts are rejected.
    """
    rules = rules or RULES

    sample = [TextCounts(r[0]).text for r in documents.select(text).limit(sample_rows).collect()]
    gain = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        rejected = sum(rule(TextCounts(t)) for t in sample)
        gain[name] = rejected / (time.perf_counter() - began + 1e-9)
    return sorted(rules, key=lambda name: (-gain[name], name))


def rejected_by(text: Column | str, order: list[str], rules: dict | None = None) -> Column:
    """The first rule of ``order`` that rejects a text, or null. Later rules don't run."""
    rules = rules or RULES

    @F.pandas_udf("string")
    def first_hit(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            counted = map(TextCounts, batch)
            yield pd.Series([next((name for name in order if rules[name](c)), None)
                             for c in counted], dtype=object)

    return first_hit(text)


def clean_texts(documents: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``documents`` that no rule rejects, with all their columns.

    Null and short texts are rejected. Repeated rows are judged alike. Texts in scripts
    without spaces between words are judged by an estimate of their words.
    """
    prepare(documents.sparkSession)
    order = cascade_order(documents, text, ANY_SCRIPT)
    return documents.where(rejected_by(text, order, ANY_SCRIPT).isNull())


def rule_report(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's counts and verdict, for tuning the rules.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (too few words, or mostly repeated ones),
    ``kept`` and ``rule`` (what rejected it first, or null). The cascade comes
    first; only then are the counts that it skipped filled in.
    """
    prepare(documents.sparkSession)
    order = cascade_order(documents, text)
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    schema = ", ".join(f"{f} long" for f in fields) + ", base_failed boolean, kept boolean, rule string"

    @F.pandas_udf(schema)
    def report(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for counts in map(TextCounts, batch):
                hit = next((name for name in order if RULES[name](counts)), None)
                rows.append((*[getattr(counts, f) for f in fields],
                             any(RULES[name](counts) for name in BASE), hit is None, hit))
            yield pd.DataFrame(rows, columns=[*fields, "base_failed", "kept", "rule"])

    return documents.select(F.col(doc_id).alias("doc_id"), report(text).alias("r")).select(
        "doc_id", "r.*")
