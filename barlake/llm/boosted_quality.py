"""Score text quality with gradient-boosted trees over document statistics."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.quality_rules import TextCounts
from barlake.llm.workers import prepare

TRAINING_ROWS = 10_000  # most labelled texts that a model learns from


def statistics(text: str | None) -> list[float]:
    """Numbers that describe a text's form, not its topic. Defined for empty texts too."""
    counts = TextCounts(text)
    words, chars = counts.n_words or 1, counts.word_chars or 1
    lines = counts.text.count("\n") + 1
    data = np.frombuffer(counts.text.encode("utf-8", "surrogatepass"), np.uint8)
    kinds = np.bincount(data, minlength=128)
    return [
        math.log1p(counts.n_words),
        counts.word_chars / words,
        counts.n_symbols / words,
        counts.n_dup_lines / lines,
        counts.n_repeat_words / words,
        kinds[65:91].sum() / chars,  # capitals
        kinds[48:58].sum() / chars,  # digits
        kinds[[33, 63]].sum() / words,  # exclamation and question marks
        kinds[[44, 46, 58, 59]].sum() / words,  # other sentence signs
        len(set(counts.words)) / words,
        counts.n_words / lines,
        max(map(len, counts.words), default=0),
    ]


class BoostedTrees:
    """Logistic gradient boosting on histograms of binned features.

    Trees are complete and of one depth, stored in flat arrays: node ``k`` of a
    tree has children ``2k + 1`` and ``2k + 2``. A node that isn't worth splitting
    sends every row left.
    """

    def __init__(self, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64,
                 ridge: float = 1.0, least_rows: int = 10) -> None:
        self.trees, self.depth, self.rate, self.bins = trees, depth, rate, bins
        self.ridge, self.least_rows = ridge, least_rows
        self.base = 0.0
        self.feature = np.zeros((0, 2 ** depth - 1), np.int64)
        self.bound = np.zeros((0, 2 ** depth - 1))
        self.value = np.zeros((0, 2 ** depth))

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Learn from statistics and 0/1 labels; without rows every score is one half."""
        if not len(x):
            return self
        rate = np.clip(y.mean(), 0.001, 0.999)
        self.base = float(np.log(rate / (1 - rate)))
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, self.bins + 1)[1:-1]))
                 for column in x.T]
        binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T)], axis=1)
        margin, grown = np.full(len(x), self.base), []
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-margin))
            feature, bound, value, leaf = self._grow(binned, edges, p - y, p * (1 - p))
            grown.append((feature, bound, value))
            margin += value[leaf]
        self.feature, self.bound, self.value = (np.array(part) for part in zip(*grown))
        return self

    def _grow(self, binned: np.ndarray, edges: list[np.ndarray], gradient: np.ndarray,
              weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        rows, features = binned.shape
        feature = np.zeros(2 ** self.depth - 1, np.int64)
        bound = np.full(2 ** self.depth - 1, np.inf)
        node = np.zeros(rows, np.int64)
        for level in range(self.depth):
            width, first = 2 ** level, 2 ** level - 1
            best = np.full(width, 1e-6)
            cut = np.full(width, self.bins)
            for f in range(features):
                if not len(edges[f]):
                    continue
                cell = (node - first) * self.bins + binned[:, f]
                g, h, n = (np.bincount(cell, w, width * self.bins).reshape(width, -1).cumsum(axis=1)
                           for w in (gradient, weight, np.ones(rows)))
                total_g, total_h, total = g[:, -1:], h[:, -1:], n[:, -1:]
                gain = (g ** 2 / (h + self.ridge) + (total_g - g) ** 2 / (total_h - h + self.ridge)
                        - total_g ** 2 / (total_h + self.ridge))
                gain[(n < self.least_rows) | (total - n < self.least_rows)] = 0
                at = gain[:, :len(edges[f])].argmax(axis=1)
                better = np.flatnonzero(gain[np.arange(width), at] > best)
                best[better] = gain[better, at[better]]
                feature[first + better], cut[better] = f, at[better]
                bound[first + better] = edges[f][at[better]]
            right = binned[np.arange(rows), feature[node]] > cut[node - first]
            node = 2 * node + 1 + right
        leaf = node - (2 ** self.depth - 1)
        g, h = (np.bincount(leaf, w, 2 ** self.depth) for w in (gradient, weight))
        return feature, bound, -self.rate * g / (h + self.ridge), leaf

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probabilities of label 1: all rows go down all trees together."""
        tree = np.arange(len(self.feature))
        node = np.zeros((len(x), len(tree)), np.int64)
        row = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            right = x[row, self.feature[tree, node]] > self.bound[tree, node]
            node = 2 * node + 1 + right
        margin = self.base + self.value[tree, node - (2 ** self.depth - 1)].sum(axis=1)
        return 1 / (1 + np.exp(-margin))


def train(documents: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id",
          text: str = "text", training_rows: int = TRAINING_ROWS) -> BoostedTrees:
    """Fit trees on up to ``training_rows`` labelled texts, chosen by a hash of their id.

    ``labels`` holds ``doc_id`` and the 0/1 label; rows with a null are left out.
    """
    prepare(documents.sparkSession)
    chosen = (labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("y")).dropna()
              .orderBy(F.xxhash64("_id"), "y").limit(training_rows))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["_id"], "x": [statistics(t) for t in batch["text"]],
                                "y": batch["y"]})

    # The chosen labels are few at any size of the corpus, so they go to the texts.
    rows = (documents.select(F.col(doc_id).alias("_id"), F.col(text).alias("text"))
            .join(F.broadcast(chosen), "_id")
            .mapInPandas(describe, "id long, x array<double>, y int").toPandas())
    rows = rows.sort_values("id", kind="stable")
    x = np.array(rows["x"].tolist(), np.float64).reshape(len(rows), -1)
    return BoostedTrees().fit(x, rows["y"].to_numpy(np.float64))


def quality_score(text: Column | str, model: BoostedTrees) -> Column:
    """Probability, 0 to 1, that a text is of good quality. Null counts as empty."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            if len(batch):
                yield pd.Series(model.score(np.array([statistics(t) for t in batch], np.float64)))
            else:
                yield pd.Series([], dtype="float64")

    return score(text)
