"""Identify languages with a small recurrent network over bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.workers import prepare

TRAINING_TEXTS = 4000  # most texts that a model learns from
CUTS = 4  # passages taken from each of them
SPAN = 64  # bytes read at a stretch
LAST_HASH = (1 << 63) - 1
UNKNOWN = "und"


class ByteTagger:
    """A bidirectional gated recurrent network that labels every byte of a text.

    Texts are read in stretches of ``SPAN`` bytes, many at once. Arrays keep the
    units first and the stretches last: ``[units, stretches]``.
    """

    def __init__(self, languages: list[str], units: int = 8, seed: int = 3) -> None:
        self.languages, self.units = languages, units
        random = np.random.default_rng(seed)
        draw = lambda *shape: (random.standard_normal(shape) * 0.3).astype(np.float32)
        # Per direction: input weights by byte, and recurrent weights, for the
        # update gate, the reset gate and the candidate state.
        self.weights = {"out": draw(len(languages), 2 * units),
                        "bias": np.zeros((len(languages), 1), np.float32)}
        for way in ("ahead", "back"):
            self.weights[f"in {way}"] = draw(3 * units, 256)
            self.weights[f"gates {way}"] = draw(2 * units, units)
            self.weights[f"state {way}"] = draw(units, units)

    def _read(self, data: np.ndarray, inside: np.ndarray, way: str, trace: list | None = None) -> np.ndarray:
        """States after each byte, ``[positions, units, stretches]``."""
        u, w = self.units, self.weights
        inputs, gates, change = w[f"in {way}"], w[f"gates {way}"], w[f"state {way}"]
        state = np.zeros((u, data.shape[1]), np.float32)
        states = np.empty((len(data), *state.shape), np.float32)
        for t in range(len(data)) if way == "ahead" else range(len(data) - 1, -1, -1):
            given = inputs[:, data[t]]
            gate = np.tanh((given[:2 * u] + gates @ state) * 0.5) * 0.5 + 0.5
            update, reset = gate[:u], gate[u:]
            fresh = np.tanh(given[2 * u:] + change @ (reset * state))
            if trace is not None:
                trace.append((t, state, update, reset, fresh))
            state = (state + update * (fresh - state)) * inside[t]
            states[t] = state
        return states

    def _probabilities(self, states: np.ndarray) -> np.ndarray:
        logits = self.weights["out"] @ states + self.weights["bias"]
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def _gradients(self, data: np.ndarray, inside: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Backpropagation through time of the mean cross-entropy over positions."""
        u, w = self.units, self.weights
        traces: dict[str, list] = {"ahead": [], "back": []}
        states = np.concatenate([self._read(data, inside, way, traces[way])
                                 for way in ("ahead", "back")], axis=1)
        error = self._probabilities(states)
        error[:, label, np.arange(len(label))] -= 1
        error *= inside[:, None] / inside.sum()
        grads = {"out": np.einsum("tcn,tun->cu", error, states),
                 "bias": error.sum(axis=(0, 2))[:, None]}
        below = np.einsum("cu,tcn->tun", w["out"], error)
        for k, way in enumerate(("ahead", "back")):
            gates, change = w[f"gates {way}"], w[f"state {way}"]
            d_in = np.zeros((256, 3 * u), np.float32)
            d_gates, d_change = np.zeros_like(gates), np.zeros_like(change)
            carried = np.zeros((u, data.shape[1]), np.float32)
            for t, before, update, reset, fresh in reversed(traces[way]):
                d_state = (below[t, k * u:(k + 1) * u] + carried) * inside[t]
                d_fresh = d_state * update * (1 - fresh ** 2)
                through = change.T @ d_fresh
                d_gate = np.concatenate([d_state * (fresh - before) * update * (1 - update),
                                         through * before * reset * (1 - reset)])
                carried = d_state * (1 - update) + through * reset + gates.T @ d_gate
                d_gates += d_gate @ before.T
                d_change += d_fresh @ (reset * before).T
                np.add.at(d_in, data[t], np.concatenate([d_gate, d_fresh]).T)
            grads[f"in {way}"], grads[f"gates {way}"], grads[f"state {way}"] = d_in.T, d_gates, d_change
        return grads

    def fit(self, passages: list[bytes], labels: list[str], steps: int = 200, batch: int = 256,
            rate: float = 0.02, seed: int = 4) -> ByteTagger:
        """Train on passages of up to ``SPAN`` bytes with Adam, languages equally often."""
        random = np.random.default_rng(seed)
        label = np.array([self.languages.index(x) for x in labels])
        by_language = [np.flatnonzero(label == k) for k in range(len(self.languages))]
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            pick = np.array([random.choice(by_language[k])
                             for k in random.integers(len(self.languages), size=batch)])
            data, inside, _ = _stretches([passages[i] for i in pick])
            for name, gradient in self._gradients(data, inside, label[pick]).items():
                mean, square = moments[name]
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient ** 2 - square)
                pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
                self.weights[name] -= pace * (mean / (1 - 0.9 ** step)) / (
                    np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        return self

    def pooled(self, texts: list[bytes], block: int = 4096) -> np.ndarray:
        """Mean probabilities of the languages over all bytes of each text."""
        data, inside, owner = _stretches(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        for at in range(0, data.shape[1], block):
            part, mask = data[:, at:at + block], inside[:, at:at + block]
            states = np.concatenate([self._read(part, mask, way) for way in ("ahead", "back")], axis=1)
            found = (self._probabilities(states) * mask[:, None]).sum(axis=0)
            np.add.at(sums, owner[at:at + block], found.T)
        return sums / np.maximum(1, [[len(t)] for t in texts])


def _stretches(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into columns of ``SPAN`` bytes; which cells are filled; whose they are."""
    counts = np.array([-(-len(t) // SPAN) for t in texts], np.int64)
    owner = np.repeat(np.arange(len(texts)), counts)
    data = np.frombuffer(b"".join(t.ljust(int(n) * SPAN, b"\0") for t, n in zip(texts, counts)), np.uint8)
    left = np.array([len(t) for t in texts], np.int64)[owner]
    left = left - SPAN * (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts))
    inside = (np.arange(SPAN)[:, None] < left).astype(np.float32)
    return np.ascontiguousarray(data.reshape(-1, SPAN).T), inside, owner


def train(documents: DataFrame, text: str = "text", lang: str = "lang",
          training_texts: int = TRAINING_TEXTS) -> ByteTagger:
    """Fit a tagger on passages of up to ``training_texts`` texts with a language.

    Every language has an equal share of them, and at least one: of its distinct
    texts, those with the smallest hashes. So the same texts give the same model,
    however often and in what order they are stored. Without any such text the
    model knows no language.
    """
    spark = prepare(documents.sparkSession)
    labelled = (documents.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
                .where(F.length("text") > 0)
                .withColumn("order", F.shiftrightunsigned(F.xxhash64("text"), 1)))
    languages = labelled.groupBy("lang").agg(
        F.approx_count_distinct("order").alias("n"), F.min("order").alias("first")).collect()
    if not languages:
        return ByteTagger([])
    share = max(1, training_texts // len(languages))
    # Hashes are spread evenly, so a bound on them leaves about twice the share to sort.
    bounds = spark.createDataFrame(
        [(r["lang"], max(r["first"], LAST_HASH * min(r["n"], 2 * share + 50) // r["n"]))
         for r in languages], "lang string, bound long")
    data = F.col("text").cast("binary")
    spare = F.greatest(F.length(data) - SPAN, F.lit(0))
    passages = F.array(*[F.substring(data, F.floor(spare * k / (CUTS - 1)).cast("int") + 1, F.lit(SPAN))
                         for k in range(CUTS)])
    # Each task first drops its own copies, so a text in every row shuffles few rows.
    rows = (labelled.join(F.broadcast(bounds), "lang").where("order <= bound")
            .select("lang", "order", passages.alias("passage")).distinct().toPandas())
    rows = rows.sort_values(["lang", "order"]).groupby("lang").head(share).explode("passage")
    rows = rows.sort_values(["lang", "passage"], kind="stable")
    return ByteTagger(sorted(rows["lang"].unique())).fit(
        [bytes(p) for p in rows["passage"]], rows["lang"].tolist())


def identified(text: Column | str, model: ByteTagger) -> Column:
    """The language of a text and its pooled probability, as ``lang_pred`` and ``score``.

    A null text, or one without a letter, is ``und`` with score 0.
    """
    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lettered = [t is not None and any(map(str.isalpha, t)) for t in batch]
            out = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0}, index=range(len(batch)))
            at = np.flatnonzero(lettered)
            if len(at) and model.languages:
                found = model.pooled([batch.iloc[k].encode("utf-8", "surrogatepass") for k in at])
                best = found.argmax(axis=1)
                out.loc[at, "lang_pred"] = np.array(model.languages, object)[best]
                out.loc[at, "score"] = np.clip(found[np.arange(len(at)), best], 0, 1)
            yield out

    return identify(text)
