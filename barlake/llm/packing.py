"""Pack tokenized documents into training sequences of one length."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.workers import prepare

BINS = 64  # lengths are counted in steps of a 64th of the window
DEPTH = 3  # most documents that one planned combination holds
CHUNK_TOKENS = 4_000_000  # tokens planned together: 16 MB in a task


class Piece(NamedTuple):
    document: int
    start: int
    length: int
    sequence: int
    offset: int


def combinations_filling(bins: int, depth: int) -> np.ndarray:
    """All multisets of up to ``depth`` lengths that add up to ``bins``, as counts."""
    found = []

    def extend(counts: list[int], left: int, least: int, more: int) -> None:
        if not left:
            found.append(counts)
        elif more:
            for length in range(least, left + 1):
                if length == left or length * 2 <= left:
                    grown = counts.copy()
                    grown[length - 1] += 1
                    extend(grown, left - length, length, more - 1)

    extend([0] * bins, bins, 1, depth)
    return np.array(found, np.float64).T


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 with the least ``|a x - b|``, by the active-set method."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    gram, target = a.T @ a, a.T @ b
    slack = 1e-9 * max(1.0, np.abs(target).max())
    for _ in range(3 * len(b)):
        gradient = np.where(active, -np.inf, target - gram @ x)
        if gradient.max() <= slack:
            break
        active[int(gradient.argmax())] = True
        while True:
            at = np.flatnonzero(active)
            solved = np.linalg.lstsq(gram[np.ix_(at, at)], target[at], rcond=None)[0]
            if (solved > 0).all():
                x[:] = 0
                x[at] = solved
                break
            low = solved <= 0
            step = (x[at][low] / (x[at][low] - solved[low] + 1e-300)).min()
            x[at] += step * (solved - x[at])
            active[at[x[at] <= 1e-12]] = False
            x[~active] = 0
    return x


def plan_pieces(lengths: np.ndarray, window: int, strategies: np.ndarray) -> list[Piece]:
    """Cut and place documents so that sequences are full.

    Whole windows of long documents stand alone. The rests are counted by length,
    and least squares gives how often each combination of lengths that fills a
    window is used. Documents beyond the rounded plan, and those of the loosest
    combinations, are cut to fill what the others leave open, then the remaining
    windows. Only the end is shorter: it is split into sequences whose lengths are
    powers of two.
    """
    pieces: list[Piece] = []
    sequence = 0
    for document in np.flatnonzero(lengths >= window).tolist():
        for k in range(int(lengths[document]) // window):
            pieces.append(Piece(document, k * window, window, sequence, 0))
            sequence += 1
    rest = lengths % window
    bins = len(strategies)
    bin_of = -(-rest * bins // window)
    waiting = [np.flatnonzero(bin_of == k).tolist() for k in range(bins + 1)]
    counts = np.array([len(w) for w in waiting[1:]], np.float64)
    repeats = np.round(non_negative_least_squares(strategies, counts)).astype(int)
    groups = []
    for k in np.argsort(-repeats, kind="stable"):
        need = [(int(b) + 1, int(strategies[b, k])) for b in np.flatnonzero(strategies[:, k])]
        for _ in range(min([repeats[k], *(len(waiting[b]) // n for b, n in need)])):
            groups.append([waiting[b].pop() for b, n in need for _ in range(n)])
    pool = [d for w in waiting[1:] for d in w]
    gaps = np.array([window - int(rest[g].sum()) for g in groups], np.int64)
    spare, opened = int(rest[pool].sum()) if pool else 0, int(gaps.sum())
    order = np.argsort(-gaps, kind="stable").tolist()
    while order and spare < opened:
        loosest = order.pop(0)
        pool += groups[loosest]
        spare += window - int(gaps[loosest])
        opened -= int(gaps[loosest])
    stream = [(d, int(lengths[d] - rest[d]), int(rest[d])) for d in reversed(pool)]

    def fill(sequence: int, offset: int, size: int) -> None:
        while size:
            document, start, length = stream.pop()
            taken = min(size, length)
            pieces.append(Piece(document, start, taken, sequence, offset))
            if taken < length:
                stream.append((document, start + taken, length - taken))
            offset, size = offset + taken, size - taken

    for k in order:
        offset = 0
        for document in groups[k]:
            length = int(rest[document])
            pieces.append(Piece(document, int(lengths[document]) - length, length, sequence, offset))
            offset += length
        fill(sequence, offset, window - offset)
        sequence += 1
    left = spare - opened
    while left:
        size = min(window, 1 << (left.bit_length() - 1)) if left < window else window
        fill(sequence, 0, size)
        sequence, left = sequence + 1, left - size
    return pieces


def packed_sequences(documents: DataFrame, codec: Broadcast, window: int = 2048,
                     end_of_document: int = 1, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """Tokenize documents and pack them into sequences of ``window`` tokens.

    Each document is its tokens and ``end_of_document``; a null text counts as
    empty. Returns one row per piece: ``doc_id``, ``start`` (tokens of its document
    before it), ``length``, ``ids`` (its tokens as little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Every token lies
    in exactly one piece. Each task plans about ``CHUNK_TOKENS`` at a time and
    nothing is shuffled; a sequence is shorter than the window only at the end of a
    chunk, and its length is then a power of two. Rows with equal ids are packed as
    separate documents, and null ids stay null; other columns are ignored.
    """
    prepare(documents.sparkSession)
    strategies = combinations_filling(BINS, DEPTH)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 33
        held: list[tuple] = []
        size = 0
        for batch in batches:
            ids, ends = codec.value.encode(batch["text"].tolist())
            ids = np.insert(ids, ends, end_of_document).astype("<u4")
            ends = ends + np.arange(1, len(ends) + 1)
            held.append((batch["doc_id"].to_numpy(), batch["unnamed"].to_numpy(bool), ids,
                         np.diff(ends, prepend=0)))
            size += len(ids)
            if size >= CHUNK_TOKENS:
                out = _packed(held, window, strategies, first)
                first, held, size = int(out["sequence_id"].max()) + 1, [], 0
                yield out
        if size:
            yield _packed(held, window, strategies, first)

    # A null among the ids would turn a batch of them into floats, which round large ones.
    named = documents.select(F.coalesce(doc_id, F.lit(0)).alias("doc_id"),
                             F.col(doc_id).isNull().alias("unnamed"), F.col(text).alias("text"))
    return named.mapInPandas(
        pack, "doc_id long, start long, length long, ids binary, doc_tokens long, "
              "sequence_id long, offset long")


def _packed(held: list[tuple], window: int, strategies: np.ndarray, first: int) -> pd.DataFrame:
    names, unnamed, ids, lengths = (np.concatenate(part) for part in zip(*held))
    begin = np.cumsum(lengths) - lengths
    pieces = np.array(plan_pieces(lengths, window, strategies), np.int64)
    document, start, length, sequence, offset = pieces.T
    at = begin[document] + start
    return pd.DataFrame({
        "doc_id": pd.arrays.IntegerArray(names[document].astype(np.int64), unnamed[document]),
        "start": start, "length": length,
        "ids": [ids[a:b].tobytes() for a, b in zip(at.tolist(), (at + length).tolist())],
        "doc_tokens": lengths[document], "sequence_id": first + sequence, "offset": offset})
