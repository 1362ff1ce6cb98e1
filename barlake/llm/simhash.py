"""Near-duplicate groups by SimHash and generalised-pigeonhole search."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.cells import links_within_cells
from barlake.llm.components import connected_components
from barlake.llm.workers import prepare, stored

BITS = 64
SAMPLE_ROWS = 2000
MOST_KEYS = 64  # per partition and row


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    Letters A-Z are lower-cased and words are split at ASCII white space. Every
    shingle counts as often as it occurs. A text with fewer words than a shingle
    is one shingle; a text without words (or null) has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends[:-1]]
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], 42) for a, b in zip(starts, ends[width - 1:])],
                      dtype="<u8")
    ones = np.zeros(BITS, np.int64)
    for block in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(text: Column | str, shingle_words: int = 3) -> Column:
    """SimHash of a text column as a long (the 64 bits of the fingerprint)."""
    @F.pandas_udf("long")
    def compute(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([simhash(t, shingle_words) for t in batch], dtype="int64")

    return compute(text)


def search_plan(sample: np.ndarray, rows: int, max_distance: int) -> list[tuple[list[int], int]]:
    """Partition the bits and give each partition a distance threshold.

    Returns ``(bits, threshold)`` per partition. If two fingerprints differ in at
    most ``max_distance`` bits, then in some partition they differ in at most its
    threshold, because the thresholds add up to
    ``max_distance - partitions + 1``. Correlated bits share a partition, so that
    the other partitions tell fingerprints apart better. A threshold of -1 means
    that a partition isn't searched. Thresholds come from dynamic programming over
    estimated cost: keys written per row, and pairs that meet in a cell.
    """
    bits = np.unpackbits(sample.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1,
                         bitorder="little").astype(np.float64)
    agree = bits.mean(axis=0)
    agree = agree ** 2 + (1 - agree) ** 2
    centred = bits - bits.mean(axis=0)
    scale = np.sqrt((centred ** 2).mean(axis=0)) + 1e-9
    correlated = np.abs(centred.T @ centred / len(bits) / np.outer(scale, scale))
    best: tuple[float, list[tuple[list[int], int]]] = (math.inf, [])
    for parts in range(2, max_distance + 2):
        groups = _group_bits(correlated, parts)
        costs = [_costs(sample, group, agree, rows, max_distance) for group in groups]
        # table[s] = (cost, thresholds) of the partitions so far whose thresholds add up to s
        table: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for cost in costs:
            step: dict[int, tuple[float, list[int]]] = {}
            for total, (spent, chosen) in table.items():
                for threshold, extra in cost.items():
                    at = total + threshold
                    if at not in step or spent + extra < step[at][0]:
                        step[at] = (spent + extra, [*chosen, threshold])
            table = step
        spent, chosen = table.get(max_distance - parts + 1, (math.inf, []))
        if spent < best[0]:
            best = (spent, list(zip(groups, chosen)))
    return best[1]


def _group_bits(correlated: np.ndarray, parts: int) -> list[list[int]]:
    free, groups = list(range(BITS)), []
    for part in range(parts):
        width = math.ceil(len(free) / (parts - part))
        group = [free.pop(0)]
        while len(group) < width:
            group.append(free.pop(int(np.argmax(correlated[np.ix_(group, free)].sum(axis=0)))))
        groups.append(sorted(group))
    return groups


def _costs(sample: np.ndarray, group: list[int], agree: np.ndarray, rows: int,
           max_distance: int) -> dict[int, float]:
    """Estimated work for each threshold of one partition of bits."""
    mask = np.int64(_signed(sum(1 << b for b in group)))
    part = np.unique(sample)[:SAMPLE_ROWS] & mask
    half = len(part) // 2
    apart = np.bitwise_count((part[:half, None] ^ part[None, half:2 * half]).view(np.uint64))
    spread = np.zeros(len(group) + 1)  # chance of each distance if bits were independent
    spread[0] = 1
    for b in group:
        spread[1:] = spread[1:] * agree[b] + spread[:-1] * (1 - agree[b])
        spread[0] *= agree[b]
    costs = {-1: 0.0}
    for threshold in range(max_distance + 1):
        keys = math.comb(len(group), threshold)
        if threshold and keys > MOST_KEYS:
            break
        seen = (apart <= threshold).mean() if half else 0.0
        chance = max(seen, spread[:threshold + 1].sum())
        costs[threshold] = rows * keys * 20.0 + rows * rows / 2 * chance * (threshold + 1)
    return costs


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _keys(fingerprint: Column, plan: list[tuple[list[int], int]]) -> Column:
    """Cells of a fingerprint: partition values with ``threshold`` bits left open."""
    keys = []
    for group, threshold in plan:
        for k, opened in enumerate(combinations(group, threshold) if threshold >= 0 else ()):
            mask = _signed(sum(1 << b for b in group if b not in opened))
            keys.append(F.xxhash64(F.lit(f"{group[0]}/{k}"), fingerprint.bitwiseAND(F.lit(mask))))
    return F.array(*keys)


def _within(max_distance: int):
    def prepare_frame(frame: pd.DataFrame):
        bits = frame["bits"].to_numpy(np.int64).view(np.uint64)
        return lambda i, j: np.bitwise_count(bits[i] ^ bits[j]) <= max_distance
    return prepare_frame


def simhash_groups(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``bits`` (the fingerprint as a
    long) and ``component_id``, the smallest ``doc_id`` reachable over links.
    Null and empty texts have fingerprint zero and link like any other. Equal
    fingerprints are searched once, however many documents carry them. An empty
    table gives an empty result; other columns are ignored.
    """
    prepare(documents.sparkSession)
    marked = stored(documents.select(F.col(doc_id).alias("doc_id"),
                                     fingerprints(text, shingle_words).alias("bits")), "simhash")
    distinct = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("item")), "simhash-distinct")
    rows = max(1, distinct.count())
    share = min(1.0, 2 * SAMPLE_ROWS / rows)
    sample = np.array([r.bits for r in distinct.select("bits").sample(share, seed=7)
                      .limit(SAMPLE_ROWS).collect()], np.int64)
    if len(sample) < 2:
        sample = np.zeros(2, np.int64)
    plan = search_plan(sample, rows, max_distance)
    cells = distinct.select("item", "bits", F.explode(_keys(F.col("bits"), plan)).alias("cell"))
    groups = connected_components(links_within_cells(cells, _within(max_distance)))
    of_bits = distinct.join(groups, distinct.item == groups.node, "left").select(
        "bits", F.coalesce("component", "item").alias("component_id"))
    return marked.join(of_bits, "bits").select("doc_id", "bits", "component_id")
