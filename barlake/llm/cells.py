"""Compare the rows that share a hash cell, without listing all pairs.

Candidate search by hashing puts similar items in common cells. A cell can be
hot, so its rows are dealt into blocks of bounded size and every pair of blocks
is a separate group of rows: no task ever holds a whole hot cell, and no pair
of rows is written anywhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.workers import join_groups, stored

BLOCK_ROWS = 2048


def block_pairs(rows: DataFrame, cell: str, item: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``lo`` and ``hi``: the pairs of blocks that a row takes part in.

    Rows alone in their cell are left out. A row's own block is ``mine``.
    """
    sizes = stored(rows.groupBy(cell).agg(F.count("*").alias("n")).where("n > 1"), "cell-sizes")
    blocks = F.ceil(F.col("n") / block_rows).cast("int")
    return (join_groups(rows, sizes, [cell])
            .withColumn("mine", F.pmod(F.xxhash64(item), blocks).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("lo", F.least("mine", "_other"))
            .withColumn("hi", F.greatest("mine", "_other"))
            .drop("n", "_other"))


def compare_blocks(pairs: DataFrame, cell: str, item: str, schema: str,
                   compare: Callable[[pd.DataFrame, np.ndarray], pd.DataFrame]) -> DataFrame:
    """Apply ``compare`` to whole groups of rows with equal ``(cell, lo, hi)``.

    ``compare`` gets a frame of complete groups, sorted, with ``end``: for each
    row the position after its group's last row.
    """
    keys = [cell, "lo", "hi"]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            last = (batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy()
            first = len(batch) - int(np.argmin(last[::-1])) if not last.all() else 0
            if first == 0 and held and (held[-1][keys].iloc[-1] == batch[keys].iloc[-1]).all():
                held.append(batch)  # the group goes on
                continue
            whole = pd.concat([*held, batch.iloc[:first]], ignore_index=True)
            held = [batch.iloc[first:]]
            if len(whole):
                yield compare(whole, _group_ends(whole[keys]))
        if held:
            whole = pd.concat(held, ignore_index=True)
            yield compare(whole, _group_ends(whole[keys]))

    return (pairs.repartition(*keys).sortWithinPartitions(*keys, item)
            .mapInPandas(scan, schema))


def _group_ends(keys: pd.DataFrame) -> np.ndarray:
    new = np.ones(len(keys), bool)
    new[1:] = (keys.to_numpy()[1:] != keys.to_numpy()[:-1]).any(axis=1)
    starts = np.flatnonzero(new)
    return np.append(starts[1:], len(keys))[np.cumsum(new) - 1]


def pairs_at_distance(end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions ``(i, i + d)`` within groups, for d = 1, 2, ... while there are any."""
    i, d = np.arange(len(end)), 1
    while len(i := i[i + d < end[i]]):
        yield i, i + d
        d += 1


class Linker:
    """Union-find over row positions, in whole numpy steps."""

    def __init__(self, size: int) -> None:
        self.parent = np.arange(size)

    def roots(self, i: np.ndarray) -> np.ndarray:
        r = self.parent[i]
        while (up := self.parent[r]).tobytes() != r.tobytes():
            r = up
        self.parent[i] = r
        return r

    def link(self, i: np.ndarray, j: np.ndarray) -> None:
        while len(i):
            a, b = self.roots(i), self.roots(j)
            apart = a != b
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(self.parent, np.maximum(a, b), np.minimum(a, b))


def links_within_cells(rows: DataFrame, similar: Callable[[pd.DataFrame], Callable],
                       cell: str = "cell", item: str = "item") -> DataFrame:
    """Edges ``(a, b)`` that connect all rows linked inside any one cell.

    ``similar(frame)`` prepares a frame and returns ``f(i, j) -> mask`` over row
    positions. Pairs already connected within their group are not compared
    again, and each group yields at most one edge per row.
    """
    def connect(frame: pd.DataFrame, end: np.ndarray) -> pd.DataFrame:
        linker, check = Linker(len(frame)), similar(frame)
        for i, j in pairs_at_distance(end):
            open_ = linker.roots(i) != linker.roots(j)
            i, j = i[open_], j[open_]
            if len(i):
                found = check(i, j)
                linker.link(i[found], j[found])
        ids = frame[item].to_numpy()
        root = linker.roots(np.arange(len(frame)))
        joined = ids != ids[root]
        return pd.DataFrame({"a": ids[joined], "b": ids[root][joined]})

    return compare_blocks(block_pairs(rows, cell, item), cell, item, "a long, b long", connect)
