"""Near-duplicate vectors by hashing to E8 lattice cells."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from barlake.llm.cells import block_pairs, compare_blocks, links_within_cells, pairs_at_distance
from barlake.llm.components import connected_components
from barlake.llm.workers import join_groups, prepare, stored

PROBES = 4


class Grid(NamedTuple):
    """How fine the cells are. Each of ``tables`` tables projects vectors to ``lattices`` times
    8 numbers, multiplied by ``scale``; a cell is one point of each lattice. Of all pairs of
    unrelated vectors, a share ``met`` shares a cell in any table."""

    lattices: int
    scale: float
    tables: int
    met: float


# Each finds over 99 % of the pairs at cosine 0.95. Shares were measured on random vectors.
GRIDS = (Grid(2, 0.55, 5, 6e-4), Grid(3, 0.5, 10, 2e-5), Grid(3, 0.6, 17, 3e-6))


def cheapest_grid(rows: int) -> Grid:
    """The grid with the least estimated work: finer cells write more rows but compare fewer pairs."""
    return min(GRIDS, key=lambda g: 20 * g.tables * (1 + PROBES) + rows * g.met)


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """The E8 lattice point nearest to each row of 8 numbers, doubled to be whole.

    E8 is D8 (whole numbers with an even sum) and D8 shifted by one half.
    """
    best, least = None, None
    for shift in (0.0, 0.5):
        moved = points - shift
        near = np.round(moved)
        off = moved - near
        odd = np.flatnonzero(near.sum(axis=1) % 2)
        worst = np.abs(off[odd]).argmax(axis=1)
        near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
        near += shift
        distance = ((points - near) ** 2).sum(axis=1)
        if best is None:
            best, least = near, distance
        else:
            best = np.where((distance < least)[:, None], near, best)
    return np.round(2 * best).astype(np.int64)


def _shortest_vectors() -> np.ndarray:
    """The 240 shortest vectors of E8, doubled: from a lattice point to its neighbours."""
    found = []
    for i, j in combinations(range(8), 2):
        for a, b in product((-2, 2), repeat=2):
            found.append([a if k == i else b if k == j else 0 for k in range(8)])
    found += [signs for signs in product((-1, 1), repeat=8) if signs.count(-1) % 2 == 0]
    return np.array(found, np.int64)


NEIGHBOURS = _shortest_vectors()


def lattice_cells(units: np.ndarray, grid: Grid = GRIDS[0], seed: int = 5) -> np.ndarray:
    """Cell numbers of unit vectors: per table its own cell and ``PROBES`` near ones."""
    dim, width = units.shape[1], 8 * grid.lattices
    random = np.random.default_rng([seed, dim])
    weights = random.integers(1, 2 ** 62, size=width, dtype=np.int64) | 1
    parts = [slice(k, k + 8) for k in range(0, width, 8)]
    steps = np.concatenate([(NEIGHBOURS * weights[part]).sum(axis=1) for part in parts])
    cells = np.empty((len(units), grid.tables, 1 + PROBES), np.int64)
    for table in range(grid.tables):
        points = units @ (random.standard_normal((dim, width)) * grid.scale) + random.uniform(0, 1, width)
        home = np.concatenate([nearest_e8(points[:, part]) for part in parts], axis=1)
        # The nearest of the neighbouring lattice points have the largest product with the offset.
        offset = points - home / 2
        closeness = np.concatenate([offset[:, part] @ NEIGHBOURS.T for part in parts], axis=1)
        near = np.argpartition(-closeness, PROBES - 1, axis=1)[:, :PROBES]
        own = (home * weights).sum(axis=1)
        cells[:, table] = np.column_stack([own, own[:, None] + steps[near]]) * 1_000_003 + table * 7_919 + dim
    return cells.reshape(len(units), -1)


@F.pandas_udf(BinaryType())
def _packed(vectors: pd.Series) -> pd.Series:
    """Vectors as bytes of four-byte numbers; None where they have no direction."""
    packed = []
    for vector in vectors:
        values = None if vector is None else np.array(vector, dtype="<f4")
        good = values is not None and np.isfinite(values).all() and values.any()
        packed.append((values + np.float32(0)).tobytes() if good else None)
    return pd.Series(packed, dtype=object)


def _matrix(packed: pd.Series) -> np.ndarray:
    """Unit vectors, in double precision."""
    rows = np.frombuffer(b"".join(packed), "<f4").reshape(len(packed), -1).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # no overflow or underflow in the squares
    return rows / np.sqrt((rows ** 2).sum(axis=1, keepdims=True))


def _by_length(units: pd.Series) -> Iterator[np.ndarray]:
    """Positions of the vectors of each dimension."""
    sizes = units.str.len().to_numpy()
    for size in np.unique(sizes):
        yield np.flatnonzero(sizes == size)


def _pairwise_cosine(units: pd.Series):
    """``f(i, j)``: cosines of pairs of positions; 0 where the dimensions differ."""
    sizes = units.str.len().to_numpy()
    row, matrices = np.zeros(len(units), np.int64), {}
    for at in _by_length(units):
        row[at] = np.arange(len(at))
        matrices[sizes[at[0]]] = _matrix(units.iloc[at])

    def cosine(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        out = np.zeros(len(i))
        for size, matrix in matrices.items():
            same = np.flatnonzero((sizes[i] == size) & (sizes[j] == size))
            out[same] = np.einsum("ij,ij->i", matrix[row[i[same]]], matrix[row[j[same]]])
        return out

    return cosine


def similar_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                    min_cosine: float = 0.95, grid: Grid | None = None) -> DataFrame:
    """Groups of vectors linked by a cosine of at least ``min_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable over links) and ``kept``
    (whether that is the row's own id). A vector that is null, empty, zero or
    holds a null or non-finite component links with nothing, nor do vectors of
    different dimensions. Rows with a null id link like others, but a component has
    a null id, and its rows a null ``kept``, only if none of them has an id. Rows
    that share an id are judged each by its own vector. An empty table gives an
    empty result; other columns are ignored.

    Components are read as four-byte numbers. Random projections of the vectors are
    decoded to E8 lattice points in several tables. Vectors meet in their own and in
    the nearest neighbouring cells, and a pair counts only if its cosine, in double
    precision, reaches the bound. Equal vectors are searched once. ``grid`` sets how
    fine the cells are; by default that follows the number of vectors. The grids at
    hand suit bounds of 0.95 and more: a lower ``min_cosine`` needs more tables.
    """
    prepare(vectors.sparkSession, 10_000)
    units = stored(vectors.select(F.col(vec_id).alias("vec_id"), _packed(embedding).alias("unit"))
                   .withColumn("key", F.md5("unit")), "units")
    distinct = stored(
        units.where("unit is not null").groupBy("key").agg(
            F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.first("unit").alias("unit"))
        .withColumn("item", F.monotonically_increasing_id()), "distinct-units")
    grid = grid or cheapest_grid(distinct.count())

    def hash_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in _by_length(batch["unit"]) if len(batch) else ():
                part = batch.iloc[at]
                cells = lattice_cells(_matrix(part["unit"]), grid)
                yield pd.DataFrame({"item": np.repeat(part["item"].to_numpy(), cells.shape[1]),
                                    "unit": np.repeat(part["unit"].to_numpy(), cells.shape[1]),
                                    "cell": cells.ravel()})

    cells = distinct.select("item", "unit").mapInPandas(
        hash_cells, "item long, unit binary, cell long")

    def linked(frame: pd.DataFrame):
        cosine = _pairwise_cosine(frame["unit"])
        return lambda i, j: cosine(i, j) >= min_cosine

    groups = connected_components(links_within_cells(cells, linked))
    grouped = stored(distinct.join(groups, distinct.item == groups.node).drop("node"), "grouped-vectors")
    names = stored(grouped.groupBy("component").agg(
        F.min("first").alias("component_id"), F.count("*").alias("n")), "component-names")
    named = join_groups(grouped.select("item", "component"), names, ["component"]).select("item", "component_id")
    of_key = (distinct.join(named, "item", "left").join(_count_links(grouped, min_cosine), "item", "left")
              .select("key", F.coalesce("component_id", "first").alias("component_id"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return units.join(of_key, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))


def _count_links(grouped: DataFrame, min_cosine: float) -> DataFrame:
    """For each distinct vector of a component, how many vectors of others it links with.

    Vectors within half the largest linked angle of a component's centre are all
    linked with each other, so that they need no comparison; in a group of near
    copies those are nearly all. The rest are compared with their component.
    """
    size = grouped.agg(F.max(F.length("unit"))).first()[0] or 4

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"component": batch["component"],
                                "v": [_matrix(pd.Series([u]))[0] for u in batch["unit"]]})

    # A component can hold a third of all vectors, so joins with these tables split large ones.
    centres = stored(
        grouped.select("component", "unit").mapInPandas(unpack, "component long, v array<double>")
        .groupBy("component")
        .agg(F.array(*[F.avg(F.get("v", F.lit(k))) for k in range(size // 4)]).alias("centre"),
             F.count("*").alias("n")), "component-centres")
    bound = np.sqrt((1 + min_cosine) / 2) + 1e-9  # the cosine of half the angle

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            inner = []
            for unit, centre in zip(batch["unit"], batch["centre"]):
                vector = _matrix(pd.Series([unit]))[0]
                middle = np.asarray(centre, np.float64)[:len(vector)]
                norm = np.sqrt(middle @ middle)
                inner.append(bool(norm > 0 and vector @ middle >= bound * norm))
            yield batch.drop(columns="centre").assign(inner=inner)

    marked = stored(join_groups(grouped, centres, ["component"]).select(
        "component", "item", "copies", "unit", "centre").mapInPandas(
            mark, "component long, item long, copies long, unit binary, inner boolean"), "inner-vectors")
    totals = stored(marked.groupBy("component").agg(
        F.sum(F.when(F.col("inner"), F.col("copies")).otherwise(0)).alias("inside"),
        F.count_if(~F.col("inner")).alias("outside"), F.count("*").alias("n")), "component-totals")
    counted = join_groups(marked, totals, ["component"]).drop("n")
    inside = counted.where("inner").select("item", (F.col("inside") - F.col("copies")).alias("links"))
    mixed = counted.where("outside > 0").drop("inside", "outside")

    def count(frame: pd.DataFrame, end: np.ndarray) -> pd.DataFrame:
        cosine, links = _pairwise_cosine(frame["unit"]), np.zeros(len(frame), np.int64)
        copies, inner = frame["copies"].to_numpy(), frame["inner"].to_numpy(bool)
        mine, one = frame["mine"].to_numpy(), (frame["lo"] == frame["hi"]).to_numpy()
        for i, j in pairs_at_distance(end):
            # Two rows of one block are compared where that block meets itself.
            wanted = ~(inner[i] & inner[j]) & (one[i] | (mine[i] != mine[j]))
            i, j = i[wanted], j[wanted]
            near = cosine(i, j) >= min_cosine
            np.add.at(links, i[near], copies[j[near]])
            np.add.at(links, j[near], copies[i[near]])
        return pd.DataFrame({"item": frame["item"], "links": links})

    compared = compare_blocks(block_pairs(mixed, "component", "item"), "component", "item",
                              "item long, links long", count)
    return inside.unionByName(compared).groupBy("item").agg(F.sum("links").alias("links"))
