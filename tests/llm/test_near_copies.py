"""Near-duplicate groups of texts and vectors against brute force."""

import math
import random

import numpy as np
import pytest
import xxhash

from barlake.llm import cells, lattice, simhash


def smallest_reachable(names, linked):
    """Component of every item by repeated minimum over its neighbours."""
    names = np.array(names)
    while True:
        new = np.array([names[row].min() for row in linked])
        if (new == names).all():
            return names.tolist()
        names = new


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + size]), 42)
              for k in range(len(words) - size + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    for text in (None, "", " \n", "One", "one TWO", "É a b c d a b c", "x " * 100):
        assert simhash.simhash(text) % 2 ** 64 == plain_simhash(text)


@pytest.mark.parametrize("rows", [10, 100_000, 10 ** 9])
def test_search_plan_misses_no_pair(rows):
    """Any three flipped bits leave some partition within its threshold."""
    random_ = np.random.default_rng(2)
    sample = random_.integers(-2 ** 63, 2 ** 63, 500, dtype=np.int64)
    plan = simhash.search_plan(sample, rows, 3)
    assert sorted(b for bits, _ in plan for b in bits) == list(range(64))
    assert sum(t for _, t in plan) == 3 - len(plan) + 1
    for _ in range(2000):
        flipped = set(random_.choice(64, 3, replace=False).tolist())
        assert any(len(flipped & set(bits)) <= threshold for bits, threshold in plan)


def test_text_groups(spark):
    pick = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    base = [[pick.choice(words) for _ in range(300)] for _ in range(20)]
    texts = [None, "", "  "]
    for text in base:
        for _ in range(6):  # copies with up to four words changed
            copy = text.copy()
            for _ in range(pick.randrange(5)):
                copy[pick.randrange(300)] = pick.choice(words)
            texts.append(" ".join(copy))
    texts += texts[3:6]
    ids = list(range(5, 5 + len(texts)))
    rows = spark.createDataFrame([(i, t, i) for i, t in zip(ids, texts)],
                                 "doc_id long, text string, bits long")
    found = {r.doc_id: r for r in simhash.simhash_groups(rows).collect()}
    bits = [plain_simhash(t) for t in texts]
    linked = [[j for j, b in enumerate(bits) if (a ^ b).bit_count() <= 3] for a in bits]
    assert [found[i].bits % 2 ** 64 for i in ids] == bits
    assert [found[i].component_id for i in ids] == smallest_reachable(ids, linked)
    assert simhash.simhash_groups(rows.where("doc_id < 0")).count() == 0


def test_nearest_lattice_point():
    points = np.random.default_rng(1).normal(0, 2, (300, 8))
    home = lattice.nearest_e8(points)
    assert ((home % 2 == home[:, :1] % 2).all() and (home.sum(axis=1) % 4 == 0).all())
    distance = ((points - home / 2) ** 2).sum(axis=1)
    for neighbour in lattice.NEIGHBOURS:  # no neighbour is nearer
        assert (((points - (home + neighbour) / 2) ** 2).sum(axis=1) >= distance - 1e-9).all()


@pytest.mark.parametrize("grid", lattice.GRIDS)
@pytest.mark.parametrize("dim", [64, 384])
def test_lattice_finds_pairs_at_the_bound(grid, dim):
    """Nearly all pairs at cosine 0.95 meet in a cell, and few unrelated ones do."""
    random_ = np.random.default_rng(4)
    one, other = random_.standard_normal((2, 2000, dim))
    one /= np.linalg.norm(one, axis=1)[:, None]
    other -= (one * other).sum(axis=1)[:, None] * one
    other /= np.linalg.norm(other, axis=1)[:, None]
    a = lattice.lattice_cells(one, grid)
    b = lattice.lattice_cells(0.95 * one + math.sqrt(1 - 0.95 ** 2) * other, grid)
    assert np.mean([bool(set(x) & set(y)) for x, y in zip(a.tolist(), b.tolist())]) > 0.99
    _, sizes = np.unique(a, return_counts=True)
    assert (sizes * (sizes - 1)).sum() / len(a) ** 2 < 3 * grid.met


def test_cells_get_finer_as_vectors_grow():
    grids = [lattice.cheapest_grid(10 ** k) for k in range(10)]
    assert grids == sorted(grids, key=lattice.GRIDS.index) and set(grids) == set(lattice.GRIDS)


def test_vectors_with_repeated_and_missing_ids(spark):
    large = 2 ** 60 + 1  # not a whole number in double precision
    rows = [(large, [1.0, 0.0]), (None, [1.0, 0.01]), (3, [0.0, 1.0]), (3, [-1.0, 0.0]), (9, [-1.0, 0.0]),
            (None, [0.0, -1.0]), (5, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = sorted(map(tuple, lattice.similar_vectors(table).collect()), key=str)
    assert found == sorted([(large, 1, large, True), (None, 1, large, None), (3, 0, 3, True), (3, 1, 3, True),
                            (9, 1, 3, False), (None, 0, None, None), (5, 0, 5, True)], key=str)


def test_vector_groups(spark, monkeypatch):
    monkeypatch.setattr(cells, "BLOCK_ROWS", 16)
    random_ = np.random.default_rng(5)
    centres = random_.standard_normal((12, 32))
    vectors = []
    for k, centre in enumerate(centres):
        noise = random_.standard_normal((5 + 8 * (k % 4), 32))
        vectors += list(centre + noise * (0.1 + 0.02 * k))
    vectors += [vectors[0], vectors[0] * 7, -vectors[0]]
    rows = [(k, [float(np.float32(x)) for x in v]) for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [math.nan] + [1.0] * 31, [math.inf] + [1.0] * 31,
           [1.0, 2.0]]
    rows += [(1000 + k, v) for k, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {r.vec_id: r for r in lattice.similar_vectors(table).collect()}
    units = np.array([v for _, v in rows[:len(vectors)]])
    units /= np.linalg.norm(units, axis=1)[:, None]
    near = units @ units.T >= 0.95
    ids = list(range(len(vectors)))
    assert len(found) == len(rows)
    assert [found[i].n_links for i in ids] == (near.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in ids] == smallest_reachable(
        ids, [np.flatnonzero(row) for row in near])
    for k in range(1000, 1000 + len(odd)):
        assert (found[k].n_links, found[k].component_id, found[k].kept) == (0, k, True)
    assert lattice.similar_vectors(table.where("vec_id < 0")).count() == 0


def test_blocks_of_a_hot_cell_meet_each_other(spark):
    """A chain of links survives when its cell is dealt into many blocks."""
    rows = spark.createDataFrame([(7, k) for k in range(100)] + [(8, 500)], "cell long, item long")
    pairs = cells.block_pairs(rows, "cell", "item", block_rows=10)
    assert pairs.select("lo", "hi").distinct().count() == 55
    assert pairs.where("item = 500").count() == 0
    met = {(r.lo, r.hi) for r in pairs.select("lo", "hi").collect()}
    assert all(lo <= hi for lo, hi in met)
