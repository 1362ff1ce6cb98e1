"""Packing: every token once, gapless sequences, hardly any padding."""

import os
from collections import defaultdict

import numpy as np
import pytest

from barlake.llm import bpe, packing

STRATEGIES = packing.combinations_filling(packing.BINS, packing.DEPTH)


def test_combinations_fill_the_window():
    lengths = np.arange(1, packing.BINS + 1)
    assert (lengths @ STRATEGIES == packing.BINS).all()
    assert STRATEGIES.sum(axis=0).max() <= packing.DEPTH
    assert len({tuple(s) for s in STRATEGIES.T}) == STRATEGIES.shape[1]


def test_least_squares_meets_its_conditions():
    random = np.random.default_rng(0)
    a, b = random.random((12, 20)), random.standard_normal(12)
    x = packing.non_negative_least_squares(a, b)
    slope = a.T @ (a @ x - b)
    assert (x >= 0).all() and (slope > -1e-6).all() and np.abs(slope[x > 0]).max(initial=0) < 1e-6


@pytest.mark.parametrize("count", [0, 1, 3, 200, 5000])
def test_pieces_cover_all_tokens_without_padding(count):
    lengths = np.random.default_rng(count).lognormal(6, 1.2, count).astype(np.int64) + 1
    covered, sequences = defaultdict(list), defaultdict(list)
    for piece in packing.plan_pieces(lengths, 2048, STRATEGIES):
        covered[piece.document].append((piece.start, piece.length))
        sequences[piece.sequence].append((piece.offset, piece.length))
    for document, length in enumerate(lengths):
        assert_gapless(covered[document], length)
    ends = [assert_gapless(s, None) for s in sequences.values()]
    assert all(end == 2048 or end & (end - 1) == 0 for end in ends)
    assert sum(end < 2048 for end in ends) <= 11


def assert_gapless(parts, total):
    at = 0
    for start, length in sorted(parts):
        assert start == at and length > 0
        at += length
    assert total is None or at == total
    return at


def test_packed_texts_can_be_put_together_again(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = {1: None, 2: "", 3: "word " * 3000, 4: "short", 5: "short", 6: "one two three " * 150}
    rows = spark.createDataFrame([(k, t, "x") for k, t in texts.items()],
                                 "doc_id long, text string, ids string")
    codec = bpe.shared_codec(spark, path)
    ids = defaultdict(dict)
    for row in packing.packed_sequences(rows, codec, window=512, end_of_document=1).collect():
        ids[row.doc_id][row.start] = np.frombuffer(row.ids, "<u4")
        assert len(ids[row.doc_id][row.start]) == row.length
    for doc_id, text in texts.items():
        whole = np.concatenate([ids[doc_id][k] for k in sorted(ids[doc_id])])
        assert whole[-1] == 1 and bpe.codec(path).decode(whole[:-1]) == (text or "")
    assert packing.packed_sequences(rows.where("doc_id > 9"), codec).count() == 0
