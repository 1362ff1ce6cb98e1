"""The corpus jobs over a small folder of tables, compared with working out each column by hand."""

import binascii
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tokenizers
import xxhash

from barlake.llm import queries

LARGE = 2 ** 53 + 1


def prose(pick, words):
    return " ".join("".join(pick.choice("abcdefghij") for _ in range(pick.randrange(2, 9))) for _ in range(words))


def made_up_texts():
    """Prose in two made-up languages, copies, shared passages, repeated lines, junk and odd texts."""
    pick, texts = random.Random(21), {}
    shared, lines = prose(pick, 60), "\n".join(prose(pick, 12) for _ in range(5))
    for k in range(60):
        texts[k] = (prose(pick, 70), "aa") if k % 2 else (prose(pick, 70).upper().replace("A", "Ü"), "bb")
    texts |= {100: (texts[1][0], "aa"), 101: (texts[1][0] + " end", "aa"), 102: (prose(pick, 40) + shared, "aa"),
              103: (prose(pick, 40) + "é" + shared, "aa"), 104: (lines, None), 105: ("x\n" + lines + "\ny", None),
              106: (None, "aa"), 107: ("", None), 108: (" \n\t", "bb"), 109: ("12 !", None), 110: ("Short one", None),
              111: ("one two three " * 40, None), 112: ("<|endoftext|>😀 don't", "aa"), LARGE: ("語" * 300, None)}
    return texts


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder, texts = str(tmp_path_factory.mktemp("corpus")), made_up_texts()
    spark.createDataFrame([(k, t, lang, "s", len(t or "")) for k, (t, lang) in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long"
                          ).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, k % 2, 0) for k in range(60)], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{folder}/labels.parquet")
    return folder, {k: t or "" for k, (t, _) in texts.items()}


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def by_id(frame):
    rows = frame.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def sha256(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_encoding_digests(spark, corpus, tokenizer):
    found = by_id(queries.encode_and_decode(spark, corpus[0]))
    for k, text in corpus[1].items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert tuple(found.pop(k)) == (k, len(ids), sha256(",".join(map(str, ids))),
                                       sha256(tokenizer.decode(ids, skip_special_tokens=False)))
    assert not found


def test_packed_pieces_hold_each_token_once(spark, corpus, tokenizer):
    pieces, sequences = {}, {}
    for r in queries.pack_documents(spark, corpus[0]).collect():
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert set(pieces) == set(corpus[1])
    for k, text in corpus[1].items():
        ids, at = [*tokenizer.encode(text, add_special_tokens=False).ids, 1], 0
        for r in sorted(pieces[k], key=lambda r: r.start):
            part = np.array(ids[at:at + r.length], "<u4").tobytes()
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), binascii.crc32(part))
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 2048


def test_rule_counts(spark, corpus):
    found = by_id(queries.judge_by_rules(spark, corpus[0]))
    for k, text in corpus[1].items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {i + j for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        r = found[k]
        assert tuple(r)[1:7] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                 len(lines) - len(set(lines)), len(covered), failed), k
        assert not (r.kept and failed)
    assert found[1].kept


def test_fingerprints_and_groups(spark, corpus):
    prints = {}
    for k, text in corpus[1].items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[k] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {k: k for k in prints}
    for _ in prints:
        group = {k: min(group[j] for j in prints if (prints[k] ^ prints[j]).bit_count() <= 3) for k in prints}
    assert {tuple(r) for r in queries.simhash_components(spark, corpus[0]).collect()} == {
        (k, f"{p:016x}", group[k]) for k, p in prints.items()}


def test_removed_passages(spark, corpus):
    found = by_id(queries.remove_repeated_passages(spark, corpus[0]))
    data = {k: t.encode() for k, t in corpus[1].items()}
    counts = Counter(t[i:i + 200] for t in data.values() for i in range(len(t) - 199))
    for k, text in data.items():
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if counts[text[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        spans = len(re.findall(b"\1+", gone))
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert tuple(found[k]) == (k, len(text), sum(gone), spans, sha256(kept))


def test_repeated_lines_go(spark, corpus):
    found = by_id(queries.drop_repeated_lines(spark, corpus[0]))
    assert found[105].text == "x\ny" and found[104].text == corpus[1][104] and found[106].text is None
    assert all((r.text or "") == corpus[1][k] for k, r in found.items() if k not in (100, 105))


def test_folds_and_scores(spark, corpus):
    languages, scores = (by_id(job(spark, corpus[0])) for job in (queries.identify_languages, queries.score_quality))
    assert set(languages) == set(scores) == set(corpus[1])
    for k, text in corpus[1].items():
        fold = binascii.crc32(str(k).encode())
        r, q = languages[k], scores[k]
        assert r.held_out == (fold % 4 == 2) and q.held_out == (fold % 5 == 0)
        assert (r.lang_pred == "und") == (not re.search(r"[^\W\d_]", text)) and 0 <= r.score <= 1
        assert q.predicted == int(q.score >= 0.3) and 0 <= q.score <= 1
    right = [languages[k].lang_pred == ("aa" if k % 2 else "bb") for k in range(60) if languages[k].held_out]
    assert len(right) > 5 and all(right)


def test_linked_vectors(spark, tmp_path):
    random_ = np.random.default_rng(5)
    near = random_.normal(size=(40, 64))
    near[20:] = near[:20] + random_.normal(size=(20, 64)) * np.linspace(0.05, 0.5, 20)[:, None]
    vectors = [*near.tolist(), [0.0] * 64, [float("nan")] * 64, None]
    folder = str(tmp_path)
    spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").write.parquet(
        f"{folder}/embeddings.parquet")
    unit = near.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95) & ~np.eye(40, dtype=bool)
    found = {r.vec_id: r for r in queries.similar_embeddings(spark, folder).collect()}
    assert 5 < links.sum() < 40
    for k in range(len(vectors)):
        others = np.flatnonzero(links[k]).tolist() if k < 40 else []
        assert (found[k].n_links, found[k].component_id, found[k].kept) == (
            len(others), min([k, *others]), k == min([k, *others]))
