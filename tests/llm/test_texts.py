"""Quality rules, quality scores, languages, token files and the pipeline."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlake.llm import bpe, boosted_quality, language, quality_rules, token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def prose(seed, count=120):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghij") for _ in range(pick.randrange(2, 9)))
                    for _ in range(count))


def documents(spark):
    # Made-up texts: prose, and junk of several kinds.
    texts = [prose(1), prose(2) + "\n" + prose(3), None, "", "too short", "same words here " * 60,
             " ".join(w + "***" for w in prose(4).split()), prose(5).upper(), "\n".join([prose(6, 10)] * 9)]
    return spark.createDataFrame([(k, t, "own") for k, t in enumerate(texts)],
                                 "doc_id long, text string, kept string")


def test_counts():
    counts = quality_rules.TextCounts("a b c a b c\nx\n \nx # d")
    assert (counts.n_words, counts.word_chars, counts.n_symbols) == (9, 11, 1)
    assert (counts.n_dup_lines, counts.n_repeat_words) == (0, 6)
    assert quality_rules.TextCounts("x\nx\n\n\n").n_dup_lines == 1
    assert quality_rules.TextCounts("a a a a").n_repeat_words == 4


def test_rules_keep_prose_whatever_their_order(spark):
    rows = documents(spark)
    report = {r.doc_id: r for r in quality_rules.rule_report(rows).collect()}
    assert [k for k, r in report.items() if r.kept] == [0, 1]
    assert report[2].n_words == 0 and report[2].base_failed and report[5].base_failed
    assert not report[6].base_failed
    kept = quality_rules.clean_texts(rows)
    assert kept.columns == rows.columns and {r.doc_id for r in kept.collect()} == {0, 1}
    orders = [sorted(quality_rules.RULES), sorted(quality_rules.RULES, reverse=True)]
    verdicts = [[r[0] is None for r in rows.orderBy("doc_id").select(
        quality_rules.rejected_by("text", order)).collect()] for order in orders]
    assert verdicts[0] == verdicts[1] == [report[k].kept for k in sorted(report)]
    assert quality_rules.rule_report(rows.where("doc_id < 0")).count() == 0


def test_cheap_rejections_come_first(spark):
    rows = spark.createDataFrame([(prose(k),) for k in range(50)], "text string")
    slow = lambda t: sum(range(200_000)) > 0
    order = quality_rules.cascade_order(rows, rules={
        "never": lambda t: False, "slow": slow, "quick": lambda t: True})
    assert order == ["quick", "slow", "never"]


def test_trees_learn_and_score_held_out_rows():
    random_ = np.random.default_rng(0)
    x = random_.standard_normal((3000, 4))
    y = ((x[:, 0] > 0) ^ (x[:, 2] > 0.5)).astype(float)
    model = boosted_quality.BoostedTrees().fit(x[:2000], y[:2000])
    assert ((model.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.95
    empty = boosted_quality.BoostedTrees().fit(np.zeros((0, 4)), np.zeros(0))
    assert empty.score(x[:2]).tolist() == [0.5, 0.5]


def test_quality_scores_cover_all_texts(spark):
    # Made-up labels: prose is good, shouting is bad.
    texts = [(k, prose(k) if k % 2 else prose(k).upper(), k % 2) for k in range(200)]
    rows = spark.createDataFrame(texts + [(900, None, None), (901, "", None)],
                                 "doc_id long, text string, quality int")
    model = boosted_quality.train(rows.select("doc_id", "text"),
                                  rows.where("doc_id < 100 or doc_id > 800").select("doc_id", "quality"))
    scores = {r.doc_id: r.s for r in rows.select(
        "doc_id", boosted_quality.quality_score("text", model).alias("s")).collect()}
    assert all((scores[k] > 0.5) == bool(k % 2) for k in range(100, 200))
    assert 0 <= scores[900] == scores[901] <= 1


def test_backpropagation_matches_differences():
    model = language.ByteTagger(["x", "y"], units=3)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    texts, label = [b"abca", b"ba"], np.array([0, 1])
    data, inside, _ = language._stretches(texts)

    def loss():
        states = np.concatenate([model._read(data, inside, w) for w in ("ahead", "back")], axis=1)
        chosen = model._probabilities(states.astype(np.float64))[:, label, [0, 1]]
        return -(np.log(chosen) * inside).sum() / inside.sum()

    for name, gradient in model._gradients(data, inside, label).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        weight, step = model.weights[name], 1e-2
        weight[at] += step
        above = loss()
        weight[at] -= 2 * step
        below = loss()
        weight[at] += step
        assert abs((above - below) / (2 * step) - gradient[at]) < 2e-3, name


def test_languages_of_held_out_texts(spark):
    # Two made-up languages with different syllables.
    pick = random.Random(8)
    rows = []
    for k in range(300):
        parts = ("ka", "to", "mi ") if k % 2 else ("sch", "ein", "er ")
        rows.append((k, "".join(pick.choice(parts) for _ in range(pick.randrange(5, 60))), "ab"[k % 2]))
    table = spark.createDataFrame(rows + [(900, None, "a"), (901, " 12 !", None), (902, "", "b")],
                                  "doc_id long, text string, lang string")
    model = language.train(table.where("doc_id < 200 or doc_id > 800"))
    found = {r.doc_id: r.l for r in table.select("doc_id", language.identified("text", model).alias("l")).collect()}
    right = [found[k].lang_pred == "ab"[k % 2] for k in range(200, 300)]
    assert sum(right) >= 97
    assert all(0 <= f.score <= 1 for f in found.values())
    assert {found[k].lang_pred for k in (900, 901, 902)} == {"und"}
    unlearned = language.train(table.where("doc_id < 0"))
    assert table.select(language.identified("text", unlearned).alias("l")).where(
        F.col("l.lang_pred") != "und").count() == 0


def test_every_language_is_learned(spark, monkeypatch):
    # Made-up texts, stored language by language: many copies, two rare languages, and unlabelled rows.
    rows = ([("copied", "a")] * 1000 + [(f"text {k}", "a") for k in range(1000)]
            + [(f"rare {k}", "b") for k in range(3)] + [("single", "c")]
            + [(f"unlabelled {k}", None) for k in range(5000)])
    learned = []
    monkeypatch.setattr(language.ByteTagger, "fit", lambda model, passages, labels: (
        learned.append(sorted(set(zip(labels, passages)))), model)[1])
    table = spark.createDataFrame(rows, "text string, lang string")
    for stored in (table.coalesce(1), table.orderBy(F.desc("text"))):
        assert language.train(stored, training_texts=60).languages == ["a", "b", "c"]
    assert learned[0] == learned[1]
    texts = [{p for x, p in learned[0] if x == name} for name in "abc"]
    assert [len(t) for t in texts] == [20, 3, 1]


def test_token_files_are_counted_across_blocks(spark, work_dir):
    texts = [None, "", prose(1), "a", "<|endoftext|>", prose(2), ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    folder = f"file://{work_dir}/tokens"
    order = token_files.write_token_files(rows, bpe.shared_codec(spark, PATH), folder, 50256)
    lengths = [len(bpe.codec(PATH).encode([t], special=False)[0]) for t in texts]
    for block in (1, 7, 100, 10 ** 6):
        counts = token_files.token_counts(spark, folder, 50256, block_tokens=block)
        found = {r.doc_id: r.n_tokens for r in order.join(counts, ["file", "document"]).collect()}
        assert [found[k] for k in range(len(texts))] == lengths
    assert all(r.n_tokens == lengths[r.doc_id] for r in token_files.document_tokens(order, counts).collect())
    with pytest.raises(Exception, match="no token count"):
        token_files.document_tokens(order, counts.where("document <> 3")).collect()
    with pytest.raises(ValueError):
        token_files._open_folder("wasbs://files/tokens")
    large = spark.createDataFrame([(2 ** 53 + 1, "a", 1), (None, "b", 2)], "doc_id long, text string, document long")
    named = token_files.write_token_files(large, bpe.shared_codec(spark, PATH), f"{work_dir}/plain", 50256)
    assert {r.doc_id for r in named.collect()} == {2 ** 53 + 1, None}
    # A file that ends without a separator has one more document.
    os.makedirs(f"{work_dir}/open")
    np.array([5, 6, 9, 9, 7], "<u2").tofile(f"{work_dir}/open/part.bin")
    open(f"{work_dir}/open/empty.bin", "w").close()
    counts = token_files.token_counts(spark, f"file://{work_dir}/open", 9, block_tokens=2)
    assert [r.n_tokens for r in counts.orderBy("document").collect()] == [2, 0, 1]
