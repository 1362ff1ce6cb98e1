"""The pipeline over a few documents."""

import random

import corpus_pipeline
from barlake.llm.workers import stored


def prose(seed, lines=6):
    pick = random.Random(seed)
    word = lambda: "".join(pick.choice("abcdefghij") for _ in range(pick.randrange(2, 9)))
    return "\n".join(" ".join(word() for _ in range(30)) for _ in range(lines))


def test_stages_take_effect(spark):
    shared = prose(50, 3).replace("\n", " ")
    # Made-up texts: prose, an exact copy, a near copy, a shared passage, and junk.
    texts = {1: prose(1), 2: prose(2, 40), 3: prose(1), 4: prose(2, 40).replace("\n", " ").replace("abc", "x", 1),
             5: prose(5) + "\n" + shared, 6: prose(6) + "\n" + shared, 7: "junk*** " * 90, 8: None, 9: ""}
    docs = spark.createDataFrame([(k, t, "en", None, len(t or "")) for k, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""), "pipeline-test")
        if "text" in docs.columns:
            assert docs.columns == columns
            left[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(left["quality rules"]) == {1, 2, 3, 4, 5, 6}
    assert left["line dedup"][3] == "" and left["line dedup"][1] == texts[1]
    assert 4 not in left["near-copy dedup"] and {1, 2, 5, 6} <= set(left["near-copy dedup"])
    assert sum(shared in left["passage dedup"][k] for k in (5, 6)) == 1
    assert left["passage dedup"][1] == texts[1]
    assert {r.doc_id for r in docs.collect()} == set(left["passage dedup"])


def test_texts_without_spaces_and_odd_characters_stay(spark):
    pick = random.Random(9)
    # Made-up texts: Han characters without spaces, and a replacement character in a text that is cut.
    han = "".join(chr(pick.randrange(0x4E00, 0x9FFF)) if k % 20 else "。" for k in range(2000))
    shared = prose(70, 2).replace("\n", " ")
    texts = {1: han, 2: "\ufffd" + prose(71) + " " + shared, 3: "\ufffd" + prose(72) + " " + shared, 4: "短い"}
    docs = spark.createDataFrame([(k, t, None, None, len(t)) for k, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, ""), "pipeline-test")
    left = {r.doc_id: r.text for r in docs.collect()}
    assert set(left) == {1, 2, 3} and left[1] == han
    assert "\ufffd" in left[2] and "\ufffd" in left[3]


def test_repeated_rows_and_null_ids_pass_all_stages(spark):
    # Made-up texts: a repeated row, two texts with one id, and texts without an id, one of them repeated.
    large = 2 ** 53 + 1
    rows = [(large, prose(1)), (large, prose(1)), (4, prose(2)), (4, prose(3)), (None, prose(4)),
            (None, prose(5)), (None, prose(5)), (None, prose(6)), (7, prose(6))]
    docs = spark.createDataFrame([(k, t, "en", None, len(t)) for k, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs.coalesce(1), ""), "pipeline-test")
        if name == "passage dedup":
            found = [(r.doc_id, r.text) for r in docs.collect()]
            wanted = [(large, prose(1)), (4, prose(2)), (4, prose(3)), (None, prose(4)), (None, prose(5)),
                      (7, prose(6))]
            assert sorted(found, key=str) == sorted(wanted, key=str)
    assert {r.doc_id for r in docs.collect()} == {large, 4, None, 7}


def test_an_empty_corpus_gives_no_sequences(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""), "pipeline-test")
    assert docs.count() == 0
