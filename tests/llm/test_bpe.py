"""The BPE automaton against the tokenizers library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from barlake.llm import bpe
from barlake.llm.workers import prepare

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

ODD_TEXTS = [
    "", "a", "  a", " \n a", "it's we're I'll 'sx ''s 's", "'", "a '", " 's", "a b   c", "a  ",
    "<|endoftext|>", "hi <|endoftext|> there  <|endoftext|>", "\n\n\n", "1234 56 $$ %%a",
    "a" * 500, " " * 300 + "x", "é" * 100, "日本語 テスト 𝔘𝔫𝔦", "don't'd've'ree", "\x1c a\x85b\x00",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def assert_same(library, texts):
    ids, ends = bpe.codec(PATH).encode(texts)
    start = 0
    for text, wanted, end in zip(texts, library.encode_batch(texts, add_special_tokens=False), ends):
        assert ids[start:end].tolist() == wanted.ids, text
        assert bpe.codec(PATH).decode(ids[start:end]) == text
        start = end
    assert start == len(ids)


def test_odd_texts(library):
    assert_same(library, ODD_TEXTS)


def test_thousands_of_special_tokens_in_a_text(library):
    assert_same(library, ["<|endoftext|>" * 5000, "a b<|endoftext|> \n" * 5000, "after"])


def test_random_texts(library):
    pick = random.Random(1)
    for letters in ("ab'srtevlmd  \n\t1é$<| ", "aeinorst h"):
        assert_same(library, ["".join(pick.choice(letters) for _ in range(pick.randrange(80)))
                              for _ in range(3000)])


def test_forgotten_words_are_encoded_again(library, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 3)
    for _ in range(3):
        assert_same(library, ["some words to learn and then forget", "other words"])


@pytest.mark.parametrize("chars", (1, 7))
def test_texts_cut_into_blocks(library, monkeypatch, chars):
    monkeypatch.setattr(bpe, "BLOCK_CHARS", chars)
    assert_same(library, ODD_TEXTS)
    test_random_texts(library)


def test_long_words_together_and_alone(library):
    pick = random.Random(3)
    # Made-up sentences in a script without spaces; words of 70 to 600 bytes.
    words = ["".join(chr(pick.randrange(0x4E00, 0x5200)) for _ in range(pick.randrange(24, 200)))
             for _ in range(300)]
    assert_same(library, ["。".join(words), words[0], "x" * 70 + " " + "ab" * 3000])


def test_texts_without_spaces_are_cut_between_words(library, monkeypatch):
    monkeypatch.setattr(bpe, "BLOCK_CHARS", 50)
    monkeypatch.setattr(bpe, "EDGE_CHARS", 3)
    text = "語言模型，don't<|endoftext|>'re'1a。" * 40
    blocks = [part for parts, _ in bpe.codec(PATH)._blocks([text]) for part in parts]
    assert "".join(blocks) == text and max(map(len, blocks)) < 80
    assert_same(library, [text, "a" * 200, text + "'"])


def test_special_names_can_be_ordinary_text():
    ids, _ = bpe.codec(PATH).encode(["<|endoftext|>"], special=False)
    assert 50256 not in ids and bpe.codec(PATH).decode(ids) == "<|endoftext|>"


def test_columns_take_nulls_and_empty_tables(spark):
    codec = bpe.shared_codec(prepare(spark), PATH)
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "two words")], "id long, text string")
    encoded = rows.select("id", bpe.encoded("text", codec).alias("ids"))
    found = {r.id: (len(r.ids), r.text) for r in
             encoded.select("id", "ids", bpe.decoded("ids", codec).alias("text")).collect()}
    assert found == {1: (0, ""), 2: (0, ""), 3: (2, "two words")}
    both = rows.select("id", bpe.encoded_and_decoded("text", codec).alias("r"))
    assert {r.id: (len(r.ids), r.text) for r in both.select("id", "r.*").collect()} == found
    assert encoded.where("id > 3").count() == both.where("id > 3").count() == 0
