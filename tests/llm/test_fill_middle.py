"""Seekable compressed texts, and texts rearranged for filling in the middle."""

import hashlib
import random
import re

import zstandard

from barlake.llm import fill_middle
from barlake.llm.seekable import SeekableText, compress


def test_any_part_of_a_text_can_be_read():
    pick = random.Random(5)
    for size in (0, 1, 2, 7, 50):
        text = "".join(pick.choice("ab\n\nüß€😀") for _ in range(size))
        data = compress([text[:3], "", text[3:]], frame_chars=4)
        packed = SeekableText(data)
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        assert (packed.n_lines, packed.n_chars) == (len(lines), len(text))
        assert [packed.end_of_line(n) for n in range(len(lines) + 2)] == [
            len("".join(lines[:n])) for n in range(len(lines) + 2)]
        for begin in range(size + 1):
            assert "".join(packed.read(begin)) == text[begin:]
            assert "".join(packed.read(begin, begin + 3 if begin + 3 < size else size)) == text[begin:begin + 3]
        for mark in ("a", "ab", "\nü", "zz", text[-5:] or "a"):
            assert packed.find(mark) == text.find(mark)
        reader = zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True)
        assert reader.read() == text.encode()


def by_hand(doc_id, text):
    """The same rearrangement, on whole texts."""
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    one, two = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(p) for p in (lines[:one], lines[one:two], lines[two:]))
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_rearranged_and_rebuilt(spark):
    pick = random.Random(6)
    # Made-up texts with every kind of line end, marks, and one longer than several frames.
    texts = [None, "", "\n", "one line", "a\r\nb\u2028c\n\n", "has <S> inside", "<" * 5 + "\n" + "S>" * 5,
             "".join(pick.choice("ab \n€") for _ in range(400_000)), "x" * 300_000]
    texts += ["".join(pick.choice("ab<>PSM\n") for _ in range(30)) for _ in range(60)]
    large = 2 ** 53 + 1
    rows = [(large + k, t, k) for k, t in enumerate(texts)] + [(None, "a\nb\nc", 0), (large + 3, "one line", 1)]
    found = fill_middle.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, n long"))
    got = found.select("*", fill_middle.output_text("output").alias("text"),
                       fill_middle.digests("output", "form").alias("sha")).collect()
    expected = [(k, *by_hand(k, t or "")) for k, t, _ in rows]
    assert sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.text) for r in got), key=str) == sorted(
        expected, key=str)
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert {(r.doc_id, r.sha.output_sha256, r.sha.restored_sha256) for r in got} == {
        (k, sha(by_hand(k, t or "")[4]), sha(t or "")) for k, t, _ in rows}
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_rates(spark):
    rows = spark.createDataFrame([(k, "a\nb\nc\n") for k in range(400)], "doc_id long, text string")
    forms = lambda **k: {r.form: r["count"] for r in fill_middle.fill_in_middle(rows, **k).groupBy("form").count().collect()}
    assert 150 < forms(rate=50)["plain"] < 250
    assert forms(suffix_first=0) == {"psm": 400} and forms(rate=0) == {"plain": 400}
    assert fill_middle.fill_in_middle(rows.limit(0)).count() == 0
