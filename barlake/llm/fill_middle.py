"""Move the middle of texts to their end, to train models to fill gaps."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.seekable import SeekableText, compress
from barlake.llm.workers import prepare

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Order of the parts in each form.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}


def rearranged(text: str, key: str, rate: int = 100, suffix_first: int = 50) -> tuple:
    """Lines, form, characters of prefix and middle, and the compressed output of one text."""
    data = compress([text])
    source = SeekableText(data)
    n = source.n_lines
    digest = hashlib.sha256(key.encode()).hexdigest()
    one, two, chosen, order = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    if not text or chosen % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, data
    form = "spm" if order % 100 < suffix_first else "psm"
    first, second = (source.end_of_line(k) for k in sorted((one % (n + 1), two % (n + 1))))
    parts = {PREFIX: (0, first), MIDDLE: (first, second), SUFFIX: (second, source.n_chars)}

    def pieces() -> Iterator[str]:
        for mark in FORMS[form]:
            yield mark
            yield from source.read(*parts[mark])

    return n, form, first, second - first, compress(_joined(pieces()))


def _joined(pieces: Iterator[str], least: int = 1 << 16) -> Iterator[str]:
    """The same text in fewer pieces, so that short ones share a frame."""
    held, size = [], 0
    for piece in pieces:
        held.append(piece)
        size += len(piece)
        if size >= least:
            yield "".join(held)
            held, size = [], 0
    yield "".join(held)


def original(output: SeekableText, form: str) -> Iterator[str]:
    """The text that was rearranged, rebuilt from the output and its form alone."""
    if form == "plain":
        yield from output.read()
        return
    marks = FORMS[form]
    starts = [output.find(mark) for mark in marks]
    ends = [*starts[1:], output.n_chars]
    spans = {m: (start + len(m), end) for m, start, end in zip(marks, starts, ends)}
    for mark in (PREFIX, MIDDLE, SUFFIX):
        yield from output.read(*spans[mark])


def fill_in_middle(documents: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut texts at two line ends and put the part between them last.

    The cuts and the form follow from a hash of ``seed`` and the id, so that a run can
    be repeated. Of 100 texts, ``rate`` are rearranged, and of 100 of these
    ``suffix_first`` start with the suffix (form ``spm``), the others with the prefix
    (``psm``). Empty texts, and those that hold a mark themselves, stay ``plain``.

    Returns ``doc_id``, ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars``
    (null if plain) and ``output``: compressed frames, which :func:`output_text` turns
    into text. Null texts count as empty. Rows with a null id share the hash of an
    empty one, and repeated ids get the same cuts if their texts have as many lines.
    Other columns aren't read. A task holds its batch of texts, and their frames.
    """
    prepare(documents.sparkSession)
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    schema = "n long, form string, prefix_chars long, middle_chars long, output binary"

    @F.pandas_udf(schema)
    def arranged(keys: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = [rearranged(t or "", k, rate, suffix_first) for k, t in zip(keys, texts)]
        found = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
        return found.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return documents.select(F.col(doc_id).alias("doc_id"), arranged(key, text).alias("r")).select("doc_id", "r.*")


def output_text(output: Column | str) -> Column:
    """The whole text of compressed frames."""
    @F.pandas_udf("string")
    def whole(frames: pd.Series) -> pd.Series:
        return frames.map(lambda f: None if f is None else "".join(SeekableText(f).read()))

    return whole(output)


def digests(output: Column | str, form: Column | str) -> Column:
    """SHA-256 of the output and of the text rebuilt from it, frame by frame."""
    def sha256(pieces: Iterator[str]) -> str:
        digest = hashlib.sha256()
        for piece in pieces:
            digest.update(piece.encode("utf-8", "surrogatepass"))
        return digest.hexdigest()

    @F.pandas_udf("output_sha256 string, restored_sha256 string")
    def both(frames: pd.Series, forms: pd.Series) -> pd.DataFrame:
        texts = [SeekableText(f) for f in frames]
        return pd.DataFrame({"output_sha256": [sha256(t.read()) for t in texts],
                             "restored_sha256": [sha256(original(t, f)) for t, f in zip(texts, forms)]})

    return both(output, form)
