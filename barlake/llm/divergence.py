"""Find sources whose word use departs from the rest of their language."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.workers import prepare, stored

TERM_DOCUMENTS = 10
TOP_TERMS = 10

# Shares of terms are whole numbers out of this many.
WHOLE = 1_000_000_000

# Lower-cases A-Z and turns every other ASCII character into a space. Bytes of
# non-ASCII characters stay, so that such characters belong to terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))

# A task sends its counts on when it holds this many.
HELD_COUNTS = 200_000

TEXT_BLOCK = 1 << 20
BLOCK_ROWS = 100_000
MATRIX_CELLS = 2_000_000


def text_terms(text: str) -> Counter[bytes]:
    """How often each term occurs in a text, which is split one block at a time."""
    data, found, begin = text.encode("utf-8", "surrogatepass").translate(_TERM_BYTES), Counter(), 0
    while begin < len(data):
        end = data.find(b" ", begin + TEXT_BLOCK)
        end = len(data) if end < 0 else end
        found.update(data[begin:end].split())
        begin = end
    return found


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences and documents per language, source and term, summed up within the task."""
    uses: dict[tuple, Counter] = {}
    documents: dict[tuple, Counter] = {}

    def rows() -> pd.DataFrame:
        return pd.DataFrame([(*group, term, n, documents[group][term])
                             for group, terms in uses.items() for term, n in terms.items()],
                            columns=["lang", "source", "term", "n", "documents"])

    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
            found = text_terms(text)
            uses.setdefault((lang, source), Counter()).update(found)
            documents.setdefault((lang, source), Counter()).update(found.keys())
        if sum(map(len, uses.values())) > HELD_COUNTS:
            yield rows()
            uses.clear()
            documents.clear()
    yield rows()


def source_terms(documents: DataFrame, least_documents: int = TERM_DOCUMENTS) -> DataFrame:
    """Uses (``n``) of each term per language and source, with those in the language.

    Only terms in ``least_documents`` documents of a language stay. ``first`` marks one
    row per language and term.
    """
    prepare(documents.sparkSession)
    counts = documents.mapInPandas(
        _counted, "lang string, source string, term binary, n long, documents long")
    per_source = counts.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    term = Window.partitionBy("lang", "term")
    return per_source.select(
        "lang", "source", "term", "n", F.sum("n").over(term).alias("lang_n"),
        F.sum("documents").over(term).alias("documents"),
        (F.col("source") == F.min("source").over(term)).alias("first")).where(
        F.col("documents") >= least_documents).drop("documents")


def _share(n: Column, uses: str, terms: str) -> Column:
    """Smoothed share of a term among all uses, rounded down, exact for any counts."""
    scaled = F.lit(WHOLE).cast("decimal(10,0)") * (n + 2).cast("decimal(19,0)")
    total = F.nullif(F.col(uses) + 2 * F.col(terms), F.lit(0)).cast("decimal(19,0)")
    return F.call_function("div", scaled, total) + 1


def _gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _compared(rows: pd.DataFrame) -> pd.DataFrame:
    """Sum of the gaps between all pairs of sources, over the terms of one block.

    Rows without a term carry the share of a term that a source doesn't use.
    """
    unused = rows[rows["term"].isna()]
    used = rows[rows["term"].notna()]
    sources = pd.Index(unused["source"])
    term, _ = pd.factorize(used["term"])
    source, share = sources.get_indexer(used["source"]), used["share"].to_numpy()
    order = np.argsort(term, kind="stable")
    term, source, share = term[order], source[order], share[order]
    sums = np.zeros((len(sources), len(sources)), np.int64)
    step = max(1, MATRIX_CELLS // len(sources))
    for first in range(0, term.max(initial=-1) + 1, step):
        here = slice(*np.searchsorted(term, [first, first + step]))
        shares = np.tile(unused["share"].to_numpy(np.int64)[:, None], min(step, term[-1] + 1 - first))
        shares[source[here], term[here] - first] = share[here]
        for k, own in enumerate(shares):
            sums[k] += ((shares - own) ** 2 // (shares + own)).sum(axis=1)
    one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
    return pd.DataFrame({"lang": rows["lang"].iloc[0], "source": sources[one], "item": sources[other],
                         "value": sums[one, other]})


def source_divergence(documents: DataFrame, least_documents: int = TERM_DOCUMENTS, top_terms: int = TOP_TERMS,
                      lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """Compare the sources of each language by how often they use its terms.

    Terms are runs of letters (A-Z lower-cased) and non-ASCII characters that occur in
    at least ``least_documents`` documents of the language. A share is
    ``1 + WHOLE * (uses + 2) // (all uses + 2 * terms)``, and the gap of two shares is
    ``(p - q)² // (p + q)``.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part
    ``pair`` lists each other source of the language with the sum of all gaps; part
    ``term`` the ``top_terms`` terms that the source uses more than its language does,
    with their gaps. Ranks go by value, then by item.

    A null text, language or source counts as empty. Every source with a document takes
    part, even without terms. Repeated rows count each time, other columns aren't read,
    and an empty table gives no rows.
    """
    texts = documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in
                               ((lang, "lang"), (source, "source"), (text, "text"))])
    terms = stored(source_terms(texts, least_documents), "source-terms")
    per_lang = terms.groupBy("lang").agg(F.sum("n").alias("lang_uses"), F.count_if("first").alias("terms"),
                                         F.count("*").alias("rows"))
    per_source = terms.groupBy("lang", "source").agg(F.sum("n").alias("uses"))
    sources = stored(texts.select("lang", "source").distinct().join(per_source, ["lang", "source"], "left")
                     .join(per_lang, "lang", "left").na.fill(0), "term-sources")

    shares = terms.join(sources, ["lang", "source"]).withColumns({
        "share": _share(F.col("n"), "uses", "terms"), "usual": _share(F.col("lang_n"), "lang_uses", "terms")})
    top = shares.where("share > usual").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        _gap(F.col("share"), F.col("usual")).alias("value"))

    # Blocks of terms are compared apart; each also gets one row per source for terms it lacks.
    blocks = F.ceil(F.greatest(F.col("rows"), F.lit(1)) / BLOCK_ROWS)
    block = ["lang", "source", "term", "share", "block"]
    unused = sources.withColumns({
        "term": F.lit(None).cast("string"), "share": F.coalesce(_share(F.lit(0), "uses", "terms"), F.lit(0)),
        "block": F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))})
    used = shares.withColumn("block", F.pmod(F.xxhash64("term"), blocks))
    pairs = (used.select(block).unionByName(unused.select(block)).groupBy("lang", "block")
             .applyInPandas(_compared, "lang string, source string, item string, value long")
             .groupBy("lang", "source", F.lit("pair").alias("part"), "item").agg(F.sum("value").alias("value")))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (pairs.withColumn("rank", rank)
            .unionByName(top.withColumn("rank", rank).where(F.col("rank") <= top_terms)))
