"""Word use of sources, compared with counting everything in one place."""

import random
import re
from collections import Counter, defaultdict

from barlake.llm import divergence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_hand(rows, least, top):
    texts = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))
             for lang, source, text in rows]
    found = []
    for lang in {t[0] for t in texts}:
        here = [t for t in texts if t[0] == lang]
        seen = Counter(term for _, _, terms in here for term in set(terms))
        kept = [term for term, n in seen.items() if n >= least]
        uses = defaultdict(Counter)
        for _, source, terms in here:
            uses[source].update(terms)
        uses["all", "of them"] = sum(uses.values(), Counter())
        shares = {}
        for group, counts in uses.items():
            total = sum(counts[t] for t in kept)
            shares[group] = {t: 1 + 10 ** 9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}
        usual = shares.pop(("all", "of them"))
        gap = lambda p, q: (p - q) ** 2 // (p + q)
        for source, own in shares.items():
            pairs = [(sum(gap(own[t], q[t]) for t in kept), other) for other, q in shares.items() if other != source]
            terms = [(gap(own[t], usual[t]), t) for t in kept if uses[source][t] and own[t] > usual[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(items, key=lambda i: (-i[0], i[1].encode()))[:most]
                found += [(lang, source, part, item, value, k) for k, (value, item) in enumerate(ordered, 1)]
    return found


def test_sources_are_compared_exactly(spark, monkeypatch):
    pick = random.Random(4)
    # Made-up words, of which some hold capitals, digits or non-ASCII letters.
    words = ["Ab", "aB", "é", "É", "über", "x1y", "z", "_q_", "don't", "\u00a0", "語", "w", "rare"]
    rows = [(pick.choice(["a", "b", None]), pick.choice(["s", "S", "t", "", None]),
             " ".join(pick.choices(words, range(1, len(words) + 1), k=pick.randrange(40)))) for _ in range(90)]
    rows += [("a", "silent", None), ("a", "silent", "12 !"), ("lonely", "one", "word"), ("c", "s", ""), ("c", "t", "w")]
    rows += rows[:5] + [("a", "s", "long " * 300_000)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, term int")
    expected = by_hand(rows, 3, 4)
    for block in (7, 10 ** 6):
        monkeypatch.setattr(divergence, "BLOCK_ROWS", block)
        found = divergence.source_divergence(table.repartition(3), least_documents=3, top_terms=4)
        assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
        assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert divergence.source_divergence(table.limit(0)).count() == 0


def test_text_blocks_and_held_counts_change_nothing(monkeypatch):
    import pandas as pd
    text = "one Two two-three " * 50
    whole = divergence.text_terms(text)
    batch = pd.DataFrame({"lang": ["a"] * 3, "source": ["s", "t", "s"], "text": [text, "two", "one four"]})
    monkeypatch.setattr(divergence, "TEXT_BLOCK", 10)
    assert divergence.text_terms(text) == whole == {b"one": 50, b"two": 100, b"three": 50}
    for held in (1, 10 ** 6):
        monkeypatch.setattr(divergence, "HELD_COUNTS", held)
        rows = pd.concat(divergence._counted(iter([batch, batch])))
        sums = rows.groupby(["source", "term"])[["n", "documents"]].sum().loc[("s", b"one")]
        assert tuple(sums) == (102, 4)
