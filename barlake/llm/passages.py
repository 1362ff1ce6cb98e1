"""Remove long passages that occur more than once, by suffix arrays.

Two equal passages of ``length`` bytes hold the same rarest short string (the one
with the smallest hash) at the same place. So each text is cut into stretches of
passages that share such an anchor, and only stretches whose anchor occurs again
are looked at further. Equal stretches repeat as a whole. Different stretches of
one anchor are sorted together in suffix arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.bpe import _span_hashes
from barlake.llm.cells import block_pairs, compare_blocks
from barlake.llm.workers import join_groups, prepare, stored

LENGTH = 200
ANCHOR_BYTES = 24
BATCH_BYTES = 1 << 20
PIECE_BYTES = 1 << 20  # longer texts are searched in pieces; working arrays take some 85 times as much

# Stretches compared in one step, but for larger groups. Their suffix arrays take some 100 MB.
COMPARED_ROWS = 2000


def anchored_stretches(texts: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Cut texts into stretches whose passages of ``length`` bytes share an anchor.

    Returns the text number, first byte, byte after the last, anchor hash and
    stretch hash of each. Every passage lies in exactly one stretch of its text.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    if not len(data) or sizes.max() < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    reach = length - ANCHOR_BYTES + 1  # anchors that a passage can have
    left = np.repeat(ends, sizes) - np.arange(len(data))
    at = np.arange(len(data))
    grams = _span_hashes(data, at, np.minimum(ANCHOR_BYTES, left))
    # The smallest hash wins, then the first: the position fills the lowest bits.
    bits = np.uint64(max(26, len(data).bit_length()))
    order = (grams >> bits << bits) | at.astype(np.uint64)
    blocks = np.full(-(-len(data) // reach) * reach + reach, np.iinfo(np.uint64).max)
    blocks[:len(data)] = order
    blocks = blocks.reshape(-1, reach)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    start = np.flatnonzero(left >= length)
    anchor = np.minimum(back[start], ahead[start + reach - 1]) & ((np.uint64(1) << bits) - np.uint64(1))
    new = np.ones(len(start), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    begin, end = start[first], start[np.append(first[1:], len(start)) - 1] + length
    text = np.searchsorted(ends, begin, side="right")
    base = (ends - sizes)[text]
    return (text, begin - base, end - base, grams[anchor[first].astype(np.int64)].view(np.int64),
            _span_hashes(data, begin, end - begin).view(np.int64))


class SuffixArray:
    """The sorted suffixes of several byte strings, for finding passages of ``depth`` bytes.

    ``order`` lists positions in the joined ``data``; ``left`` is the number of bytes
    from a position to the end of its own string.
    """

    def __init__(self, strings: list[bytes], depth: int) -> None:
        sizes = np.array([len(s) for s in strings], np.int64)
        self.data = np.frombuffer(b"".join(strings), np.uint8)
        self.owner = np.repeat(np.arange(len(strings)), sizes)
        self.left = np.cumsum(sizes)[self.owner] - np.arange(len(self.data))
        self.depth = depth
        self._sort()

    def _sort(self) -> None:
        """Larsson-Sadakane refinement: sort by a few bytes, then double the depth,
        each time sorting only within groups of suffixes that are still equal."""
        size, left = len(self.data), self.left
        padded = np.append(self.data, np.zeros(8, np.uint8)).astype(np.uint64) + np.uint64(1)
        key = np.zeros(size, np.uint64)
        for k in range(7):  # nine bits a byte, zero after the end
            key = key << np.uint64(9) | np.where(left > k, padded[k:k + size], np.uint64(0))
        self.order = order = np.argsort(key, kind="stable")
        ranked = key[order]
        rank = np.empty(size, np.int64)  # of a group: the place of its first suffix
        rank[order] = _group_starts(ranked[1:] != ranked[:-1], size)
        known = 7
        # Sort to the strings' ends: the common prefixes below rely on the full order.
        while known < left.max(initial=0):
            in_order = rank[order]
            tied = np.zeros(size, bool)
            tied[1:] = in_order[1:] == in_order[:-1]
            tied[:-1] |= tied[1:]
            place = np.flatnonzero(tied)
            if not len(place):
                break
            suffix = order[place]
            further = np.where(left[suffix] > known, rank[np.minimum(suffix + known, size - 1)] + 1, 0)
            pair = rank[suffix] * (size + 1) + further
            by = np.argsort(pair, kind="stable")
            order[place] = suffix[by]
            pair = pair[by]
            starts = place[_group_starts(pair[1:] != pair[:-1], len(place))]
            rank[suffix[by]] = starts
            known *= 2

    def common_prefixes(self) -> np.ndarray:
        """Bytes that each suffix shares with the one sorted before it, up to ``depth``.

        Kasai's rule: the next suffix of a string shares at least one byte less. All
        strings are walked at once, so each step is one numpy operation.
        """
        size, left = len(self.data), self.left
        before = np.full(size, -1, np.int64)
        before[self.order[1:]] = self.order[:-1]
        shared = np.zeros(size, np.int64)
        at = np.flatnonzero(np.append(True, self.owner[1:] != self.owner[:-1])) if size else np.zeros(0, int)
        kept = np.zeros(len(at), np.int64)
        while len(at):
            other = before[at]
            kept = np.where(other < 0, 0, np.maximum(kept - 1, 0))
            most = np.where(other < 0, 0, np.minimum(np.minimum(left[at], left[other]), self.depth))
            live = np.flatnonzero(kept < most)
            while len(live):
                same = self.data[at[live] + kept[live]] == self.data[other[live] + kept[live]]
                live = live[same]
                kept[live] += 1
                live = live[kept[live] < most[live]]
            shared[at] = kept
            on = left[at] > 1
            at, kept = at[on] + 1, kept[on]
        return shared

    def repeated(self) -> np.ndarray:
        """Whether the ``depth`` bytes from each position also start elsewhere."""
        full = self.common_prefixes()[self.order] >= self.depth
        found = np.zeros(len(self.data), bool)
        found[self.order[full]] = True
        found[self.order[np.flatnonzero(full) - 1]] = True
        return found

    def repeated_later(self, places: np.ndarray) -> np.ndarray:
        """Like :meth:`repeated`, but false where a passage stands first.

        ``places`` orders all positions; they grow by one within a text. A passage that
        overlaps its first occurrence counts as part of it.
        """
        group = np.cumsum(self.common_prefixes()[self.order] < self.depth)
        full = self.left[self.order] >= self.depth
        found = np.zeros(len(self.data), bool)
        found[self.order[full]] = _later(places[self.order[full]], group[full], self.depth)
        return found

    def passages(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions of full passages in sorted order, and the passages."""
        at = self.order[self.left[self.order] >= self.depth]
        if not len(at):
            return at, np.zeros(0, f"V{self.depth}")
        view = np.lib.stride_tricks.sliding_window_view(self.data, self.depth)[at]
        return at, np.ascontiguousarray(view).view(f"V{self.depth}").ravel()


def _group_starts(changes: np.ndarray, size: int) -> np.ndarray:
    starts = np.zeros(size, np.int64)
    starts[1:] = np.where(changes, np.arange(1, size), 0)
    return np.maximum.accumulate(starts)


def _later(places: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Which places lie ``length`` or more after the first one of their group."""
    first = np.full(group.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, group, places)
    return places - first[group] >= length


def merge_repeats(one: SuffixArray, two: SuffixArray,
                  places: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Which positions of two suffix arrays start a passage that the other has too.

    Every passage of ``two`` is looked up in the sorted ``one`` by binary search. With
    ``places``, the order of all positions, the first occurrence isn't marked.
    """
    at_one, sorted_one = one.passages()
    at_two, wanted = two.passages()
    found_one, found_two = np.zeros(len(one.data), bool), np.zeros(len(two.data), bool)
    if len(at_one) and len(at_two):
        low, high = np.zeros(len(at_two), np.int64), np.full(len(at_two), len(at_one))
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            below = _less(sorted_one[middle], wanted[open_])
            low[open_[below]] = middle[below] + 1
            high[open_[~below]] = middle[~below]
        place = np.minimum(low, len(at_one) - 1)
        equal = sorted_one[place] == wanted
        if places is not None:
            same = np.append(True, sorted_one[1:] != sorted_one[:-1]).cumsum()
            shared = np.isin(same, same[place[equal]])
            both = np.concatenate([places[0][at_one[shared]], places[1][at_two[equal]]])
            later = _later(both, np.concatenate([same[shared], same[place[equal]]]), one.depth)
            found_one[at_one[shared]], found_two[at_two[equal]] = np.split(later, [shared.sum()])
            return found_one, found_two
        found_two[at_two[equal]] = True
        found_one[at_one[place[equal]]] = True
    return found_one, found_two


def _places(arrays: list[SuffixArray], sides: list[pd.DataFrame]) -> list[np.ndarray]:
    """Numbers that order the positions of all arrays by document key and byte."""
    _, key = np.unique(np.concatenate([s["key"] for s in sides]), return_inverse=True)
    keys = np.split(key, np.cumsum([len(s) for s in sides])[:-1])
    places = []
    for array, side, own in zip(arrays, sides, keys):
        starts = np.searchsorted(array.owner, np.arange(len(side)))
        places.append(np.arange(len(array.data)))
        places[-1] += ((own << 32) + side["begin"].to_numpy(np.int64) - starts)[array.owner]
    return places


def _less(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, whether bytes ``a`` sort before bytes ``b``."""
    x, y = (v.view(np.uint8).reshape(len(v), -1) for v in (a, b))
    first = (x != y).argmax(axis=1)
    row = np.arange(len(x))
    return x[row, first] < y[row, first]


def _spans(found: np.ndarray, array: SuffixArray, rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Runs of repeated positions as byte spans of the documents."""
    at = np.flatnonzero(found)
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1] + 1) | (array.owner[at[1:]] != array.owner[at[:-1]])
    first = np.flatnonzero(new)
    begin, last = at[first], at[np.append(first[1:], len(at)) - 1] if len(at) else at
    owner = array.owner[begin]
    offset = rows["begin"].to_numpy()[owner] - np.searchsorted(array.owner, owner)
    return pd.DataFrame({"key": rows["key"].to_numpy()[owner], "begin": begin + offset,
                         "end": last + offset + length})


def _repeated(stretches: DataFrame) -> DataFrame:
    """Anchors of more than one row, with the number ``n`` of their rows."""
    return stretches.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")


def _pieces(documents: DataFrame, length: int) -> DataFrame:
    """Texts as ``(key, piece, bytes)``; ``piece`` is the first byte's place in the text.

    Pieces overlap so that each passage of ``length`` bytes starts in exactly one of
    them and ends in it too.
    """
    data = F.col("text").cast("binary")
    starts = F.sequence(F.lit(0), F.octet_length("text") - length, F.lit(PIECE_BYTES))
    return (documents.where(F.octet_length("text") >= length)
            .select("key", "text", F.explode(starts).alias("piece"))
            .select("key", "piece", F.substring(data, F.col("piece") + 1, F.lit(PIECE_BYTES + length - 1))
                    .alias("bytes")))


def repeated_spans(documents: DataFrame, length: int, keep_first: bool = False) -> DataFrame:
    """Byte spans ``(key, begin, end)`` of ``documents(key, text)`` that occur elsewhere too.

    With ``keep_first``, spans are left out where no equal passage has a smaller key, or
    stands earlier in the same text.
    """
    spark = documents.sparkSession
    pieces = _pieces(documents, length)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            part = np.cumsum(batch["bytes"].str.len()) // BATCH_BYTES
            for _, rows in batch.groupby(part.to_numpy()):
                text, begin, end, anchor, whole = anchored_stretches(rows["bytes"].tolist(), length)
                piece = rows["piece"].to_numpy()[text]
                yield pd.DataFrame({"key": rows["key"].to_numpy()[text], "piece": piece, "begin": piece + begin,
                                    "end": piece + end, "anchor": anchor, "whole": whole})

    stretches = stored(pieces.mapInPandas(
        cut, "key long, piece int, begin int, end int, anchor long, whole long"), "stretches")
    # An anchor or a stretch can be in a third of all texts, so these joins split large groups.
    again = stored(_repeated(stretches), "repeated-anchors")
    shared = stored(join_groups(stretches, again, ["anchor"]).drop("n"), "shared-stretches")
    distinct = stored(shared.groupBy("anchor", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "begin", "end", "piece")).alias("at")), "distinct-stretches")
    copied = join_groups(shared, distinct.where("n > 1"), ["anchor", "whole"])
    if keep_first:
        copied = copied.where((F.col("key") != F.col("at.key")) | (F.col("begin") - F.col("at.begin") >= length))
    copied = copied.select("key", "begin", "end")

    # Stretches with an anchor in common that aren't equal: fetch their bytes.
    several = stored(_repeated(distinct), "differing-anchors")
    wanted = join_groups(distinct.select("anchor", "at"), several, ["anchor"]).select("anchor", "at.*")
    fetched = stored(pieces.join(wanted, ["key", "piece"]).select(
        "anchor", "key", "begin", F.xxhash64("key", "begin").alias("item"),
        F.substring("bytes", F.col("begin") - F.col("piece") + 1, F.col("end") - F.col("begin"))
        .alias("bytes")), "stretch-bytes")

    def compare(frame: pd.DataFrame, _: np.ndarray) -> pd.DataFrame:
        found = []
        inner = frame[frame["lo"] == frame["hi"]].drop_duplicates("item")
        if len(inner):
            array = SuffixArray(inner["bytes"].tolist(), length)
            marks = array.repeated_later(_places([array], [inner])[0]) if keep_first else array.repeated()
            found.append(_spans(marks, array, inner, length))
        # Blocks of a hot anchor: each has its own suffix array, and two are merged.
        for _, pair in frame[frame["lo"] < frame["hi"]].groupby(["anchor", "lo", "hi"]):
            pair = pair.drop_duplicates("item")
            sides = [pair[pair["mine"] == pair[side]] for side in ("lo", "hi")]
            arrays = [SuffixArray(side["bytes"].tolist(), length) for side in sides]
            places = _places(arrays, sides) if keep_first else None
            for marks, array, side in zip(merge_repeats(*arrays, places), arrays, sides):
                found.append(_spans(marks, array, side, length))
        return pd.concat(found, ignore_index=True)

    prepare(spark, COMPARED_ROWS)
    partial = stored(compare_blocks(block_pairs(fetched, "anchor", "item"), "anchor", "item",
                                    "key long, begin int, end int", compare), "repeated-spans")
    prepare(spark)
    return copied.unionByName(partial)


def without_repeated_passages(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                              length: int = LENGTH, keep_first: bool = False,
                              whole_characters: bool = False) -> DataFrame:
    """Cut every passage of ``length`` bytes that also starts anywhere else.

    Texts are judged as UTF-8 bytes; all occurrences go, overlapping ones and ones
    in the same text included. Returns all rows and columns of ``documents`` with
    ``n_bytes``, ``spans`` (the removed byte ranges, merged and in order) and ``kept``
    (the bytes that are left) appended. Null texts count as empty. Equal rows are
    copies of each other, so their passages go from both.

    With ``keep_first``, one occurrence of each passage stays: the one in the row with
    the smallest hash. Equal rows then stay both, with what either keeps. With
    ``whole_characters``, a character that a cut would halve goes too, so that ``kept``
    is text again.
    """
    prepare(documents.sparkSession)
    key = F.xxhash64(F.col(doc_id), F.col(text))
    spans = repeated_spans(documents.select(key.alias("key"), F.col(text).alias("text")), length, keep_first)
    by_text = spans.groupBy("key").agg(F.collect_set(F.struct("begin", "end")).alias("_found")).select(
        F.col("key").alias("_key"), "_found")

    @F.pandas_udf("spans array<struct<begin:int,end:int>>, kept binary")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_cut(t, f, whole_characters) for t, f in zip(texts, found)], columns=["spans", "kept"])

    marked = documents.withColumn("_own", key)
    joined = marked.join(by_text, marked["_own"] == by_text["_key"], "left")
    touched = F.col("_found").isNotNull()
    none = F.array().cast("array<struct<begin:int,end:int>>")
    whole = F.coalesce(F.col(text), F.lit("")).cast("binary")
    return (joined.withColumn("_cut", cut(F.when(touched, F.col(text)), "_found"))
            .withColumns({"n_bytes": F.length(whole).cast("long"),
                          "spans": F.when(touched, F.col("_cut.spans")).otherwise(none),
                          "kept": F.when(touched, F.col("_cut.kept")).otherwise(whole)})
            .drop("_own", "_key", "_found", "_cut"))


def _cut(text: str | None, found: list | None, whole_characters: bool = False) -> tuple[list[dict], bytes] | tuple[None, None]:
    if text is None or found is None:
        return None, None
    data, merged = text.encode("utf-8", "surrogatepass"), []
    for begin, end in sorted((s["begin"], s["end"]) for s in found):
        if merged and begin <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([begin, end])
    if whole_characters:
        for span in merged:
            while data[span[0]] & 0xC0 == 0x80:
                span[0] -= 1
            while span[1] < len(data) and data[span[1]] & 0xC0 == 0x80:
                span[1] += 1
    edges = [0, *[e for span in merged for e in span], len(data)]
    kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
    return [{"begin": int(a), "end": int(b)} for a, b in merged], kept
