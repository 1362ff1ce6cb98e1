"""Byte-level BPE as a deterministic automaton: encoding and decoding."""

from __future__ import annotations

import json
import pickle
import re
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

LONG_WORD = 64  # bytes; longer words are not remembered
FEW_WORDS = 32  # so few long words of about one length are encoded one at a time
REMEMBERED_WORDS = 1_000_000  # words a worker remembers before it starts afresh
TEXT_END = 0x110000  # no code point: marks the end of a text in a batch
BLOCK_CHARS = 1 << 20  # characters encoded together: some 150 MB of working arrays
EDGE_CHARS = 1 << 12  # characters searched at a time for the end of a block


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in the vocabulary file.

    Printable Latin-1 characters stand for their own byte; the other bytes, in
    order, are written as the characters from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(rest)}


def _character_classes() -> np.ndarray:
    """0 white space, 1 letter, 2 number, 3 other, 4 end of text, per code point."""
    table = np.full(TEXT_END + 256, 4, np.uint8)
    first = {"L": 1, "N": 2}
    table[:TEXT_END] = [first.get(unicodedata.category(chr(c))[0], 3) for c in range(TEXT_END)]
    # The characters with Unicode's White_Space property.
    spaces = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
              0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
    table[spaces] = 0
    return table


class Automaton:
    """The automaton over tokens that accepts a text's BPE tokenization only.

    The state after a token depends on that token alone, and so does the column
    of states in which a token may come next. Merges are compiled one by one. The
    gadget for the merge ``a + b -> ab``: the new arc ``ab`` starts wherever ``a``
    starts, its state is a copy of the state after ``b``, and the state after ``a``
    loses its arc ``b``. States and columns are shared until one of their tokens
    changes.
    """

    def __init__(self, tokens: dict[bytes, int], merges: list[tuple[int, int, int]]) -> None:
        size = max(tokens.values()) + 1
        shape = self._compile(size, tokens, merges, None)
        lost = np.zeros(shape, np.uint8)
        self._compile(size, tokens, merges, lost)
        self.lost = np.packbits(lost, axis=1, bitorder="little")
        self.token_bytes = np.zeros(size, object)
        self.token_bytes[:] = b""
        for token, number in tokens.items():
            self.token_bytes[number] = token
        self.token_length = np.array([len(t) for t in self.token_bytes], np.int64)
        self._build_trie(tokens)

    def _compile(self, size: int, tokens: dict[bytes, int], merges: list[tuple[int, int, int]],
                 lost: np.ndarray | None) -> tuple[int, int]:
        """Apply all merge gadgets; without ``lost``, only count columns and states.

        ``lost[column, state]`` marks arcs that a state doesn't have.
        """
        state, column = np.zeros(size, np.int64), np.zeros(size, np.int64)
        single = sum(len(t) == 1 for t in tokens)
        users = [single + 1]  # state 0 is also the state at the start of a word
        column_users = [single + 1]
        for a, b, ab in merges:
            state[ab] = state[b]
            users[state[b]] += 1
            if users[old := state[a]] > 1:
                users[old] -= 1
                state[a] = len(users)
                users.append(1)
                if lost is not None:
                    used = len(column_users)
                    lost[:used, state[a]] = lost[:used, old]
            if column_users[old := column[b]] > 1:
                column_users[old] -= 1
                column[b] = len(column_users)
                column_users.append(1)
                if lost is not None:
                    lost[column[b]] = lost[old]
            if lost is not None:
                lost[column[b], state[a]] = 1
            column[ab] = column[a]
            column_users[column[a]] += 1
        self.state, self.column = state, column
        return len(column_users), len(users)

    def _build_trie(self, tokens: dict[bytes, int]) -> None:
        """Byte transitions from the start of a token: ``child`` and ``token`` per node."""
        prefixes = {t[:k] for t in tokens for k in range(len(t))}
        nodes = {p: k for k, p in enumerate(sorted(prefixes, key=len))}  # with children first
        inner = len(nodes)
        for t in tokens:
            nodes.setdefault(t, len(nodes))
        self.child = np.full((inner + 1, 256), -1, np.int32)  # the last row has no children
        self.node_row = np.minimum(np.arange(len(nodes)), inner)
        self.node_token = np.full(len(nodes), -1, np.int32)
        for prefix, node in nodes.items():
            if prefix:
                self.child[nodes[prefix[:-1]], prefix[-1]] = node
            self.node_token[node] = tokens.get(prefix, -1)

    def allows(self, state: np.ndarray, token: np.ndarray) -> np.ndarray:
        return (self.lost[self.column[token], state >> 3] >> (state & 7)) & 1 == 0

    def encode_words(self, data: np.ndarray, start: np.ndarray,
                     length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of many words at once: all ids in a row, and their number per word.

        At each position exactly one token ends that the automaton accepts after
        what precedes it. So one pass over positions finds each word's only path.
        """
        top = int(length.max(initial=0))
        ends = np.full((len(start), top + 1), -1, np.int32)  # the token ending at a position
        for at in range(top):
            word = np.flatnonzero((length > at) & ((ends[:, at] >= 0) | (at == 0)))
            state = self.state[ends[word, at]] if at else np.zeros(len(word), np.int64)
            node, step = np.zeros(len(word), np.int64), at
            while len(word):
                node = self.child[self.node_row[node], data[start[word] + step]]
                step += 1
                token = self.node_token[node]
                found = np.flatnonzero((node >= 0) & (token >= 0))
                found = found[self.allows(state[found], token[found])]
                ends[word[found], step] = token[found]
                on = (node >= 0) & (length[word] > step)
                word, state, node = word[on], state[on], node[on]
        # Walk back from the ends of the words.
        rows, at, found = np.arange(len(start)), length.copy(), []
        while len(rows):
            token = ends[rows, at[rows]]
            found.append((rows, token))
            at[rows] -= self.token_length[token]
            rows = rows[at[rows] > 0]
        if not found:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        word = np.concatenate([w for w, _ in found])[::-1]
        token = np.concatenate([t for _, t in found])[::-1]
        return token[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(start))

    def encode_word(self, word: bytes) -> np.ndarray:
        """Tokens of one word of any length."""
        ends = [-1] * (len(word) + 1)
        child, row, tokens = self.child, self.node_row, self.node_token
        for at in range(len(word)):
            state = int(self.state[ends[at]]) if at else 0
            node, step = 0, at
            while step < len(word) and (node := int(child[row[node], word[step]])) >= 0:
                step += 1
                token = int(tokens[node])
                if token >= 0 and not self.lost[self.column[token], state >> 3] >> (state & 7) & 1:
                    ends[step] = token
        out, at = [], len(word)
        while at:
            out.append(ends[at])
            at -= int(self.token_length[ends[at]])
        return np.array(out[::-1], np.int32)


class Codec:
    """Encodes and decodes texts as the vocabulary file's own library does."""

    def __init__(self, definition: str) -> None:
        """``definition`` is the content of a ``tokenizer.json`` of byte-level BPE."""
        model = json.loads(definition)
        letters, vocabulary = _byte_letters(), model["model"]["vocab"]
        tokens = {bytes(letters[c] for c in t): n for t, n in vocabulary.items()}
        merges = []
        for pair in model["model"]["merges"]:
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            merges.append((vocabulary[a], vocabulary[b], vocabulary[a + b]))
        self.automaton = Automaton(tokens, merges)
        self.special = [(t["content"], t["id"]) for t in model.get("added_tokens", [])]
        self.special_marks = {t: 1 + k for k, (t, _) in enumerate(self.special)}
        longest_first = sorted(self.special_marks, key=len, reverse=True)
        self.special_names = re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")
        self.labels = dict(enumerate(self.automaton.token_bytes)) | {
            n: t.encode() for t, n in self.special}
        self.classes = _character_classes()
        self._forget()

    def __getstate__(self) -> bytes:
        """Compressed: the tables are mostly empty, and every worker gets a copy."""
        return zlib.compress(pickle.dumps(self.__dict__), 1)

    def __setstate__(self, state: bytes) -> None:
        self.__dict__.update(pickle.loads(zlib.decompress(state)))

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # hashes of remembered words, sorted
        self.known_at = np.zeros(0, np.int64)
        self.known_count = np.zeros(0, np.int64)
        self.known_ids = np.zeros(0, np.int32)

    def _pieces(self, text: str) -> list[tuple[str, int]]:
        """The text cut at special tokens: each piece, and what ends it."""
        parts = self.special_names.split(text)  # texts and special tokens by turns
        return list(zip(parts[::2], [*map(self.special_marks.get, parts[1::2]), 0]))

    def _word_starts(self, points: np.ndarray) -> np.ndarray:
        """Where pre-tokenization splits: at runs of letters, numbers, other signs and
        spaces. One space joins the run after it; English contractions stand alone."""
        kind = self.classes[points]
        run = np.ones(len(points), bool)
        run[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == 4)
        start = run.copy()
        first = np.flatnonzero(run[1:] & (kind[1:] != 0) & (kind[1:] != 4) & (kind[:-1] == 0)) + 1
        start[first - 1] = True
        start[first[points[first - 1] == 0x20]] = False
        quote = np.flatnonzero((points == 0x27) & start)
        quote = quote[kind[np.minimum(quote + 1, len(points) - 1)] == 1]
        one = points[quote + 1]
        two = points[np.minimum(quote + 2, len(points) - 1)]
        short = np.isin(one, [ord(c) for c in "stmd"])
        pair = np.zeros(len(quote), bool)
        for ending in ("re", "ve", "ll"):
            pair |= (one == ord(ending[0])) & (two == ord(ending[1]))
        start[quote[short | pair] + 1] = False
        start[quote[short] + 2] = start[quote[short] + 2] | (kind[quote[short] + 2] == 1)
        start[quote[pair] + 3] = start[quote[pair] + 3] | (kind[quote[pair] + 3] == 1)
        return start

    def encode(self, texts: list[str | None],
               special: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids end. Null is empty.

        With ``special`` off, the names of special tokens are ordinary text. Long
        texts are cut between words, so that working memory doesn't grow with them,
        whether or not they have spaces. Only a single word is never cut.
        """
        ids, ends, total = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], 0
        for blocks, last in self._blocks(texts):
            found, stops = self._encode_blocks(blocks, special)
            ids.append(found)
            ends.append(total + stops[last])
            total += len(found)
        return np.concatenate(ids), np.concatenate(ends)

    def _blocks(self, texts: list[str | None]) -> Iterator[tuple[list[str], list[bool]]]:
        """Texts in groups of about ``BLOCK_CHARS``, and whether each entry ends its text."""
        held, last, size = [], [], 0
        for text in texts:
            text, begin, more = text or "", 0, True
            while more:
                edge = self._edge(text, begin + BLOCK_CHARS)
                more = edge < len(text)
                held.append(text[begin:edge])
                last.append(not more)
                begin, size = edge, size + len(held[-1])
                if size >= BLOCK_CHARS:
                    yield held, last
                    held, last, size = [], [], 0
        if held:
            yield held, last

    def _edge(self, text: str, at: int) -> int:
        """The first place from ``at`` on where a word starts whatever follows or precedes.

        That is where a run of letters, numbers or other signs ends, unless an apostrophe
        may begin a contraction there or the name of a special token goes on.
        """
        while at < len(text):
            window = text[at - 1:at + EDGE_CHARS].encode("utf-32-le", "surrogatepass")
            points = np.frombuffer(window, "<u4")
            kind = self.classes[points]
            ends = (kind[:-1] != 0) & (kind[1:] != kind[:-1]) & ((points[:-1] != 0x27) | (kind[1:] != 1))
            for edge in (at + np.flatnonzero(ends)).tolist():
                if not any(text.find(name, max(0, edge - len(name) + 1), edge + len(name) - 1) >= 0
                           for name in self.special_marks):
                    return edge
            at += EDGE_CHARS
        return len(text)

    def _encode_blocks(self, texts: list[str], special: bool) -> tuple[np.ndarray, np.ndarray]:
        parts, marks = [], []
        for text in texts:
            for piece, end in self._pieces(text) if special else [(text, 0)]:
                parts.append(piece)
                marks.append(end)
        joined = "".join(parts)
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        points = np.insert(points, np.cumsum(sizes), TEXT_END + np.array(marks, np.uint32))
        data = np.frombuffer(joined.encode("utf-8", "surrogatepass"), np.uint8)
        width = ((points < TEXT_END).astype(np.int64) + (points >= 0x80) + (points >= 0x800)
                 + (points >= 0x10000))
        width[points >= TEXT_END] = 0
        begin = np.cumsum(width) - width
        at = np.flatnonzero(self._word_starts(points))
        start, length = begin[at], np.diff(np.append(begin[at], len(data)))
        ids, count = self._encode_spans(data, start, length)
        mark = points[at].astype(np.int64) - TEXT_END
        special = np.flatnonzero(mark > 0)
        if len(special):
            before = np.cumsum(count)[special]
            ids = np.insert(ids, before, [self.special[k - 1][1] for k in mark[special]])
            count[special] = 1
        return ids, np.cumsum(count)[mark == 0]

    def _encode_spans(self, data: np.ndarray, start: np.ndarray,
                      length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the words in ``data``; each distinct short word is encoded once."""
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        hashes = _span_hashes(data, start, length)
        usual = np.flatnonzero((length > 0) & (length <= LONG_WORD))
        distinct, first, which = np.unique(hashes[usual], return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        new = np.flatnonzero(np.append(self.known, 0)[at] != distinct) if len(self.known) else (
            np.arange(len(distinct)))
        words = usual[first[new]]
        ids, counts = self.automaton.encode_words(data, start[words], length[words])
        place = len(self.known_ids) + np.cumsum(counts) - counts
        order = np.argsort(known := np.concatenate([self.known, distinct[new]]), kind="stable")
        self.known = known[order]
        self.known_at = np.concatenate([self.known_at, place])[order]
        self.known_count = np.concatenate([self.known_count, counts])[order]
        self.known_ids = np.concatenate([self.known_ids, ids])
        found = np.searchsorted(self.known, distinct)[which]
        count, source = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        count[usual], source[usual] = self.known_count[found], self.known_at[found]
        store, extra, offset = self.known_ids, [], len(self.known_ids)
        for words in _alike_in_length(np.flatnonzero(length > LONG_WORD), length):
            if len(words) > FEW_WORDS:
                tokens, counts = self.automaton.encode_words(data, start[words], length[words])
            else:
                each = [self.automaton.encode_word(data[start[k]:start[k] + length[k]].tobytes()) for k in words]
                tokens, counts = np.concatenate(each), np.array([len(t) for t in each])
            count[words], source[words] = counts, offset + np.cumsum(counts) - counts
            extra.append(tokens)
            offset += len(tokens)
        if extra:
            store = np.concatenate([store, *extra])
        return store[_ranges(source, count)], count

    def decode(self, ids: np.ndarray) -> str:
        """The text of the tokens; special tokens are written out."""
        labels = self.labels
        return b"".join([labels[i] for i in ids.tolist()]).decode("utf-8", "replace")


def _alike_in_length(words: np.ndarray, length: np.ndarray) -> list[np.ndarray]:
    """The words grouped so that none is twice as long as another of its group."""
    doublings = np.frexp(length[words])[1]
    return [words[doublings == d] for d in np.unique(doublings)]


def _ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... (count[0] of them), start[1], ..."""
    return np.arange(count.sum()) + np.repeat(start - (np.cumsum(count) - count), count)


def _span_hashes(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span: a polynomial in an odd base, from prefix sums."""
    base = 0x9E3779B97F4A7C15
    back = pow(base, -1, 1 << 64)
    powers = np.full(len(data) + 1, base, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    inverse = np.full(len(data) + 1, back, np.uint64)
    inverse[0] = 1
    np.multiply.accumulate(inverse, out=inverse)
    hashes = (sums[start + length] - sums[start]) * inverse[start]
    return (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The codec of a ``tokenizer.json`` file, compiled once per process."""
    with open(path, encoding="utf-8") as file:
        return Codec(file.read())


def shared_codec(spark: SparkSession, path: str) -> Broadcast:
    """The compiled codec as a broadcast variable: a few megabytes at any data size."""
    return spark.sparkContext.broadcast(codec(path))


def encoded(text: Column | str, codec_variable: Broadcast) -> Column:
    """Token ids of a text column, as ``array<int>``. Null and empty texts have none."""
    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            ids, ends = codec_variable.value.encode(batch.tolist())
            yield pd.Series(np.split(ids, ends)[:-1], dtype=object)

    return encode(text)


def decoded(ids: Column | str, codec_variable: Broadcast) -> Column:
    """The text of an ``array<int>`` column of token ids."""
    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([codec_variable.value.decode(i) for i in batch], dtype=object)

    return decode(ids)


def encoded_and_decoded(text: Column | str, codec_variable: Broadcast) -> Column:
    """``ids`` and the ``text`` that they decode to, from one pass in one Python worker."""
    @F.pandas_udf("ids array<int>, text string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = np.split(*codec_variable.value.encode(batch.tolist()))[:-1]
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "text": pd.Series(
                [codec_variable.value.decode(i) for i in ids], dtype=object)})

    return both(text)
