"""Texts as independently compressed frames that can be read from any place."""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import zstandard

FRAME_CHARS = 1 << 17

_SKIPPABLE = 0x184D2A5E
_compressor = zstandard.ZstdCompressor(level=1)
_decompressor = zstandard.ZstdDecompressor()


def compress(pieces: Iterable[str], frame_chars: int = FRAME_CHARS) -> bytes:
    """Compress a text, given in pieces, into frames of at most ``frame_chars`` characters.

    After the frames comes a table: per frame, how many bytes, lines and characters
    end up to its end. It is a frame that Zstandard readers skip, so any of them can
    decompress the whole.
    """
    frames, counts = [], [(0, 0, 0)]
    for piece in pieces:
        for at in range(0, len(piece), frame_chars):
            text = piece[at:at + frame_chars]
            frames.append(_compressor.compress(text.encode("utf-8", "surrogatepass")))
            size, lines, chars = counts[-1]
            counts.append((size + len(frames[-1]), lines + text.count("\n"), chars + len(text)))
    table = np.array(counts, "<i8").tobytes()
    return b"".join([*frames, struct.pack("<II", _SKIPPABLE, len(table) + 4), table,
                     struct.pack("<I", len(counts))])


class SeekableText:
    """Reads parts of a compressed text, one frame in memory at a time."""

    def __init__(self, data: bytes) -> None:
        rows = struct.unpack_from("<I", data, len(data) - 4)[0]
        table = np.frombuffer(data, "<i8", rows * 3, len(data) - 4 - rows * 24).reshape(rows, 3)
        self._data = memoryview(data)
        self._sizes, self._lines, self._chars = table.T

    def _frame(self, k: int) -> str:
        frame = self._data[self._sizes[k]:self._sizes[k + 1]]
        return _decompressor.decompress(frame).decode("utf-8", "surrogatepass")

    @property
    def n_chars(self) -> int:
        return int(self._chars[-1])

    @property
    def n_lines(self) -> int:
        """Lines, each with its line break; the last one may lack it."""
        open_end = self.n_chars and self._frame(len(self._sizes) - 2)[-1] != "\n"
        return int(self._lines[-1]) + bool(open_end)

    def end_of_line(self, n: int) -> int:
        """Characters in the first ``n`` lines; only the frame that holds their end is read."""
        if n <= 0:
            return 0
        k = int(np.searchsorted(self._lines, n)) - 1
        if k + 1 == len(self._lines):
            return self.n_chars
        text, at = self._frame(k), -1
        for _ in range(n - int(self._lines[k])):
            at = text.index("\n", at + 1)
        return int(self._chars[k]) + at + 1

    def read(self, begin: int = 0, end: int | None = None) -> Iterator[str]:
        """The characters from ``begin`` up to ``end``, frame by frame."""
        end = self.n_chars if end is None else end
        k = int(np.searchsorted(self._chars, begin, "right")) - 1
        while begin < end:
            text, first = self._frame(k), int(self._chars[k])
            yield text[begin - first:end - first]
            k += 1
            begin = int(self._chars[k])

    def find(self, mark: str) -> int:
        """Where ``mark`` first stands, also across frames; -1 if nowhere."""
        before, tail = 0, ""
        for text in self.read():
            at = (tail + text).find(mark)
            if at >= 0:
                return before - len(tail) + at
            before += len(text)
            tail = (tail + text)[-(len(mark) - 1):] if len(mark) > 1 else ""
        return -1
