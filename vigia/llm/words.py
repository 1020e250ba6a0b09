"""Words of whole texts as 64-bit hashes, computed on Arrow buffers.

Texts are never turned into Python strings: a batch's UTF-8 bytes are read in
windows that end between words, so memory does not grow with the length of a
text. Two words have the same hash when they have the same bytes after A-Z
are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WINDOW_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _lowered() -> np.ndarray:
    table = np.arange(256, dtype=np.uint64)
    table[65:91] += np.uint64(32)
    return mix(table + np.uint64(1)) | np.uint64(1)


_BYTE_VALUE = _lowered()


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Lookup table that is True for the bytes of the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Everything but ASCII white space.
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: ASCII letters and digits, and every character beyond ASCII.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


class WordHasher:
    """Splits texts into words of `word_bytes` and hashes them. With `stems`,
    each word has one more hash for each of these lengths, of its first bytes."""

    def __init__(self, word_bytes: np.ndarray, stems: tuple[int, ...] = ()):
        self.word_bytes, self.stems = word_bytes, stems
        self._powers = self._inverses = np.ones(1, dtype=np.uint64)

    def _grow(self, n: int) -> None:
        if len(self._powers) < n + 1:
            steps = np.full(n + 1, _BASE, dtype=np.uint64)
            steps[0] = 1
            self._powers = np.cumprod(steps, dtype=np.uint64)
            steps[1:] = _INVERSE
            self._inverses = np.cumprod(steps, dtype=np.uint64)

    def _window(self, data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and starts of the words in `data`; `first` marks where texts begin."""
        inside = self.word_bytes[data]
        before = np.empty_like(inside)
        before[0], before[1:] = False, inside[:-1]
        starts = np.flatnonzero(inside & (~before | first))
        after = np.empty_like(inside)
        after[-1], after[:-1] = True, ~inside[1:] | first[1:]
        ends = np.flatnonzero(inside & after) + 1
        self._grow(len(data))
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[data] * self._powers[: len(data)], out=sums[1:])
        scale = self._inverses[starts]
        hashes = mix((sums[ends] - sums[starts]) * scale)
        if self.stems:
            cut = [mix((sums[np.minimum(starts + n, ends)] - sums[starts]) * scale + np.uint64(n)) for n in self.stems]
            hashes = np.stack([hashes, *cut], axis=1)
        return hashes, starts

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and for each text the index of its
        first word, with the number of words at the end. NULL has no words."""
        data, offsets = utf8_bytes(texts)
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[offsets] = True
        none = np.empty((0, 1 + len(self.stems)) if self.stems else 0, np.uint64)
        hashes, places, at = [none], [np.empty(0, np.int64)], 0
        while at < len(data):
            end = self._cut(data, edge, at)
            found, starts = self._window(data[at:end], edge[at:end])
            hashes.append(found)
            places.append(starts + at)
            at = end
        return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)

    def _cut(self, data: np.ndarray, edge: np.ndarray, at: int) -> int:
        """End of the window from `at`: the last place within it that is not
        inside a word, else the first one after it."""
        if len(data) - at <= WINDOW_BYTES:
            return len(data)
        low, step = at, WINDOW_BYTES
        while low < len(data):
            high = min(low + step, len(data))
            free = np.flatnonzero(~self.word_bytes[data[low:high]] | edge[low:high])
            free = free[free + low > at]
            if len(free):
                return low + int(free[-1] if low == at else free[0])
            low = high
        return len(data)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string array and the offsets of its texts in them (one more
    than texts). NULL texts take no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Record batches cut so that each holds about `limit` bytes of text, or one row.

    What Arrow has freed goes back to the system after each batch: it would keep
    more than the texts take, for as long as the Python worker lives.
    """
    for batch in batches:
        _, offsets = utf8_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end
        pa.default_memory_pool().release_unused()
