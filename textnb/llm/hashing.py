"""Words of many texts at once, as numpy arrays of positions and 64-bit hashes.

Arrow hands a task its texts as one run of UTF-8 bytes.  The functions here
find the words of that run and hash each of them without a Python loop over
words: a running polynomial sum over all bytes gives the hash of any byte
range as a difference of two of its entries.  A word has the same hash
wherever it stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once; the arrays below take about 40 bytes for each.
SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xFF51AFD7ED558CCD)

_BYTES = np.arange(256)
# Space, tab, line feed, vertical tab, form feed and carriage return.
IS_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
# Everything but ASCII letters, digits and the bytes of non-ASCII characters.
IS_NOT_ALNUM = ~(
    ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
)
ASCII_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i`` below ``n``."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, SLICE_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        table = np.cumprod(steps, dtype=np.uint64)
        if n <= 8 * SLICE_BYTES:
            _powers[base] = table
    return table[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(33))) * _MIX
    return h ^ (h >> np.uint64(29))


def uniform(h: np.ndarray, salt: int) -> np.ndarray:
    """A float in (0, 1) for each 64-bit value, independent for each salt."""
    mixture = mixed(h + np.uint64((salt * _BASE) % (1 << 64)))
    return ((mixture >> np.uint64(40)).astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-24)


def slices(batch: pa.RecordBatch, text: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows with at most ``max_bytes`` of text, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


@dataclass
class TextBytes:
    """The texts of a column as one run of bytes; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBytes:
        """Null texts count as empty."""
        texts = pc.fill_null(column, "").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        if not len(texts) or offsets[-1] == offsets[0]:
            return cls(np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64))
        data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def pieces(self, max_bytes: int = SLICE_BYTES) -> Iterator[TextBytes]:
        """The texts at once, or a single long one in pieces of at most ``max_bytes``.

        Pieces end behind white space; only a word that is longer than a piece
        is cut itself.
        """
        if len(self.offsets) != 2 or len(self.data) <= max_bytes:
            yield self
            return
        start = 0
        while start < len(self.data):
            stop = min(start + max_bytes, len(self.data))
            spaces = np.flatnonzero(IS_SPACE[self.data[start:stop]]) if stop < len(self.data) else ()
            if len(spaces):
                stop = start + int(spaces[-1]) + 1
            yield TextBytes(self.data[start:stop], np.array([0, stop - start]))
            start = stop

    def lower(self) -> TextBytes:
        """The same texts with A-Z as a-z."""
        return TextBytes(ASCII_LOWER[self.data], self.offsets)

    def prefix_sums(self) -> np.ndarray:
        """Entry ``i`` is the polynomial sum of the bytes before position ``i``."""
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(self.data)), out=sums[1:])
        return sums

    def range_hashes(self, sums: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hash of the bytes ``first[i]:last[i]`` for each ``i``."""
        if not len(first):
            return np.zeros(0, np.uint64)
        return mixed((sums[last] - sums[first]) * _power_table(_BASE_INVERSE, len(self.data) + 1)[first])


@dataclass
class Words:
    """Words of a run of texts; those of text ``i`` are ``offsets[i]:offsets[i + 1]``."""

    first: np.ndarray
    last: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: TextBytes, breaks: np.ndarray = IS_SPACE) -> Words:
        """Maximal runs of bytes that are not ``breaks``; no word spans two texts."""
        inside = np.concatenate([[False], ~breaks[texts.data], [False]])
        edge = inside[1:] != inside[:-1]
        seams = texts.offsets[1:-1]
        seams = seams[inside[seams] & inside[seams + 1]]
        marks = np.flatnonzero(edge)
        first, last = marks[::2], marks[1::2]
        if len(seams):
            seams = np.unique(seams)
            first, last = np.sort(np.concatenate([first, seams])), np.sort(np.concatenate([last, seams]))
        return cls(first, last, np.searchsorted(first, texts.offsets), texts.range_hashes(texts.prefix_sums(), first, last))

    def text_of_word(self) -> np.ndarray:
        """Index of the text that holds each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def sums_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values[offsets[i]:offsets[i + 1]]`` for each ``i``; zero where the range is empty."""
    total = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]
