"""64-bit hashes of the words of many texts at once, computed with numpy.

A batch of texts is one byte array plus the offset where each text starts, as
Arrow stores a string column, so no Python object is made per text or word.
A word is a longest run of "member" bytes inside one text.  Its hash is a
polynomial in its bytes, taken from running sums, with A-Z folded to a-z.
The hash of a word depends on nothing but its bytes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import SparkSession

SLICE_BYTES = 1 << 19


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def pass_few_texts_at_once(spark: SparkSession) -> None:
    """Sends Python workers at most 1,000 rows or 8 MB at once in this session.

    Texts are much longer than the rows that Spark's defaults are made for.
    Settings made by the user stay.
    """
    if spark.conf.get(BATCH_ROWS) == "10000":
        spark.conf.set(BATCH_ROWS, "1000")
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, str(8 << 20))


def ascii_alphanumeric_or_other() -> np.ndarray:
    """Member bytes of words made of digits, letters and non-ASCII characters."""
    member = np.zeros(256, bool)
    member[0x30:0x3A] = member[0x41:0x5B] = member[0x61:0x7B] = True
    member[0x80:] = True
    return member


def not_ascii_space() -> np.ndarray:
    """Member bytes of words that end at a space, tab, line feed or the like."""
    member = np.ones(256, bool)
    member[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
    return member


def text_buffer(column) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of an Arrow string column and its n + 1 offsets; null is empty."""
    import pyarrow as pa
    import pyarrow.compute as pc

    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), bounds


def row_ranges(bounds: np.ndarray, size: int = 1 << 22):
    """Ranges of rows that hold about `size` bytes of text, or one longer text."""
    row, rows = 0, len(bounds) - 1
    while row < rows:
        stop = int(np.searchsorted(bounds, bounds[row] + size, side="right")) - 1
        stop = min(max(stop, row + 1), rows)
        yield row, stop
        row = stop


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit hashes over all bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0x9FB21C651E98DF25)
    return h ^ (h >> np.uint64(32))


class WordHasher:
    """Hashes words, and fixed-length pieces of words, of whole text batches."""

    def __init__(self, member: np.ndarray):
        self.member = member
        rng = np.random.default_rng(20240229)
        self.value = rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
        self.value[0x41:0x5B] = self.value[0x61:0x7B]
        self._grow(SLICE_BYTES + 1)

    def _grow(self, n: int) -> None:
        base = 0x9E3779B97F4A7C15
        self.power = np.cumprod(np.full(n, base, np.uint64))
        self.inverse = np.cumprod(np.full(n, pow(base, -1, 1 << 64), np.uint64))

    def _slices(self, data: np.ndarray, bounds: np.ndarray):
        """Ranges of about SLICE_BYTES that cut no word."""
        at, end = int(bounds[0]), int(bounds[-1])
        while at < end:
            stop = min(at + SLICE_BYTES, end)
            while stop < end:
                text_start = int(bounds[np.searchsorted(bounds, stop)])
                gaps = np.flatnonzero(~self.member[data[stop : stop + 4096]])
                gap = stop + int(gaps[0]) if len(gaps) else min(stop + 4096, end)
                stop = min(text_start, gap)
                if len(gaps) or stop == text_start:
                    break
            yield at, stop
            at = stop

    def _words(self, data, bounds, at, stop):
        """Running hash sums of one slice, and the first and last + 1 byte of its words."""
        part = data[at:stop]
        if len(part) + 1 > len(self.power):
            self._grow(len(part) + 1)
        inside = self.member[part]
        goes_on = np.zeros(len(part) + 1, bool)  # byte i belongs to the word of byte i - 1
        np.logical_and(inside[1:], inside[:-1], out=goes_on[1:-1])
        low, high = np.searchsorted(bounds, (at, stop))
        goes_on[bounds[low:high] - at] = False
        first = np.flatnonzero(inside & ~goes_on[:-1])
        last = np.flatnonzero(inside & ~goes_on[1:]) + 1
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(self.value[part] * self.power[: len(part)], out=sums[1:])
        return sums, first, last

    def words(
        self, data: np.ndarray, bounds: np.ndarray, head: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each word in order, and the row of the text that holds it.

        With `head`, only that many leading bytes of each word are hashed.
        """
        hashes, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for at, stop in self._slices(data, bounds):
            sums, first, last = self._words(data, bounds, at, stop)
            end = last if head is None else np.minimum(last, first + head)
            hashes.append(mixed((sums[end] - sums[first]) * self.inverse[first]))
            rows.append(np.searchsorted(bounds, first + at, side="right") - 1)
        return np.concatenate(hashes), np.concatenate(rows)

    def pieces(self, data: np.ndarray, bounds: np.ndarray, size: int):
        """Per slice: hashes of all `size`-byte pieces of words, and their rows.

        A word of at most `size` bytes is one piece.
        """
        for at, stop in self._slices(data, bounds):
            sums, first, last = self._words(data, bounds, at, stop)
            count = np.maximum(last - first - size + 1, 1)
            ends = np.cumsum(count)
            start = np.repeat(first - (ends - count), count) + np.arange(ends[-1] if len(ends) else 0)
            end = np.minimum(start + size, np.repeat(last, count))
            row = np.searchsorted(bounds, first + at, side="right") - 1
            yield mixed((sums[end] - sums[start]) * self.inverse[start]), np.repeat(row, count)
