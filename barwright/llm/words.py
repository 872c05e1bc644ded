"""Words of many documents at once, as NumPy arrays over UTF-8 bytes.

A word is a longest run without ASCII white space (space, and tab to carriage
return).  ``WORD`` is the same rule as a regular expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C13  # congruent to 3 modulo 4, so its powers repeat late


def text_key(column: str = "text") -> Column:
    """A digest that tells apart the texts of rows without a doc_id or with the same one; missing texts count as empty."""
    return F.md5(F.coalesce(F.col(column), F.lit("")).cast("binary"))


def mix64(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the base and of its inverse modulo 2^64, from 0."""
    up, down = np.ones(length, np.uint64), np.ones(length, np.uint64)
    up[1:], down[1:] = _BASE, pow(_BASE, -1, 2**64)
    return np.cumprod(up), np.cumprod(down)


_longest = 1 << 16


def prefix_sums(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of a polynomial over 64-bit ``codes``, and factors that move a span's sum to position 0."""
    global _longest
    while _longest <= len(codes):
        _longest *= 2
    up, down = _powers(_longest)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    return sums, down


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``codes``, from prefix sums of one polynomial."""
    sums, down = prefix_sums(codes)
    return mix64((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def text_chunks(column: pa.Array, most_bytes: int = 1 << 21) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows of about ``most_bytes`` each.

    Missing texts count as empty.  A longer text comes in a run of its own.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes, "right")) - 1)
        yield row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and where each document's words begin among them."""
    solid = ~_SPACE[data]
    fresh = np.ones(len(data) + 1, bool)  # no word reaches back over this position
    fresh[1:] = ~np.append(solid, False)[:-1] if len(data) else True
    fresh[offsets] = True
    starts = np.flatnonzero(solid & fresh[:-1])
    stop = np.ones(len(data) + 1, bool)
    stop[:-1] = ~solid
    stop[offsets] = True
    ends = np.flatnonzero(stop[1:] & solid) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word with A-Z in lower case, and where each document's words begin."""
    starts, ends, firsts = word_spans(data, offsets)
    return span_hashes(_BYTE_CODES[_LOWER[data]], starts, ends), firsts
