"""Words as every operator here reads them: runs of anything but a space or
the control characters 9 to 13."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def words(text: str | None) -> list[bytes]:
    """The UTF-8 words of a text; ``bytes.split`` cuts at exactly the
    characters that ``WORD`` leaves out."""
    return text.encode("utf-8", "replace").split() if text else []


def word_count(text: str | Column) -> Column:
    """Number of words of a text column, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def slices(texts: list[str | None], size: int = 4 << 20) -> Iterator[list[str | None]]:
    """The texts in order, in lists of about ``size`` characters each."""
    held, total = [], 0
    for text in texts:
        held.append(text)
        total += len(text or "")
        if total >= size:
            yield held
            held, total = [], 0
    if held:
        yield held


_GAP = np.isin(np.arange(256), [32, *range(9, 14)])
# A random 64-bit value for each byte, 0 for the characters between words.
_BYTE = np.where(_GAP, 0, np.random.default_rng(20).integers(0, 2**64, 256, dtype="u8"))
_BASE = 0x9E3779B97F4A7C15
_PIECE = 1 << 20


def coded_words(buffer: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``starts, ends, codes`` of the words in a buffer of UTF-8 text.

    A word's 64-bit code is the sum of its bytes' values times powers of an odd
    number, so equal words have equal codes wherever they stand.
    """
    data = np.frombuffer(buffer, "u1")
    edge = np.diff(np.concatenate([[True], _GAP[data], [True]]).astype("i1"))
    starts, ends = np.nonzero(edge == -1)[0], np.nonzero(edge == 1)[0]
    codes = np.empty(len(starts), "u8")
    if not len(starts):
        return starts, ends, codes
    powers = np.cumprod(np.full(int((ends - starts).max()), _BASE, "u8"))
    # Work through pieces of about a megabyte to bound the memory.
    cuts = np.unique(np.searchsorted(starts, np.arange(0, len(data), _PIECE)))
    for a, b in zip(cuts, np.append(cuts[1:], len(starts)), strict=True):
        size = ends[a:b] - starts[a:b]
        first = np.cumsum(size) - size
        within = np.arange(int(size.sum())) - np.repeat(first, size)
        value = _BYTE[data[within + np.repeat(starts[a:b], size)]] * powers[within]
        codes[a:b] = np.add.reduceat(value, first)
    return starts, ends, codes
