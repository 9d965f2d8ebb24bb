"""Fingerprints of whole texts by winnowing, to find shared passages and compare documents.

Every run of ``gram`` letters is hashed, and of each window of neighbouring hashes the smallest is
kept, the rightmost of equals. Two texts that share a passage of ``gram + window - 1`` letters have
at least one kept hash in common, and its positions tell where the passage lies in each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM, WINDOW = 20, 41
_BASE = np.uint64(0x9E3779B97F4A7C15)
_AT_ONCE = 1 << 20


def _gram_hashes(letters: np.ndarray, gram: int) -> np.ndarray:
    """A hash of 32 bits for each run of ``gram`` letters.

    The hash is a polynomial in 64-bit arithmetic. Sums from the start of the text give
    those of every run by subtraction; dividing by a power of the base moves a run to the start.
    """
    powers = np.cumprod(np.full(letters.size, _BASE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * powers)])
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    runs = (sums[gram:] - sums[:-gram]) * np.cumprod(np.full(letters.size - gram + 1, inverse))
    runs ^= runs >> np.uint64(29)
    return (runs * _BASE) >> np.uint64(32)


def _kept(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest hash of each window, the rightmost of equals, each once."""
    window = min(window, hashes.size)
    # Later places count as smaller where hashes are equal.
    least = hashes << np.uint64(32) | np.arange(hashes.size - 1, -1, -1, dtype=np.uint64)
    width = 1
    while width * 2 <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[: least.size - (window - width)], least[window - width :])
    places = hashes.size - 1 - (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return places[np.r_[True, places[1:] != places[:-1]]]


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The kept hashes of a text and their positions, in characters from 0.

    White space and the case of A to Z do not count. A text of fewer than ``gram`` letters has one
    hash of all its letters, and one without letters has none. Long texts are worked on in parts that overlap.
    """
    letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = np.where((letters >= 65) & (letters <= 90), letters + 32, letters)
    positions = np.flatnonzero(letters > 32)
    letters = letters[positions]
    if not letters.size:
        return np.empty(0, np.uint64), positions
    gram = min(gram, letters.size)
    grams = letters.size - gram + 1
    hashes, places = [], []
    for start in range(0, max(1, grams - window + 1), _AT_ONCE):
        found = _gram_hashes(letters[start : start + _AT_ONCE + window + gram - 2], gram)
        kept = _kept(found, window)
        hashes.append(found[kept])
        places.append(kept + start)
    places, first = np.unique(np.concatenate(places), return_index=True)
    return np.concatenate(hashes)[first], positions[places]


def fingerprint_column(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """``struct(hashes array<int>, positions array<int>)`` of each whole text; null and empty texts have neither."""

    @F.arrow_udf("struct<hashes: array<int>, positions: array<int>>")
    def fingerprint(texts: pa.Array) -> pa.Array:
        found = [winnow(t or "", gram, window) for t in texts.to_pylist()]
        starts = pa.array(np.cumsum([0, *(h.size for h, _ in found)]), pa.int32())
        hashes = np.concatenate([np.empty(0, np.uint64), *(h for h, _ in found)]).astype(np.uint32).view(np.int32)
        positions = np.concatenate([np.empty(0, np.int64), *(p for _, p in found)]).astype(np.int32)
        lists = [pa.ListArray.from_arrays(starts, pa.array(values)) for values in (hashes, positions)]
        return pa.StructArray.from_arrays(lists, ["hashes", "positions"])

    return fingerprint(text)


def likeness(a: Column, b: Column) -> Column:
    """Share of the different hashes of two fingerprints that both have: 1 for two without any, 0 if one has none."""
    together = F.size(F.array_union(a["hashes"], b["hashes"]))
    shared = F.size(F.array_intersect(a["hashes"], b["hashes"]))
    return F.when(together == 0, 1.0).otherwise(shared / together)


def written(fingerprint: Column) -> Column:
    """A fingerprint as text: its hashes, a semicolon, and their positions."""
    return F.concat_ws(";", *(F.array_join(fingerprint[part].cast("array<string>"), ",") for part in ("hashes", "positions")))
