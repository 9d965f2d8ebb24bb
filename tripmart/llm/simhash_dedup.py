"""Near-duplicate documents by SimHash fingerprints.

Documents whose 64-bit fingerprints differ in few bits are linked, and linked
documents form groups. Fingerprints are compared exactly, tile against tile,
with numpy's exclusive-or and bit counts. So that the work does not grow with
the square of the corpus, only fingerprints that can be near meet in a tile:
two that differ in at most ``r`` bits agree on at least two of ``r + 2``
blocks of bits, so each pair of blocks is one way to meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import connected_components
from tripmart.session import checkpoint_root

#: Fingerprints that meet in one tile, at most; fuller meeting places are dealt to several.
TILE = 4096
_SEED = 42
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles, unsigned; 0 if it has no word.

    Words are separated by ASCII white space and A-Z are lower-cased. A text
    with fewer words than a shingle counts as one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    n = len(words) - size + 1
    digest, join = xxhash.xxh64_intdigest, b" ".join
    shingles = zip(*(words[i:] for i in range(size)))
    hashes = (digest(join(s), _SEED) for s in shingles)
    counts = np.zeros(64, np.int64)
    for start in range(0, n, _HASHES_AT_ONCE):
        block = np.fromiter(hashes, np.uint64, min(_HASHES_AT_ONCE, n - start))
        bits = np.unpackbits(block.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    """:func:`fingerprint` as a column of signed longs holding the same bits."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        prints = [fingerprint(t, shingle_words) for t in texts]
        return pd.Series(np.array(prints, np.uint64).view(np.int64))

    return of(text)


def linked_stars(prints: np.ndarray, radius: int, tile: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all of ``prints`` within reach of each other, as (member, root) arrays.

    ``prints`` are distinct and sorted by bit count. Starting from one
    fingerprint, tiles of those reached last are compared with tiles of those
    left over; two tiles whose bit counts lie further apart than the radius
    are skipped. A group of n gets n - 1 links instead of one for each pair.
    """
    left, weights = prints, np.bitwise_count(prints).astype(np.int16)
    members, roots = [], []
    while left.size > 1:
        root, front, front_weights = left[0], left[:1], weights[:1]
        left, weights = left[1:], weights[1:]
        while front.size and left.size:
            near = np.zeros(left.size, bool)
            for i in range(0, front.size, tile):
                rows, low, high = front[i : i + tile], front_weights[i], front_weights[i : i + tile][-1]
                for j in range(0, left.size, tile):
                    cols = slice(j, j + tile)
                    if weights[j] - high > radius or low - weights[cols][-1] > radius:
                        continue
                    near[cols] |= (np.bitwise_count(rows[:, None] ^ left[cols]) <= radius).any(axis=0)
            front, front_weights = left[near], weights[near]
            left, weights = left[~near], weights[~near]
            members.append(front)
            roots.append(np.full(front.size, root))
    if not members:
        return prints[:0], prints[:0]
    return np.concatenate(members), np.concatenate(roots)


def _meeting_places(fp: Column, radius: int) -> Column:
    """Pairs of bit blocks that a fingerprint has, each as a long naming blocks and bits."""
    blocks = radius + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    spans = list(zip(edges, edges[1:]))
    places = []
    for k, pair in enumerate(combinations(spans, 2)):
        mask = sum(((1 << (b - a)) - 1) << a for a, b in pair)
        mask -= (mask >> 63) << 64
        places.append(F.xxhash64(F.lit(k), fp.bitwiseAND(F.lit(mask))))
    return F.array(*places)


def near_links(prints: DataFrame, radius: int = 2, tile: int = TILE) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``fp`` within ``radius`` bits.

    Fingerprints that differ in more bits but meet by chance are not linked.
    A meeting place with more than ``tile`` fingerprints is dealt into parts, and
    each pair of parts is compared on its own, so no task holds a whole one.
    """
    met = prints.select("fp", F.explode(_meeting_places(F.col("fp"), radius)).alias("place"))
    size = met.groupBy("place").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / tile).cast("int")
    part = F.pmod(F.xxhash64("fp", F.lit("part")), parts).cast("int")
    cells = F.transform(
        F.sequence(F.lit(0), parts - 1),
        lambda other: F.struct(F.least(part, other).alias("i"), F.greatest(part, other).alias("j")),
    )
    dealt = (
        met.join(size, "place")
        .select("fp", "place", F.explode(cells).alias("cell"))
        .select("fp", F.xxhash64("place", "cell.i", "cell.j").alias("cell"), F.bit_count("fp").alias("bits"))
    )

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = pd.DataFrame({"fp": [], "cell": []}, dtype=np.int64)
        for frame in _with_end(frames):
            if frame is not None:
                frame = pd.concat([rest, frame[["fp", "cell"]]])
                last = frame["cell"].to_numpy() == frame["cell"].iloc[-1]
                frame, rest = frame[~last], frame[last]
            else:
                frame = rest
            if len(frame):
                yield _links_by_cell(frame["cell"].to_numpy(), frame["fp"].to_numpy(np.int64), radius)

    return (
        dealt.repartition("cell")
        .sortWithinPartitions("cell", "bits", "fp")
        .mapInPandas(compare, "a long, b long")
        .distinct()
    )


def _with_end(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    """The frames with rows, then None."""
    yield from (f for f in frames if len(f))
    yield None


def _links_by_cell(cells: np.ndarray, prints: np.ndarray, radius: int) -> pd.DataFrame:
    starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1], True])
    found = [
        linked_stars(prints[a:b].view(np.uint64), radius)
        for a, b in zip(starts, starts[1:])
        if b - a > 1
    ]
    members = np.concatenate([m for m, _ in found] or [np.empty(0, np.uint64)])
    roots = np.concatenate([r for _, r in found] or [np.empty(0, np.uint64)])
    return pd.DataFrame({"a": members.view(np.int64), "b": roots.view(np.int64)})


def near_duplicates(docs: DataFrame, radius: int = 2, shingle_words: int = 3) -> DataFrame:
    """One row for each document: ``doc_id, fp, component_id``.

    ``component_id`` is the smallest doc_id that can be reached over links
    between fingerprints at most ``radius`` bits apart. Copies share one
    fingerprint and are never compared with each other, whatever their number.
    Texts that are null or have no word have fingerprint 0 and are linked like
    any other. Rows without a doc_id are returned too, but never name a group
    unless nothing else is in it. Further columns of ``docs`` are ignored.
    """
    checkpoint_root(docs.sparkSession)
    prints = docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fp")).checkpoint()
    groups = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(groups.select("fp"), radius))
    by_print = groups.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    first = by_print.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = by_print.join(first, "root").select("fp", "component_id")
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, radius: int = 2, shingle_words: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that with the smallest doc_id.

    Columns are as they were. Rows that share a doc_id stay or go together.
    """
    kept = (
        near_duplicates(docs, radius, shingle_words)
        .where(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .select(F.col("doc_id").alias("kept_id"))
        .distinct()
    )
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
