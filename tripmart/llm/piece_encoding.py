"""Encoding texts to SentencePiece BPE ids and back, for whole batches at once.

A text falls into units that no piece reaches across: a run of spaces with the
word behind it, or a line break. The distinct units of a batch lie in one flat
numpy array of symbols. In each round every unit merges its best pair, the
leftmost of equals, and the array closes up, until no unit has a pair left.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SPACE = "▁"
_UNITS = re.compile(f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+")
_NO_PAIR = np.int64(1) << 30
_REMEMBERED_UNITS = 300_000
#: Bytes or ids that are worked on at once, and the length from which a unit is merged on its own.
_AT_ONCE, _LONG_UNIT = 1 << 21, 1 << 10


class PieceCodec:
    """A BPE model with byte fallback and its own merge rounds.

    Symbols are piece ids; a character without a piece is its code point plus
    the number of pieces, until it becomes bytes at the end.
    """

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = library.get_piece_size()
        special = (library.is_control, library.is_unknown, library.is_byte)
        plain = [i for i in range(self.size) if not any(test(i) for test in special)]
        by_text = {library.id_to_piece(i): i for i in plain}
        if any("\n" in t or SPACE in t.lstrip(SPACE) for t in by_text):
            raise ValueError("pieces of this model reach across words")
        self._byte_ids = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self._symbols = np.arange(0x110000, dtype=np.int64) + self.size
        for text, i in by_text.items():
            if len(text) == 1:
                self._symbols[ord(text)] = i

        def symbol(text: str) -> int | None:
            return int(self._symbols[ord(text)]) if len(text) == 1 else by_text.get(text)

        scores = {i: library.get_score(i) for i in plain}
        ranks = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
        pairs = {}
        for text, i in by_text.items():
            for cut in range(1, len(text)):
                left, right = symbol(text[:cut]), symbol(text[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = (ranks[scores[i]], i)
        self._pairs = pairs
        self._keys = np.array(sorted(pairs) + [np.iinfo(np.int64).max], np.int64)
        found = [pairs[k] for k in self._keys[:-1].tolist()] + [(int(_NO_PAIR), 0)]
        self._ranks, self._merged = np.array(found, np.int64).T.copy()
        self._forget()

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = left << 32 | right
        at = np.searchsorted(self._keys, keys)
        hit = self._keys[at] == keys
        return np.where(hit, self._ranks[at], _NO_PAIR), self._merged[at]

    def _merge_rounds(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all units in order, and the unit of each."""
        text = "".join(units)
        symbols = self._symbols[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
        owner = np.repeat(np.arange(len(units)), np.fromiter(map(len, units), np.int64, len(units)))
        ranks, merged = self._ranks_of(symbols, np.r_[symbols[1:], 0])
        ranks[np.r_[owner[1:] != owner[:-1], True]] = _NO_PAIR
        done_symbols, done_owner = [], []
        while symbols.size:
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            best = np.minimum.reduceat(ranks << 32 | np.arange(symbols.size), starts)
            live = best >> 32 < _NO_PAIR
            at = best[live] & 0xFFFFFFFF
            symbols[at] = merged[at]
            stays = np.repeat(live, np.diff(np.r_[starts, symbols.size]))
            done_symbols.append(symbols[~stays])
            done_owner.append(owner[~stays])
            stays[at + 1] = False
            place = np.cumsum(stays) - 1
            at = place[at]
            symbols, owner, ranks, merged = symbols[stays], owner[stays], ranks[stays], merged[stays]
            # Only pairs with a merged symbol have changed: the one it begins and the one it ends.
            changed = np.concatenate([at, at[at > 0] - 1])
            inside = changed + 1 < symbols.size
            follows = np.minimum(changed + 1, symbols.size - 1)
            inside &= owner[follows] == owner[changed]
            new_ranks, new_merged = self._ranks_of(symbols[changed], symbols[follows])
            ranks[changed] = np.where(inside, new_ranks, _NO_PAIR)
            merged[changed] = new_merged
        symbols, owner = np.concatenate(done_symbols), np.concatenate(done_owner)
        order = np.argsort(owner, kind="stable")
        return symbols[order], owner[order]

    def _merge_long(self, unit: str) -> np.ndarray:
        """The same merges for one very long unit, from a heap, as each round would serve it alone."""
        symbols = self._symbols[np.frombuffer(unit.encode("utf-32-le", "surrogatepass"), np.uint32)].tolist()
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        heap: list[tuple[int, int, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < len(symbols) and (pair := self._pairs.get(symbols[i] << 32 | symbols[j])):
                heapq.heappush(heap, (pair[0], i, symbols[i], symbols[j], pair[1]))

        for i in range(len(symbols) - 1):
            offer(i, i + 1)
        while heap:
            _, i, left, right, new = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != left or j >= len(symbols) or symbols[j] != right:
                continue
            symbols[i], symbols[j], after[i] = new, -1, after[j]
            if after[i] < len(symbols):
                before[after[i]] = i
            offer(before[i], i)
            offer(i, after[i])
        return np.array([s for s in symbols if s >= 0], np.int64)

    def _learn(self, units: list[str]) -> None:
        """Add the ids of units that were not known to the pool."""
        long = [u for u in units if len(u) >= _LONG_UNIT]
        short = [u for u in units if len(u) < _LONG_UNIT]
        found, owner = self._merge_rounds(short) if short else (np.empty(0, np.int64), np.empty(0, np.int64))
        apart = [self._merge_long(u) for u in long]
        symbols = np.concatenate([found, *apart])
        owner = np.r_[owner, np.repeat(np.arange(len(short), len(units)), [len(a) for a in apart])].astype(np.int64)
        if (unknown := symbols >= self.size).any():
            raw = [list(chr(c - self.size).encode("utf-8", "replace")) for c in symbols[unknown].tolist()]
            times = np.ones(symbols.size, np.int64)
            times[unknown] = [len(r) for r in raw]
            symbols, owner, unknown = (np.repeat(x, times) for x in (symbols, owner, unknown))
            symbols[unknown] = self._byte_ids[np.concatenate(raw)]
        sizes = np.bincount(owner, minlength=len(units))
        self._places.update(zip(short + long, range(len(self._sizes), len(self._sizes) + len(units))))
        self._starts = np.r_[self._starts, self._pool.size + np.cumsum(sizes) - sizes]
        self._sizes = np.r_[self._sizes, sizes]
        self._pool = np.r_[self._pool, symbols.astype(np.int32)]

    def _forget(self) -> None:
        self._places: dict[str, int] = {}
        self._starts, self._sizes, self._pool = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int32)

    def encode(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where in it each text begins and the last ends.

        No begin and end ids are added; a null or empty text has none.
        """
        units = [_UNITS.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        missing = set().union(*units).difference(self._places)
        if len(self._places) + len(missing) > _REMEMBERED_UNITS:
            self._forget()
            missing = set().union(*units)
        if missing:
            self._learn(list(missing))
        counts = np.fromiter(map(len, units), np.int64, len(units))
        places = np.fromiter(map(self._places.__getitem__, chain.from_iterable(units)), np.int64, int(counts.sum()))
        sizes = self._sizes[places]
        ends = np.r_[0, np.cumsum(sizes)]
        ids = self._pool[np.repeat(self._starts[places] - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[np.r_[0, np.cumsum(counts)]]


class PieceTexts:
    """Texts of a model's ids."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._raw = [library.id_to_piece(i).replace(SPACE, " ").encode() for i in range(library.get_piece_size())]
        for i in range(len(self._raw)):
            if library.is_control(i):
                self._raw[i] = b""
            elif library.is_byte(i):
                self._raw[i] = bytes([int(library.id_to_piece(i)[3:5], 16)])

    def decode(self, ids: Iterable[int]) -> str:
        """Spaces are restored, the one added in front is dropped, and bytes are joined to characters."""
        return b"".join(map(self._raw.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


def _in_parts(batches: Iterator[pa.RecordBatch], name: str, most: int) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Runs of rows whose values in column ``name`` hold about ``most`` characters or ids, with these values."""
    for batch in batches:
        values = batch.column(name)
        size = pc.binary_length(values) if pa.types.is_string(values.type) else pc.list_value_length(values)
        run = np.cumsum(size.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a), values.slice(a, b - a)


def _map(frame: DataFrame, name: str, kind: str, rows: Callable) -> DataFrame:
    """``frame`` with what ``rows`` puts last as column ``name``, replacing any of that name."""
    kept = frame.drop(name)
    schema = T.StructType([*kept.schema.fields, T.StructField(name, T._parse_datatype_string(kind))])
    return frame.mapInArrow(rows, schema)


def _append(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    kept = [c for c in batch.schema.names if c != name]
    return pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), values], [*kept, name])


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the ids of column ``text``, exactly as the model's own library gives them.

    A null text counts as empty and has no ids. ``model`` is the serialised
    model, of a vocabulary's size; it travels with the tasks. Column ``ids``
    comes last and replaces any of that name.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for batch, texts in _in_parts(batches, text, _AT_ONCE):
            values, starts = codec.encode(texts.to_pylist())
            yield _append(batch, ids, pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values)))

    return _map(docs, ids, "array<int>", encode)


def decode_ids(docs: DataFrame, model: bytes, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text of column ``ids``; null and empty arrays give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = PieceTexts(model)
        for batch, arrays in _in_parts(batches, ids, _AT_ONCE):
            found = [texts.decode(a or ()) for a in arrays.to_pylist()]
            yield _append(batch, text, pa.array(found, pa.string()))

    return _map(docs, text, "string", decode)
