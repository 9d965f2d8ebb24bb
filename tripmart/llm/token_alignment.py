"""Aligning the tokens of two tokenizers, and how often each pair of tokens meets in a corpus.

Both tokenizers cut the same bytes, so their tokens match up wherever two of them end at one
byte. Mostly one token meets one: the arrays of ends then agree at a fixed shift between their
indices, and whole stretches are skipped by comparing twice as many ends each time. Where they
differ, the next common end is searched step by step, and the shift is updated.

Pair counts are kept for blocks of documents first. Only what is distinct in a block is shuffled, and
the corpus-wide counts come back to the block, not to each document.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmart.llm.piece_encoding import SPACE
from tripmart.session import new_work_dir

#: How byte-level BPE splits a text before merging: contractions, words, numbers, signs and spaces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_TEXT_AT_ONCE = 1 << 21
_LINKS_A_BLOCK = 1 << 21
_PROBE = 8


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if it is visible, else one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _joined(found: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([np.empty(0, np.int64), *found]).astype(np.int64), np.fromiter(map(len, found), np.int64, len(found))


class ByteTokens:
    """A byte-level BPE tokenizer, from its JSON definition; special strings in a text are plain text."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        special = {t["content"] for t in parts["added_tokens"]}
        letters = _byte_letters()
        vocabulary = {t: i for t, i in parts["model"]["vocab"].items() if t not in special}
        merges = [m.split(" ") if isinstance(m, str) else m for m in parts["model"]["merges"]]
        made = [vocabulary[a + b] for a, b in merges]
        if made != sorted(made):
            raise ValueError("the ids of this vocabulary are not in the order of its merges")
        ranks = {bytes(letters[c] for c in t): i for t, i in vocabulary.items()}
        self._encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._library.encode_special_tokens = True
        self.raw = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.raw[i] = token

    def _ids(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:  # a run of a million spaces is too long for the quick splitter
            return np.array(self._library.encode(text, add_special_tokens=False).ids, np.int64)

    def encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of each."""
        return _joined([self._ids(t) for t in texts])


class PieceTokens:
    """A SentencePiece BPE model, which adds the space before a text by itself."""

    def __init__(self, model: bytes):
        self._library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = enumerate(self._library.id_to_piece(list(range(self._library.get_piece_size()))))
        self.raw = [bytes([int(p[3:5], 16)]) if self._library.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in pieces]

    def encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        return _joined([np.array(ids, np.int64) for ids in self._library.encode(list(texts), num_threads=1)])


def shared_ends(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where two ascending arrays of ends, whose last values are equal, hold the same value: indices in each."""
    a, b = left.tolist(), right.tolist()
    left_bytes, right_bytes = (ends.astype("<u4").tobytes() for ends in (left, right))
    firsts, shifts, lengths = [], [], []
    i, shift, size = 0, 0, len(a)
    while i < size:
        start, width = i, _PROBE
        while i < size:
            at, other = 4 * i, 4 * (i + shift)
            differs = int.from_bytes(left_bytes[at : at + 4 * width], "little") ^ int.from_bytes(right_bytes[other : other + 4 * width], "little")
            if differs:
                # The lowest bit that differs lies in the first end that does.
                i += (differs & -differs).bit_length() - 1 >> 5
                break
            i = min(size, i + width)
            width *= 2
        if i > start:
            firsts.append(start)
            shifts.append(shift)
            lengths.append(i - start)
        if i < size:
            j = i + shift
            x, y = a[i], b[j]
            while x != y:
                if x < y:
                    i += 1
                    x = a[i]
                else:
                    j += 1
                    y = b[j]
            shift = j - i
    lengths = np.array(lengths, np.int64)
    inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    found = np.repeat(np.array(firsts, np.int64), lengths) + inside
    return found, found + np.repeat(np.array(shifts, np.int64), lengths)


@dataclass(frozen=True)
class Alignment:
    """Tokens of a batch of texts and the groups they form; texts without tokens have none of either."""

    left: np.ndarray
    right: np.ndarray
    #: Tokens and groups of each text.
    left_sizes: np.ndarray
    right_sizes: np.ndarray
    groups: np.ndarray
    #: The last token of each group, as places in ``left`` and ``right``.
    left_ends: np.ndarray
    right_ends: np.ndarray


class Aligner:
    """Aligns the tokens that two tokenizers make of the same texts."""

    def __init__(self, byte_definition: str, piece_model: bytes):
        self._left, self._right = ByteTokens(byte_definition), PieceTokens(piece_model)
        self._raw = [pa.array(t.raw, pa.large_binary()) for t in (self._left, self._right)]
        self._lengths = [np.array([len(b) for b in t.raw]) for t in (self._left, self._right)]
        # Each id as text, followed by the sign that can come after it.
        self._names = [
            pa.array([f"{i}{sign}" for sign in signs for i in range(len(t.raw))], pa.large_string())
            for t, signs in ((self._left, ",|"), (self._right, ",;"))
        ]

    def _same_bytes(self, side: int, ids: np.ndarray, sizes: np.ndarray, texts: list[bytes]) -> np.ndarray:
        """Whether the tokens of each text spell it."""
        joined = memoryview(self._raw[side].take(pa.array(ids)).buffers()[2] or b"").cast("B")
        starts = np.r_[0, np.cumsum(self._lengths[side][ids])][np.r_[0, np.cumsum(sizes)]].tolist()
        return np.array([joined[a:b].tobytes() == t for a, b, t in zip(starts, starts[1:], texts)], bool)

    def align(self, texts: list[str | None]) -> Alignment:
        """Null and empty texts, and those that a tokenizer does not give back byte by byte, have no tokens."""
        spaced = [" " + t if t else "" for t in texts]
        raw = [t.encode() for t in spaced]
        sides = []
        usable = np.ones(len(texts), bool)
        for side, (tokens, given) in enumerate(((self._left, spaced), (self._right, [t or "" for t in texts]))):
            ids, sizes = tokens.encode(given)
            usable &= self._same_bytes(side, ids, sizes, raw)
            sides.append((ids, sizes))
        (left, left_sizes), (right, right_sizes) = [(i[np.repeat(usable, n)], n * usable) for i, n in sides]
        # All texts follow each other, and both tokenizers end a token where a text ends.
        ends = [np.cumsum(lengths[ids]) for lengths, ids in zip(self._lengths, (left, right))]
        left_ends, right_ends = shared_ends(*ends)
        upto = np.searchsorted(left_ends, np.cumsum(left_sizes))
        return Alignment(left, right, left_sizes, right_sizes, np.diff(upto, prepend=0), left_ends, right_ends)

    def digests(self, found: Alignment) -> list[str]:
        """SHA-256 of each text's groups, written ``a1,a2|b1;a3|b2,b3``; empty for a text without tokens."""
        places, codes = [], []
        before = np.zeros(found.left_ends.size, np.int64)
        ends = [found.left_ends, found.right_ends]
        for side, ids in enumerate((found.left, found.right)):
            size = np.diff(ends[side], prepend=-1)
            # A group's tokens come behind all tokens of earlier groups, those of the second tokenizer last.
            other = np.r_[0, ends[1 - side] + 1]
            before = other[:-1] if side == 0 else other[1:]
            last = np.zeros(ids.size, np.int64)
            last[ends[side]] = 1
            places.append(np.arange(ids.size) + np.repeat(before, size))
            codes.append(ids + last * len(self._lengths[side]))
        names = pa.chunked_array([pa.concat_arrays(self._names)])
        flat = np.empty(found.left.size + found.right.size, np.int64)
        flat[places[0]], flat[places[1]] = codes[0], codes[1] + len(self._names[0])
        written = pa.concat_arrays(names.take(pa.array(flat)).chunks)
        spread = np.frombuffer(written.buffers()[1], np.int64)[written.offset :]
        text = memoryview(written.buffers()[2] or b"")
        cuts = spread[np.r_[0, np.cumsum(found.left_sizes + found.right_sizes)]].tolist()
        return [hashlib.sha256(text[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(cuts, cuts[1:])]


_ALIGNED = "n_a long, n_b long, n_groups long, groups_sha256 string"
_BLOCKS = "kind string, block long, pairs array<long>, counts array<int>, links array<int>, " + _ALIGNED


def _lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(values, kind))


def _block(number: int, ids: list[pa.Array], parts: list[tuple[Alignment, list[str]]]) -> Iterator[pa.RecordBatch]:
    """A row for each document of a block, and one with the block's distinct pairs of ids and their counts.

    Documents name their links by place in the block's pairs.
    """
    joined = lambda name: np.concatenate([getattr(found, name) for found, _ in parts])
    pairs = np.concatenate([f.left[f.left_ends] << 32 | f.right[f.right_ends] for f, _ in parts])
    groups = joined("groups")
    places, distinct = pd.factorize(pairs)
    counts = np.bincount(places, minlength=distinct.size)
    documents = {
        "kind": ["document"] * groups.size,
        "block": [number] * groups.size,
        "links": _lists(places, groups, pa.int32()),
        "n_a": joined("left_sizes"),
        "n_b": joined("right_sizes"),
        "n_groups": groups,
        "groups_sha256": [d for _, digests in parts for d in digests],
        "doc_id": pa.concat_arrays(ids),
    }
    totals = {
        "kind": ["totals"],
        "block": [number],
        "pairs": _lists(distinct, np.array([distinct.size]), pa.int64()),
        "counts": _lists(counts, np.array([counts.size]), pa.int32()),
    }
    schema = pa.schema(
        [
            ("kind", pa.string()),
            ("block", pa.int64()),
            ("pairs", pa.list_(pa.int64())),
            ("counts", pa.list_(pa.int32())),
            ("links", pa.list_(pa.int32())),
            ("n_a", pa.int64()),
            ("n_b", pa.int64()),
            ("n_groups", pa.int64()),
            ("groups_sha256", pa.string()),
            ("doc_id", ids[0].type),
        ]
    )
    for columns in (documents, totals):
        rows = len(columns["kind"])
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in schema], schema=schema
        )


def _judge(documents: pa.Table, pairs: pa.Table) -> pa.Table:
    """Each document's links, by how often the corpus holds their pairs."""
    size = pc.max(pairs["place"]).as_py()
    count, best = np.zeros((2, 0 if size is None else size + 1), np.int64)
    place = pairs["place"].to_numpy()
    count[place], best[place] = pairs["count"].to_numpy(), pairs["best"].to_numpy()
    links = documents["links"].to_numpy()
    found = documents.drop_columns(["block", "links"])
    found = found.append_column("n_links", pa.array([a.size for a in links], pa.int64()))
    found = found.append_column("n_best", pa.array([int(best[a].sum()) for a in links], pa.int64()))
    return found.append_column("count_sum", pa.array([int(count[a].sum()) for a in links], pa.int64()))


def align_tokens(docs: DataFrame, byte_definition: str, piece_model: bytes) -> DataFrame:
    """How the tokens of two tokenizers match in each whole text, and how usual its pairs are in ``docs``.

    ``byte_definition`` is the JSON of a byte-level BPE tokenizer, which gets each text with a space before
    it, and ``piece_model`` a SentencePiece BPE model, which adds that space. Returns a row for each document:

    * ``doc_id``, ``n_a``, ``n_b``: its tokens by the one and the other;
    * ``n_groups``: parts of the text that both cut out; ``groups_sha256``: digest of their ids;
    * ``n_links``: pairs of tokens that end together, of which ``n_best`` are such that no other partner
      of the second id is linked with it more often in all texts;
    * ``count_sum``: how often all texts hold the pairs of these links, added up.

    Null and empty texts, and texts that a tokenizer does not give back byte by byte, have no tokens and
    zeros. Repeated rows and rows without a doc_id are documents of their own. Other columns are ignored.
    """
    spark = docs.sparkSession
    key = docs.select("doc_id").schema[0].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_definition, piece_model)
        number, size = TaskContext.get().partitionId() << 32, 0
        ids: list[pa.Array] = []
        parts: list[tuple[Alignment, list[str]]] = []
        for batch in batches:
            lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
            run = np.cumsum(lengths, dtype=np.int64) // _TEXT_AT_ONCE
            cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                found = aligner.align(batch.column("text").slice(a, b - a).to_pylist())
                parts.append((found, aligner.digests(found)))
                ids.append(batch.column("doc_id").slice(a, b - a))
                size += found.left_ends.size
                if size >= _LINKS_A_BLOCK:
                    yield from _block(number, ids, parts)
                    number, size, ids, parts = number + 1, 0, [], []
        if ids:
            yield from _block(number, ids, parts)

    folder, schema = new_work_dir(spark, "aligned-tokens"), f"{_BLOCKS}, doc_id {key}"
    docs.select("doc_id", "text").mapInArrow(blocks, schema).write.partitionBy("kind").parquet(folder)
    stored = lambda kind: spark.read.schema(schema).parquet(folder).where(F.col("kind") == kind)
    pairs = F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "p")
    held = stored("totals").select("block", pairs).select("block", "place", "p.pairs", "p.counts")
    counted = held.groupBy("pairs").agg(F.sum("counts").alias("count"))
    # An id has at most as many partners as the other vocabulary has ids.
    partners = Window.partitionBy(F.col("pairs").bitwiseAND(0xFFFFFFFF))
    counted = counted.withColumn("best", (F.col("count") == F.max("count").over(partners)).cast("long"))
    known = held.join(counted, "pairs").select("block", "place", "count", "best")
    documents = stored("document").select("block", "links", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256")
    judged = documents.groupBy("block").cogroup(known.groupBy("block"))
    return judged.applyInArrow(_judge, f"doc_id {key}, {_ALIGNED}, n_links long, n_best long, count_sum long")
