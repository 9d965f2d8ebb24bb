"""Ranked search of whole texts, term at a time, with few accumulators.

Documents are indexed once for the words that are asked for. Each task then ranks its part of the
index. It adds up an item's words from the rarest to the most frequent. As soon as the words left
cannot lift a new document to the k best, no more documents are taken up, and the others are only
updated where they hold the words left. Each task returns its k best, and the best of these remain.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructType

from tripmart.session import new_work_dir

_QUERY_BYTES = 1 << 24
_POSTINGS_AT_ONCE = 1 << 22
# ASCII letters and digits and all other characters make words; only A to Z are put in lower case.
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words(text: str | None) -> list[bytes]:
    """The words of a whole text, in UTF-8."""
    return (text or "").encode().translate(_LETTERS).split()


def _index(docs: DataFrame, places: dict[bytes, int], schema: str) -> DataFrame:
    """For each document with a word: how many it has, and which of ``places`` occur in it how often."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = map(words, batch.column("text").to_pylist())
            sizes, owners, found = [], [], []
            for row, text in enumerate(texts):
                sizes.append(len(text))
                held = np.fromiter(map(places.get, text, repeat(-1)), np.int64, len(text))
                found.append(held[held >= 0])
                owners.append(np.full(found[-1].size, row))
            keys = np.concatenate([*owners, np.empty(0, np.int64)]) << 32 | np.concatenate([*found, np.empty(0, np.int64)])
            keys, times = np.unique(keys, return_counts=True)
            starts = pa.array(np.searchsorted(keys >> 32, np.arange(len(sizes) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(starts, pa.array(v, pa.int32())) for v in (keys & 0xFFFFFFFF, times)]
            indexed = pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "times"])
            yield indexed.filter(pa.array(np.array(sizes) > 0))

    return docs.select("doc_id", "text").mapInArrow(index, schema)


class Part:
    """A part of the index: for each word the documents that hold it, and what it adds to their scores."""

    def __init__(self, sizes: np.ndarray, owners: np.ndarray, terms: np.ndarray, times: np.ndarray, documents: int, length: int):
        self.size = sizes.size
        mass = 75 + 25 * sizes * documents // length
        order = np.argsort(terms, kind="stable")
        terms, times, self._owners = terms[order], times[order].astype(np.int64), owners[order]
        self._impacts = 1_000_000_000 * times // (1000 * times + 12 * mass[self._owners])
        held, firsts = np.unique(terms, return_index=True)
        most = np.maximum.reduceat(self._impacts, firsts) if held.size else firsts
        self._slices = dict(zip(held.tolist(), zip(firsts.tolist(), [*firsts[1:].tolist(), terms.size], most.tolist())))

    def best(self, query: list[tuple[int, int]], k: int, floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Documents with their exact scores, the ``k`` best among them, unless they score less than ``floor``.

        ``query`` holds words and the weight of each, from the rarest to the most frequent.
        """
        held = [(weight, *self._slices[term]) for term, weight in query if term in self._slices]
        left = np.cumsum([0, *(weight * most for weight, _, _, most in reversed(held))])[::-1].tolist()
        scores = np.zeros(self.size, np.int64)
        reached = floor
        for at, (weight, first, last, _) in enumerate(held):
            if left[at] < scores.max(initial=0) and self.size > k:
                reached = max(reached, int(np.partition(scores, -k)[-k]))
            if left[at] < reached:
                break
            scores[self._owners[first:last]] += weight * self._impacts[first:last]
        else:
            at = len(held)
        found = np.flatnonzero((scores > 0) & (scores + left[at] >= reached))
        scores = scores[found]
        for weight, first, last, _ in held[at:]:
            owners = self._owners[first:last]
            places = np.minimum(np.searchsorted(owners, found), owners.size - 1)
            scores += np.where(owners[places] == found, weight * self._impacts[first:last][places], 0)
        return found, scores


def _search(index: DataFrame, items: list[tuple[object, list[tuple[int, int]]]], k: int, totals: tuple[int, int], schema: StructType) -> DataFrame:
    """The ``k`` best documents of each task's part of the index for each item."""
    types = to_arrow_schema(schema)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, Part]]:
        held: list[pa.RecordBatch] = []

        def part() -> tuple[np.ndarray, Part]:
            table = pa.Table.from_batches(held).combine_chunks()
            lists = [table[c].combine_chunks() for c in ("terms", "times")]
            owners = np.repeat(np.arange(table.num_rows), np.diff(lists[0].offsets.to_numpy()))
            flat = [c.flatten().to_numpy() for c in lists]
            return table["doc_id"].to_numpy(), Part(table["n"].to_numpy(), owners, *flat, *totals)

        for batch in batches:
            held.append(batch)
            if sum(len(b.column("terms").flatten()) for b in held) >= _POSTINGS_AT_ONCE:
                yield part()
                held.clear()
        if held:
            yield part()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(items)
        for ids, part in parts(batches):
            for i, (_, query) in enumerate(items):
                known, scores = best[i]
                floor = int(scores[-1]) if scores.size == k else 0
                found, more = part.best(query, k, floor)
                known, scores = np.r_[known, ids[found]], np.r_[scores, more]
                first = np.lexsort((known, -scores))[:k]
                best[i] = known[first], scores[first]
        for (item, _), (ids, scores) in zip(items, best):
            yield pa.RecordBatch.from_arrays([pa.array([item] * ids.size, types.field(0).type), pa.array(ids), pa.array(scores)], schema=types)

    return index.mapInArrow(search, schema)


def _blocks(items: DataFrame) -> Iterator[list[tuple[object, Counter[bytes]]]]:
    """Items with the words of each, as many at a time as the driver and the tasks can hold."""
    block, size = [], 0
    for item, text in items.toLocalIterator():
        block.append((item, Counter(words(text))))
        size += len(text)
        if size >= _QUERY_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that score highest for each item, best first.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``; other columns are ignored. Words that
    few documents hold weigh most, and in a short document each occurrence counts for more. With N documents that have a word,
    L words in all of them, n words in the document and df documents that hold the word, all divisions rounded down::

        weight = 1000 * ln((2 * N + 2) / (2 * df + 1))
        score  = sum of weight * (10**9 * times / (1000 * times + 12 * (75 + 25 * n * N / L)))

    A word that an item repeats counts as often. Equal scores are ranked by doc_id. Texts that are null or without a word match
    nothing. Repeated rows of an item count once, and different texts of one item_id together.
    Repeated documents are ranked each; those without a doc_id count as documents but are not ranked.
    """
    spark = docs.sparkSession
    items = items.where("text is not null").select("item_id", "text").distinct()
    items = items.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_list("text")), " ").alias("text"))
    key = docs.select(F.col("doc_id").cast("long")).schema
    schema = StructType([items.schema["item_id"], *key, *StructType().add("score", LongType())])
    found = [spark.createDataFrame([], schema)]
    for block in _blocks(items):
        places = {word: i for i, word in enumerate(sorted(set().union(*(terms for _, terms in block))))}
        folder = new_work_dir(spark, "search-index")
        columns = "doc_id long, n long, terms array<int>, times array<int>"
        _index(docs.withColumn("doc_id", F.col("doc_id").cast("long")), places, columns).write.parquet(folder)
        index = spark.read.schema(columns).parquet(folder)
        documents, length = index.agg(F.count("*"), F.sum("n")).first()
        # No more rows than the block has words.
        holders = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for t, df in holders.items()}
        queries = []
        for item, terms in block:
            held = [(places[w], times) for w, times in terms.items() if places[w] in holders]
            held.sort(key=lambda t: (holders[t[0]], t[0]))
            queries.append((item, [(t, times * weight[t]) for t, times in held]))
        if documents:
            found.append(_search(index.where("doc_id is not null"), queries, k, (documents, length), schema))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
