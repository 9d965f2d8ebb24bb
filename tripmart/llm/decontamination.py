"""Documents that hold items of a benchmark.

Windows as long as a benchmark item slide to wherever a document shares five
words in a row with it; a window without any such words cannot be similar. Each
window's SimHash is looked up in an index of item fingerprints by blocks of
bits, which finds every fingerprint within the radius, and what is found is
confirmed by the exact similarity of the weighted word shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.session import new_work_dir

SHINGLE_WORDS = 5
#: Bits by which fingerprints may differ. At a similarity of 0.8 they differ in 10 of 64 on average,
#: and in over 20 in about one of ten thousand cases.
RADIUS = 20


def _words(text: Column) -> Column:
    """Words in lower case, without marks."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0)


def _shingles(frame: DataFrame, words: str, *keep: str) -> DataFrame:
    """``keep``, ``pos`` from 0 and hash ``h`` of each run of five words in array ``words``."""
    runs = [F.slice(words, i + 1, F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(0))).alias(f"w{i}") for i in range(SHINGLE_WORDS)]
    return frame.select(*keep, F.posexplode(F.arrays_zip(*runs)).alias("pos", "run")).select(
        *keep, "pos", F.xxhash64(*[f"run.w{i}" for i in range(SHINGLE_WORDS)]).alias("h")
    )


def _fingerprints(shingles: DataFrame, *key: str) -> DataFrame:
    """``key, fp, length``: bit by bit what most of a text's shingles have, and their number."""
    # One expression for all bits: a column for each would make plans that take much of the driver's memory.
    def add_bit(fp: Column, bit: Column) -> Column:
        ones = F.size(F.filter("hashes", lambda h: F.getbit(h, bit) == 1))
        return F.when(ones * 2 > F.size("hashes"), fp.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))).otherwise(fp)

    fp = F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), add_bit)
    return shingles.groupBy(*key).agg(F.collect_list("h").alias("hashes")).select(*key, fp.alias("fp"), F.size("hashes").alias("length"))


def _blocks(fp: Column) -> Column:
    """Each of ``RADIUS + 1`` blocks of bits with its place; fingerprints within the radius share one."""
    edges = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.array(
        *[F.shiftrightunsigned(fp, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) + F.lit(i << 8) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
    )


def _key(docs: DataFrame) -> Column:
    """Names a document, also one without a doc_id."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def _held_items(docs: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    """``key, doc_id, item_id, similarity`` for each window that is similar to an item."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "contamination")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        """Written once, so that joins know its size and lost executors cost little."""
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    items = items.select("item_id", _words(F.col("text")).alias("words")).withColumn("size", F.size("words"))
    items = stored(items.where(F.col("size") >= SHINGLE_WORDS), "items")
    item_shingles = stored(_shingles(items, "words", "item_id", "size"), "item-shingles")

    # Where a document shares words with an item, and where the item would then begin.
    sought = item_shingles.select("h", "size", F.col("pos").alias("item_pos")).distinct()
    split = docs.select(_key(docs).alias("key"), "doc_id", _words(F.col("text")).alias("words"))
    starts = _shingles(split, "words", "key").join(sought, "h").select(
        "key", "size", (F.col("pos") - F.col("item_pos")).alias("start")
    )
    starts = starts.distinct().groupBy("key").agg(F.collect_list(F.struct("size", "start")).alias("starts"))
    starts = stored(starts, "starts")
    zero = F.lit(0)
    window = lambda s: F.struct(
        s["size"].alias("size"),
        F.slice("words", F.greatest(s["start"], zero) + 1, s["size"] + F.least(s["start"], zero)).alias("words"),
    )
    cut = split.join(starts, "key").select("key", "doc_id", F.explode(F.transform("starts", window)).alias("w"))
    windows = stored(cut.select("key", "doc_id", F.xxhash64("w.size", "w.words").alias("window"), "w.size", "w.words"), "windows")
    distinct = windows.dropDuplicates(["window"])
    shingles = stored(_shingles(distinct, "words", "window", "size"), "window-shingles")

    index = _fingerprints(item_shingles, "item_id", "size")
    index = index.select("item_id", "size", F.col("fp").alias("item_fp"), F.explode(_blocks(F.col("fp"))).alias("block"))
    probes = _fingerprints(shingles, "window", "size")
    probes = probes.select("window", "size", "length", "fp", F.explode(_blocks(F.col("fp"))).alias("block"))
    near = probes.join(index, ["size", "block"]).where(F.bit_count(F.col("fp").bitwiseXOR(F.col("item_fp"))) <= RADIUS)
    near = near.select("window", "item_id", "length", (F.col("size") - SHINGLE_WORDS + 1).alias("item_length")).distinct()

    weights = shingles.groupBy("window", "h").agg(F.count("*").alias("n"))
    item_weights = item_shingles.groupBy("item_id", "h").agg(F.count("*").alias("item_n"))
    found = near.join(weights, "window").join(item_weights, ["item_id", "h"]).groupBy("window", "item_id", "length", "item_length")
    found = found.agg(F.sum(F.least("n", "item_n")).alias("shared"))
    found = found.withColumn("similarity", F.col("shared") / (F.col("length") + F.col("item_length") - F.col("shared")))
    found = found.where(F.col("similarity") >= similarity).select("window", "item_id", "similarity")
    return windows.select("key", "doc_id", "window").join(found, "window").select("key", "doc_id", "item_id", "similarity")


def find_contamination(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id, item_id, similarity`` for each item that a document holds.

    ``items`` has ``item_id, text``. Similarity is the weighted Jaccard of five-word shingles, that is
    shared shingles over all shingles, repeats counted, of the item and the best window where
    it would lie if words that both share were in place; windows end where the text does. Case and marks don't count. Texts of fewer than five words, null ones among
    them, neither hold nor are an item. Each distinct window is fingerprinted and compared once,
    however many documents hold it. Documents without a doc_id share one row for each item. Other columns are ignored.
    """
    held = _held_items(docs, items, similarity)
    return held.groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))


def drop_contaminated(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` without those that hold an item of the benchmark; columns as they were."""
    found = _held_items(docs, items, similarity).select(F.col("key").alias("held")).distinct()
    return docs.join(found, _key(docs) == found["held"], "left_anti")
