"""Winnowing against its definition, on made-up texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripmart.llm import fingerprints as fp


def plain(text, gram, window):
    """Positions kept by the definition: each window's smallest hash, the rightmost of equals."""
    letters = [(i, c.lower() if c.isascii() else c) for i, c in enumerate(text) if ord(c) > 32]
    if not letters:
        return {}
    gram = min(gram, len(letters))
    runs = ["".join(c for _, c in letters[i : i + gram]) for i in range(len(letters) - gram + 1)]
    hashes = [int(fp._gram_hashes(np.array([ord(c) for c in run], np.uint32), gram)[0]) for run in runs]
    kept = {}
    for start in range(max(1, len(runs) - window + 1)):
        place = min(range(start, min(start + window, len(runs))), key=lambda i: (hashes[i], -i))
        kept[letters[place][0]] = hashes[place]
    return kept


@pytest.mark.parametrize("at_once", [7, 1 << 20])
def test_kept_hashes_follow_the_definition(monkeypatch, at_once):
    monkeypatch.setattr(fp, "_AT_ONCE", at_once)
    rng = random.Random(2)
    for size in (0, 1, 3, 5, 8, 30, 200):
        for letters in ("a", "aB ", "aé中😀\n xyzABC"):
            text = "".join(rng.choices(letters, k=size))
            for gram, window in ((1, 1), (3, 4), (5, 9)):
                hashes, positions = fp.winnow(text, gram, window)
                assert dict(zip(positions.tolist(), hashes.tolist())) == plain(text, gram, window), (text, gram, window)


def test_shared_passages_are_found():
    rng = random.Random(4)
    some = lambda n: "".join(rng.choices("abcdefghij", k=n))
    for _ in range(50):
        passage = some(fp.GRAM + fp.WINDOW - 1)
        a, b = some(rng.randint(0, 300)) + passage + some(90), some(rng.randint(0, 300)) + passage
        (left, at), (right, other) = fp.winnow(a), fp.winnow(b)
        shared = set(left.tolist()) & set(right.tolist())
        assert shared
        places = [at[left.tolist().index(h)] - a.index(passage) == other[right.tolist().index(h)] - b.index(passage) for h in shared]
        assert any(places)


def test_columns(spark):
    text = "A passage that is long enough to have more than one kept hash in its fingerprint, unlike shorter ones. " * 3
    rows = [(1, text), (2, text), (3, text.upper().replace(" ", "\n ")), (4, text[: len(text) // 2]), (5, None), (6, ""), (7, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("p", fp.fingerprint_column(F.col("text")))
    first = docs.where("doc_id = 1").select(F.col("p").alias("q"))
    near = docs.join(F.broadcast(first)).select("doc_id", fp.likeness(F.col("p"), F.col("q")).alias("near"), fp.written(F.col("p")).alias("w"))
    found = {r.doc_id: r for r in near.collect()}
    assert found[1].w == found[2].w and found[5].w == found[6].w == ";"
    assert [found[i].near for i in (1, 2, 3, 5, 6, 7)] == [1, 1, 1, 0, 0, 0]
    assert 0.3 < found[4].near <= 1
    none = docs.where("doc_id = 5").select(fp.likeness(F.col("p"), F.col("p")))
    assert none.first()[0] == 1
    assert docs.limit(0).collect() == []
