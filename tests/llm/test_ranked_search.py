"""Ranked search against scores of all documents, on made-up texts."""

import math
import random
import re
from collections import Counter

import pytest

from tripmart.llm import ranked_search as rs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(docs, items, k):
    held = [(i, Counter(words(text)), len(words(text))) for i, text in docs if words(text)]
    number, length = len(held), sum(n for *_, n in held)
    holders = Counter(w for _, terms, _ in held for w in terms)
    out = []
    for item, text in items:
        scores = []
        for i, terms, n in held:
            score = 0
            for w in words(text):
                if terms[w]:
                    weight = math.floor(1000 * math.log((2 * number + 2) / (2 * holders[w] + 1)))
                    score += weight * (10**9 * terms[w] // (1000 * terms[w] + 12 * (75 + 25 * n * number // length)))
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_words():
    text = "Ab-c1 ÄÖ_é\x00中 文\x7fx’y z İ"
    assert [w.decode() for w in rs.words(text)] == words(text)
    assert rs.words(None) == rs.words("") == rs.words("--- \n") == []


@pytest.mark.parametrize("k, postings", [(1, 40), (3, 500), (20, 1 << 22)])
def test_equals_scoring_everything(spark, monkeypatch, k, postings):
    monkeypatch.setattr(rs, "_POSTINGS_AT_ONCE", postings)
    rng = random.Random(k)
    # A few words are in nearly all documents, most in few; the same text comes again under other ids.
    vocabulary = [f"w{int(rng.paretovariate(0.6))}" for _ in range(3000)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(400)]
    docs = list(enumerate([None, "", "?!", "only", *texts, *texts[:50], texts[0] * 200])) + [(None, texts[0])]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 30)))) for i in range(30)]
    items += [(90, "absent"), (91, texts[0]), (92, "W1 w1, w1")]
    given = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame([*items, items[0], (93, None), (94, "")], "item_id long, text string")
    got = rs.search(given, asked, k)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in got.collect()) == plain(docs, items, k)


def test_items_in_blocks(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b"), (2, "b c"), (3, "d")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "a"), ("y", "c"), ("z", "b")], "item_id string, text string")
    whole = sorted(rs.search(docs, items).collect())
    monkeypatch.setattr(rs, "_QUERY_BYTES", 1)
    assert sorted(rs.search(docs, items).collect()) == whole and len(whole) == 4


def test_empty_tables(spark):
    none, docs = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rs.search(none, items).collect() == rs.search(docs, items.limit(0)).collect() == []
