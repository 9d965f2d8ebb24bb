"""Benchmark items in documents against a search through every window, on made-up words."""

import random
from collections import Counter

from tripmart.llm.decontamination import _fingerprints, drop_contaminated, find_contamination


def shingles(words):
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def plain(docs, items):
    out = {}
    for d, text in docs:
        words = (text or "").lower().split()
        for i, item in items:
            sought = (item or "").lower().split()
            if len(sought) < 5:
                continue
            ours, theirs = ([w[k : k + 5] for k in range(len(w) - 4)] for w in (words, sought))
            for start in {p - q for p, x in enumerate(ours) for q, y in enumerate(theirs) if x == y}:
                window = shingles(words[max(start, 0) : start + len(sought)])
                shared = (window & shingles(sought)).total()
                value = shared / (window.total() + len(sought) - 4 - shared)
                if value >= 0.8:
                    out[d, i] = max(value, out.get((d, i), 0))
    return out


def test_every_window(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}é" for i in range(60)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(5, 60)))) for i in range(25)]
    items += [(90, None), (91, ""), (92, "w1é w2é"), (93, "Ha " * 30), (94, items[0][1])]
    docs = [(0, None), (1, ""), (2, "ha " * 26), (3, "ha " * 200), (4, items[3][1].upper())]
    for d in range(5, 150):
        words = rng.choices(vocabulary, k=rng.randint(0, 80))
        for _ in range(rng.randint(0, 2)):
            held = items[rng.randrange(25)][1].split()
            for _ in range(rng.randint(0, 2)):
                held[rng.choice([0, -1, rng.randrange(len(held))])] = "changed"
            at = rng.randint(0, len(words))
            words[at:at] = held
        docs.append((d, " ".join(words)))
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): round(r.similarity, 9) for r in find_contamination(frame, bench).collect()}
    want = plain(docs, items)
    assert len(want) > 60
    assert got == {k: round(v, 9) for k, v in want.items()}
    kept = drop_contaminated(frame, bench)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, _ in docs} - {d for d, _ in want}
    assert find_contamination(frame.limit(0), bench).collect() == []
    assert find_contamination(frame, bench.limit(0)).collect() == []


def test_documents_without_an_id(spark):
    item = "one two three four five six seven"
    docs = spark.createDataFrame([(None, f"so {item} it goes"), (None, "nothing of the kind is in this text"), (1, item)], "doc_id long, text string")
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_contamination(docs, bench).collect()} == {(None, 7), (1, 7)}
    assert [r.text for r in drop_contaminated(docs, bench).collect()] == ["nothing of the kind is in this text"]


def test_fingerprints_have_small_plans(spark):
    rng = random.Random(3)
    hashes = {key: [rng.getrandbits(64) - (1 << 63) for _ in range(key)] for key in range(1, 9)}
    rows = spark.createDataFrame([(key, h) for key, hs in hashes.items() for h in hs], "key int, h long")
    found = _fingerprints(rows, "key")
    for key, fp, length in found.collect():
        assert length == key
        assert fp % (1 << 64) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes[key]) > key)
    assert len(found._jdf.queryExecution().optimizedPlan().toString()) < 2000
