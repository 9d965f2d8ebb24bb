"""Near duplicates against a comparison of every pair, on made-up texts."""

import random
import re

import numpy as np
import pytest
import xxhash

from tripmart.llm import simhash_dedup as sd
from tripmart.llm.components import connected_components


def plain_fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_roots(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {x: find(x) for x in root}


TEXTS = [None, "", " \t\n", "One", "one two", "A b C", "ÄÖ äö X", "a b c a b c a b c", "x\x1fy z w", "0\x0b1\x0c2 3"]


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint_matches_its_definition(text):
    assert sd.fingerprint(text) == plain_fingerprint(text)


def test_long_text_is_hashed_whole():
    text = "same " * 65_600 + "other " * 70_000
    assert sd.fingerprint(text) != sd.fingerprint("same " * 65_600)
    assert sd.fingerprint(text) == plain_fingerprint(text)


def test_stars_join_what_any_pair_joins():
    rng = random.Random(3)
    prints = {0, 2**64 - 1}
    for _ in range(60):
        p = rng.getrandbits(64)
        for _ in range(rng.randint(1, 9)):
            prints.add(p)
            p ^= 1 << rng.randrange(64)
    prints = np.array(sorted(prints, key=int.bit_count), np.uint64)
    pairs = [(a, b) for a in prints.tolist() for b in prints.tolist() if a < b and (a ^ b).bit_count() <= 2]
    members, roots = sd.linked_stars(prints, 2, tile=7)
    assert plain_roots(zip(members.tolist(), roots.tolist())) == plain_roots(pairs)


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = ["w%d" % i for i in range(400)]
    texts = list(TEXTS)
    for _ in range(40):
        words = rng.choices(vocabulary, k=150)
        for _ in range(rng.randint(1, 5)):
            texts.append(" ".join(words))
            words = [*words[:-1], rng.choice(vocabulary)]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    prints = [plain_fingerprint(t) for t in texts]
    links = [
        (a, b) for a in range(len(texts)) for b in range(a, len(texts)) if (prints[a] ^ prints[b]).bit_count() <= 2
    ]
    want = plain_roots(links)
    got = {r.doc_id: (r.fp % 2**64, r.component_id) for r in sd.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], want[i]) for i in range(len(texts))}
    kept = sd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_full_meeting_place_is_compared_in_parts(spark):
    prints = [(1 << a) | (1 << b) for a in range(8) for b in range(a + 1, 8)] + [0]
    frame = spark.createDataFrame([(p,) for p in prints], "fp long")
    links = [(r.a, r.b) for r in sd.near_links(frame, 2, tile=3).collect()]
    assert set(plain_roots(links).values()) == {0}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert sd.near_duplicates(docs).collect() == []


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    frame = spark.createDataFrame(links, "a long, b long")
    got = {r.node: r.root for r in connected_components(frame).collect()}
    assert got == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 140)}}
