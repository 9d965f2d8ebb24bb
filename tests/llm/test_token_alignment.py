"""Token alignment against a plain search for common ends, on made-up texts."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tripmart.llm import token_alignment as ta


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def odd_texts():
    rng = random.Random(3)
    parts = "the then Äpfel été niño 中文字 😀 ﬁ Σ <|endoftext|> <s> <0x41> 's 12345 --- ▁ \t \r\n \0 ́ é \x85 　".split(" ")
    texts = [None, "", " ", "  x", "a", "a", "\n", "thethethe" * 30]
    return texts + ["".join(p + rng.choice(["", " ", "  ", "\n"]) for p in rng.choices(parts, k=rng.randint(1, 40))) for _ in range(200)]


def plain(files):
    """A function for the tokens and groups of one text, by the libraries themselves and a set of common ends."""
    first, second = Tokenizer.from_str(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    first.encode_special_tokens = True
    tokens = ta.ByteTokens(files[0]).raw, ta.PieceTokens(files[1]).raw

    def of(text):
        if not text:
            return [], [], []
        ids = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        if any(b"".join(raw[i] for i in side) != (" " + text).encode() for raw, side in zip(tokens, ids)):
            return [], [], []
        ends = [np.cumsum([len(raw[i]) for i in side]).tolist() for raw, side in zip(tokens, ids)]
        groups, start = [], [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            stop = [e.index(end) + 1 for e in ends]
            groups.append(tuple(side[a:b] for side, a, b in zip(ids, start, stop)))
            start = stop
        return *ids, groups

    return of


def test_shared_ends():
    rng = np.random.default_rng(5)
    for size in (1, 2, 9, 300, 5000):
        for share in (0.02, 0.5, 0.98):
            both = np.flatnonzero(rng.random(size) < share)
            a, b = (np.union1d(both, np.r_[np.flatnonzero(rng.random(size) < 0.05), size]) for _ in range(2))
            i, j = ta.shared_ends(a, b)
            assert a[i].tolist() == b[j].tolist() == np.intersect1d(a, b).tolist()
    assert [x.size for x in ta.shared_ends(np.empty(0, np.int64), np.empty(0, np.int64))] == [0, 0]


@pytest.mark.parametrize("links", [50, 1 << 21])
def test_whole_results(spark, files, monkeypatch, links):
    monkeypatch.setattr(ta, "_LINKS_A_BLOCK", links)
    texts = odd_texts()
    # Two rows share an id, one has none, and a column has the name of a result.
    rows = [(None if i == 9 else max(i, 1), t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a string").repartition(3)
    of = plain(files)
    aligned = [(i, *of(text)) for i, text, _ in rows]
    links = [[(a[-1], b[-1]) for a, b in groups] for *_, groups in aligned]
    counts = Counter(pair for pairs in links for pair in pairs)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    want = []
    for (i, a, b, groups), pairs in zip(aligned, links):
        text = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
        best = sum(counts[p] == most[p[1]] for p in pairs)
        want.append((i, len(a), len(b), len(groups), digest, len(pairs), best, sum(counts[p] for p in pairs)))
    got = [tuple(r) for r in ta.align_tokens(docs, *files).collect()]
    order = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(got, key=order) == sorted(want, key=order)


def test_no_documents(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ta.align_tokens(docs, *files).collect() == []


def test_a_run_of_spaces_too_long_for_the_quick_splitter(files):
    text = "a" + " " * 1_500_000 + "b"
    ids, sizes = ta.ByteTokens(files[0]).encode([text])
    raw = ta.ByteTokens(files[0]).raw
    assert sizes.tolist() == [ids.size] and b"".join(raw[i] for i in ids).decode() == text
