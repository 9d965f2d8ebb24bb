"""Nearest neighbours against brute force."""

import numpy as np

from tripmart.llm import neighbours
from tripmart.llm.neighbours import nearest


def brute_force(rows, k=5):
    ids = np.array([r[0] for r in rows])
    unit = np.array([r[1] for r in rows], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    out = {}
    for i in np.flatnonzero(ids % 50 == 0):
        score = np.round(unit @ unit[i], 12)
        order = [j for j in np.lexsort((ids, -score)) if j != i][:k]
        out[int(ids[i])] = ids[order].tolist()
    return out


def found(frame, **settings):
    out = {}
    for r in nearest(frame, frame.where("vec_id % 50 = 0"), **settings).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append(r.vec_id)
    return out


def test_recall(spark, data_dir):
    frame = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
    want = brute_force([(r.vec_id, r.embedding) for r in frame.collect()])
    got = found(frame)
    assert set(got) == set(want)
    assert sum(len(set(got[q]) & set(want[q])) for q in want) >= 0.9 * 5 * len(want)


def test_ties_and_odd_vectors(spark):
    rows = [(i, [1.0, 2.0, 0.5, 1.0]) for i in range(0, 120)] + [(200 + i, [float(i), 1.0, -1.0, 3.0]) for i in range(20)]
    odd = [(500, None), (501, [0.0] * 4), (502, [1.0, None, 1.0, 1.0]), (503, [float("nan")] * 4), (550, [float("inf")] * 4), (504, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = found(frame)
    assert got[0] == [1, 2, 3, 4, 5] and got[50] == got[100] == [0, 1, 2, 3, 4]
    assert got == brute_force(rows)
    assert found(frame.where("vec_id in (50, 51)")) == {50: [51]}
    assert found(frame.limit(0)) == {} == found(frame.where("vec_id = 501"))


def test_queries_are_ranked_in_bounded_parts(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = [(i * 50, rng.normal(size=4).tolist()) for i in range(300)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    rank = neighbours._rank

    def bounded(asked, held, k):
        assert len(asked) <= 60
        return rank(asked, held, k)

    monkeypatch.setattr(neighbours, "_rank", bounded)
    monkeypatch.setattr(neighbours, "QUERY_PART", 20, raising=False)
    assert found(frame, share=1.0) == brute_force(rows)
