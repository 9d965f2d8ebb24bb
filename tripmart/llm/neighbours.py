"""Approximate nearest neighbours by cosine with an inverted multi-index.

Vectors are scaled to length one and cut in halves, each with its own codebook. A
pair of codes is a cell. A query visits cells by the summed distance of
its halves to the codes, nearest first, until they hold enough rows, and all
rows found are ranked by the exact cosine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows with one code of the first half that are ranked in one task, about.
PART = 8192
#: Queries that are ranked in one task, about. Each further part of them takes a copy of all rows.
QUERY_PART = 32_768


def _scaled(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.abs(vectors).max(axis=1, keepdims=True)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = _scaled(vectors)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def _distances(points: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return (points**2).sum(axis=1)[:, None] - 2 * points @ codes.T + (codes**2).sum(axis=1)


def _codebook(points: np.ndarray, codes: int, rounds: int = 15) -> np.ndarray:
    """Centroids by k-means, starting from evenly spaced points."""
    book = points[np.linspace(0, len(points) - 1, min(codes, len(points))).astype(int)]
    for _ in range(rounds):
        nearest = _distances(points, book).argmin(axis=1)
        for code in np.unique(nearest):
            book[code] = points[nearest == code].mean(axis=0)
    return book


def nearest_cells(first: np.ndarray, second: np.ndarray, sizes: dict[int, int], enough: int) -> list[int]:
    """Cells by summed distance until they hold ``enough`` rows.

    ``first`` and ``second`` are a query's distances to the codes of each half. A
    heap holds the next pairs; taking one offers the next code of either half.
    """
    a, b = first.argsort(kind="stable"), second.argsort(kind="stable")
    heap, offered, cells, rows = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}, [], 0
    while heap and rows < enough:
        _, i, j = heapq.heappop(heap)
        cell = int(a[i]) * len(second) + int(b[j])
        if cell in sizes:
            cells.append(cell)
            rows += sizes[cell]
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in offered:
                offered.add((x, y))
                heapq.heappush(heap, (first[a[x]] + second[b[y]], x, y))
    return cells


def _rank(asked: pd.DataFrame, held: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` best rows in the cells that each query visits, by exact cosine and then id."""
    held = held.sort_values("vec_id")
    ids, vectors, codes = held["vec_id"].to_numpy(), _scaled(np.stack(held["embedding"])), held["code"].to_numpy()
    norms = np.sqrt((vectors**2).sum(axis=1))
    for query_id, query, visited in zip(asked["vec_id"], _scaled(np.stack(asked["embedding"])), asked["codes"]):
        norm = np.sqrt((query**2).sum())
        chosen = np.flatnonzero(np.isin(codes, visited) & (ids != query_id))
        rough = vectors[chosen] @ query / (norms[chosen] * norm)
        if len(chosen) > k:
            chosen = chosen[rough >= np.partition(rough, -k)[-k] - 1e-9]
        # Row by row, so that equal vectors get equal scores wherever they stand.
        score = (vectors[chosen] * query).sum(axis=1) / (norms[chosen] * norm)
        best = np.lexsort((ids[chosen], -score))[:k]
        yield pd.DataFrame({"query_id": query_id, "vec_id": ids[chosen][best], "score": score[best]})


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, codes: int = 64, share: float = 0.4, sample: int = 20_000
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows found for each query, itself excepted.

    Both tables have ``vec_id, embedding``. Vectors that are null, zero, of an unusual length or hold a
    null or non-finite component take no part. ``sample`` bounds the rows that the codebooks
    of ``codes`` centroids are fitted on; every row is indexed. A query visits cells with ``share`` of all
    rows: vectors without clear clusters need much of the table for a recall of 0.9, clustered ones little. Of equal vectors only the first
    ``k + 1`` ids can be an answer, so no more of them are compared. Ties go to the smaller id.
    """

    def usable(frame: DataFrame) -> DataFrame:
        parts = F.transform("embedding", lambda x: x.cast("double"))
        frame = frame.select("vec_id", parts.alias("embedding")).where("vec_id is not null")
        finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        return frame.where(finite & F.exists("embedding", lambda x: x != 0))

    rows = usable(vectors)
    total, width = rows.agg(F.count("*"), F.mode(F.size("embedding"))).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if not total:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("embedding") == width)
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    rows = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    drawn = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(min(1.0, sample / total) * (1 << 30))
    fitted = rows.where(drawn).limit(2 * sample).toPandas().sort_values("vec_id")["embedding"]
    half = width // 2
    points = _unit(np.stack(fitted if len(fitted) else rows.limit(1).toPandas()["embedding"]))
    books = _codebook(points[:, :half], codes), _codebook(points[:, half:], codes)

    def both(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        units = _unit(np.stack(frame["embedding"]))
        return _distances(units[:, :half], books[0]), _distances(units[:, half:], books[1])

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                first, second = both(frame)
                yield frame.assign(first=first.argmin(axis=1), code=second.argmin(axis=1))

    indexed = rows.mapInPandas(assign, "vec_id long, embedding array<double>, first long, code long")
    width_2 = len(books[1])
    sizes = {r["first"] * width_2 + r["code"]: r["count"] for r in indexed.groupBy("first", "code").count().collect()}
    enough = int(np.ceil(share * sum(sizes.values()))) + k
    in_first = np.bincount([c // width_2 for c in sizes], weights=list(sizes.values()), minlength=codes)
    parts = np.maximum(1, np.ceil(in_first / PART)).astype(int).tolist()

    asked = usable(queries).where(F.size("embedding") == width)
    query_parts = max(1, -(-asked.count() // QUERY_PART))

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row for each first code and part that a query visits, with the second codes, in frames of bounded size."""
        columns = ["vec_id", "embedding", "first", "part", "codes"]
        for frame in frames:
            out = []
            for vec_id, vector, first, second in zip(frame["vec_id"], frame["embedding"], *(both(frame) if len(frame) else ((), ()))):
                cells = np.sort(nearest_cells(first, second, sizes, enough))
                for own in np.split(cells, np.flatnonzero(np.diff(cells // width_2)) + 1):
                    code = int(own[0]) // width_2
                    for p in range(parts[code]):
                        out.append((vec_id, vector, code, p, own % width_2))
                        if len(out) >= QUERY_PART:
                            yield pd.DataFrame(out, columns=columns)
                            out = []
            yield pd.DataFrame(out, columns=columns)

    def rank(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return pd.concat([none, *_rank(asked, held, k)]) if len(asked) and len(held) else none

    asked = asked.mapInPandas(visit, "vec_id long, embedding array<double>, first long, part long, codes array<long>")
    part = F.pmod("vec_id", F.element_at(F.array(*map(F.lit, parts)), F.col("first").cast("int") + 1).cast("long"))
    # By a hash, since the ids asked for can be multiples of some number.
    asked = asked.withColumn("query_part", F.pmod(F.xxhash64("vec_id"), F.lit(query_parts)).cast("int"))
    held = indexed.withColumn("part", part).withColumn("query_part", F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1))))
    group = ["first", "part", "query_part"]
    found = asked.groupBy(*group).cogroup(held.groupBy(*group))
    found = found.applyInPandas(rank, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
