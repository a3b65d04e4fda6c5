"""Exact top-k search by inner product as a Voronoi join.

With one more component that brings every data vector to the same length, and 0 there in a
query, the largest inner product is the smallest distance.  Queries and data are grouped by
the pivot they lie closest to.  Small summaries of the groups bound how far the k-th
neighbour of any query of a group can be, and so which data vectors a group of queries can
need; only those are sent to it.  Each task then scores a block of queries against a slice
of data, and the best of all slices are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyline.llm.storage import stored

#: Rows of each side that one task compares.
QUERIES_PER_BLOCK = 4096
DATA_PER_SLICE = 16384
#: Relative room for rounding in the bounds; scores themselves are exact.
_ROOM = 1e-9
_SCORES_AT_ONCE = 1 << 22


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.int64) if len(vectors) else np.zeros((0, 1), np.int64)


def _lifted(x: np.ndarray, radius2: float) -> np.ndarray:
    x = x.astype(float)
    return np.column_stack([x, np.sqrt(np.maximum(radius2 - (x**2).sum(axis=1), 0))])


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (x**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * x @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _assigned(pivots: np.ndarray, radius2: float, lift: bool):
    """Adds each row's closest pivot and its distance."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                x = _matrix(frame["vector"])
                far = _distances(_lifted(x, radius2) if lift else np.column_stack([x, np.zeros(len(x))]).astype(float), pivots)
                cell = far.argmin(axis=1)
                yield frame.assign(cell=cell.astype(np.int32), distance=far[np.arange(len(x)), cell])

    return run


def needed_cells(between: np.ndarray, reach: np.ndarray, nearest: list[tuple[int, float]], k: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """For each query cell i and data cell j, the least and greatest distance from pivot j that i can need.

    ``between`` holds the pivots' distances, ``reach`` how far each query cell extends and
    ``nearest`` (cell, distance) of data vectors close to their pivots.
    """
    cells, far = np.array([c for c, _ in nearest], int), np.array([d for _, d in nearest])
    low, high = np.zeros_like(between), np.full_like(between, np.inf)
    for i, extent in enumerate(reach):
        upper = np.sort(extent + between[i, cells] + far)  # at least k data vectors are within this of any query
        bound = (upper[k - 1] if len(upper) >= k else np.inf) + scale * _ROOM
        low[i], high[i] = between[i] - extent - bound, between[i] + extent + bound
    return low, high


def _best(k: int):
    """Scores of a block of queries against a slice of data; the k best of each query."""

    def run(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(data):
            data = data.sort_values("id", kind="stable", ignore_index=True)
            q, x, ids = _matrix(queries["vector"]), _matrix(data["vector"]), data["id"].to_numpy()
            largest = float(np.abs(q).max()) * float(np.abs(x).max()) * q.shape[1]
            if largest < 2**53:  # then floating-point sums of these whole numbers are exact, and far faster
                q, x = q.astype(float), x.astype(float)
            step = max(1, _SCORES_AT_ONCE // len(x))
            for at in range(0, len(q), step):
                scores, own = q[at : at + step] @ x.T, queries["id"].to_numpy()[at : at + step]
                for row, query in zip(scores, own):
                    if len(row) > 2 * k:
                        edge = np.partition(row, len(row) - k - 1)[len(row) - k - 1]  # one more than k: the query itself may be among them
                        found = np.flatnonzero(row >= edge)
                    else:
                        found = np.arange(len(row))
                    found = found[ids[found] != query]
                    found = found[np.lexsort((ids[found], -row[found]))[:k]]
                    out.append(pd.DataFrame({"query_id": query, "vec_id": ids[found], "score": row[found].astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")

    return run


def top_inner_products(queries: DataFrame, data: DataFrame, k: int = 10, pivots: int = 16) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest scores, ties to the smaller vec_id.

    Both tables have ``id`` (long) and ``vector`` (array of whole numbers without nulls; a
    shorter one counts as continued by zeros).  A row of the query's own id is no candidate.  A query with fewer candidates
    gets them all, one without any no row.  Rows that repeat an id and vector count once.
    Scores beyond 64 bits are not supported.
    """
    spark = data.sparkSession
    data = stored(data.select("id", F.col("vector").cast("array<long>").alias("vector")).distinct(), "data")
    queries = queries.select("id", F.col("vector").cast("array<long>").alias("vector")).distinct()
    square = F.aggregate("vector", F.lit(0.0), lambda s, v: s + v.cast("double") * v)
    radius2, width = data.agg(F.max(square), F.max(F.size("vector"))).first()
    shape = "query_id long, rank int, vec_id long, score long"
    if radius2 is None:
        return spark.createDataFrame([], shape)
    width = max(width, queries.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    data, queries = data.withColumn("vector", filled), queries.withColumn("vector", filled)
    chosen = data.orderBy(F.xxhash64("vector"), "id").limit(pivots).toPandas()
    centres = _lifted(_matrix(chosen["vector"]), radius2)
    schema = "id long, vector array<long>, cell int, distance double"
    data = stored(data.mapInPandas(_assigned(centres, radius2, True), schema), "data-cells")
    queries = stored(queries.mapInPandas(_assigned(centres, radius2, False), schema), "query-cells")

    # The summaries: a row for each pivot, and the vectors closest to each pivot, k + 1 at most.
    sizes = {r.cell: r for r in queries.groupBy("cell").agg(F.count("*").alias("rows"), F.max("distance").alias("reach")).collect()}
    close = Window.partitionBy("cell").orderBy("distance", "id")
    nearest = data.select("cell", "distance", "id").withColumn("n", F.row_number().over(close)).where(F.col("n") <= k + 1)
    nearest = [(r.cell, r.distance) for r in nearest.collect()]
    slices = max(1, -(-data.count() // DATA_PER_SLICE))
    groups = sorted(sizes)
    between = _distances(centres, centres)[groups]
    low, high = needed_cells(between, np.array([sizes[g].reach for g in groups]), nearest, k + 1, float(np.sqrt(radius2)))

    # For each data cell, the groups of queries that may need its vectors, and at what distances from the pivot.
    needs = [
        (c, g, -(-sizes[g].rows // QUERIES_PER_BLOCK), float(low[i, c]), float(high[i, c]))
        for i, g in enumerate(groups) for c in range(len(centres))
    ]
    needs = spark.createDataFrame(needs, "cell int, query_cell int, blocks int, low double, high double")
    slice_of = F.pmod(F.xxhash64("id"), F.lit(slices)).cast("int")
    sent = (
        data.join(F.broadcast(needs), "cell")
        .where(F.col("distance").between(F.col("low"), F.col("high")))
        .select("query_cell", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), slice_of.alias("slice"), "id", "vector")
    )
    blocks = needs.select(F.col("query_cell").alias("cell"), "blocks").distinct()
    asked = queries.join(F.broadcast(blocks), "cell").select(
        F.col("cell").alias("query_cell"),
        F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"),
        "id",
        "vector",
    )
    task = ["query_cell", "block", "slice"]
    found = asked.groupBy(*task).cogroup(sent.groupBy(*task)).applyInPandas(_best(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
