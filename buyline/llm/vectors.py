"""Near-duplicate embeddings by cross-polytope hashing.

A vector is turned by random signs and fast Hadamard transforms, and hashed to the axis,
with its sign, that it then lies closest to.  Some such hashes together name a bucket of a
table.  Each vector is also put into the buckets that it nearly fell into, so few tables
find nearly all close pairs.  Pairs that share a bucket are checked by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyline.llm.buckets import bucket_links, shared_buckets
from buyline.llm.components import connected_components
from buyline.llm.storage import stored

_ROTATIONS = 3
_VECTORS_AT_ONCE = 2048


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row; the length is a power of two."""
    rows, size = x.shape
    step = 1
    while step < size:
        x = x.reshape(rows, size // (2 * step), 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(rows, size)
        step *= 2
    return x


def bucket_keys(x: np.ndarray, tables: int, hashes: int, probes: int, seed: int = 0) -> np.ndarray:
    """Bucket numbers, shape (rows, tables, probes); the first of each table is the vector's own.

    The others swap one hash for its runner-up, those first where the two were closest.
    """
    rows, given = x.shape
    size = 1 << max(1, (given - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, size - given)))
    rng = np.random.default_rng([seed, given])
    out = np.empty((rows, tables, probes), np.int64)
    at = np.arange(rows)
    for table in range(tables):
        best, gaps = [], []
        for _ in range(hashes):
            y = x
            for _ in range(_ROTATIONS):
                y = hadamard(y * rng.choice([-1.0, 1.0], size)) / np.sqrt(size)
            axes = np.argpartition(-np.abs(y), 1, axis=1)[:, :2]
            heights = np.abs(np.take_along_axis(y, axes, 1))
            axes = np.where((heights[:, :1] >= heights[:, 1:]), axes, axes[:, ::-1])
            signed = 2 * axes + (np.take_along_axis(y, axes, 1) < 0)
            best.append(signed)
            gaps.append(np.abs(heights[:, 0] - heights[:, 1]))
        best, order = np.stack(best, 1), np.argsort(np.stack(gaps, 1), axis=1)
        for probe in range(probes):
            axes = best[:, :, 0].copy()
            if probe:
                swap = order[:, probe - 1]
                axes[at, swap] = best[at, swap, 1]
            key = np.full(rows, table * 4096 + given, np.int64)
            for h in range(hashes):
                key = key * (2 * size) + axes[:, h]
            out[:, table, probe] = key
    return out


def _hashed(tables: int, hashes: int, probes: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, rows in frame.groupby(frame["embedding"].map(len)):
                for at in range(0, len(rows), _VECTORS_AT_ONCE):
                    part = rows.iloc[at : at + _VECTORS_AT_ONCE]
                    x = np.stack(part["embedding"].to_numpy()).astype(float)
                    x /= np.abs(x).max(axis=1, keepdims=True)
                    x /= np.linalg.norm(x, axis=1, keepdims=True)
                    keys = bucket_keys(x, tables, hashes, probes).reshape(len(x), -1)
                    yield pd.DataFrame({"node": part["node"], "weight": part["weight"], "unit": [v.tobytes() for v in x], "keys": list(keys)})

    return run


def _close(cosine: float, probes: int):
    """Pairs of at least this cosine, each in one of the buckets that it shares only."""

    def linked(rows: pd.DataFrame):
        units = [np.frombuffer(u) for u in rows["unit"]]
        size = np.array([len(u) for u in units])
        x = np.stack([np.pad(u, (0, size.max() - len(u))) for u in units])
        keys = np.stack(rows["keys"].to_numpy()).reshape(len(x), -1, probes)
        bucket = rows["bucket"].to_numpy()

        def check(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            out = (size[a] == size[b]) & (np.einsum("ij,ij->i", x[a], x[b]) >= cosine)
            at = np.flatnonzero(out)
            here = bucket[a[at]]
            a, b = keys[a[at]], keys[b[at]]
            first = np.full(len(at), np.iinfo(np.int64).max)
            for i in range(probes):
                for j in range(probes):
                    first = np.minimum(first, np.where(a[:, :, i] == b[:, :, j], a[:, :, i], np.iinfo(np.int64).max).min(axis=1))
            out[at] = first == here
            return out

        return check

    return linked


def link_embeddings(vectors: DataFrame, cosine: float = 0.95, tables: int = 5, hashes: int = 3, probes: int = 3) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other vectors found at ``cosine`` or more, ``component_id`` is the
    smallest vec_id that links lead to, and ``kept`` marks that vector itself.  Equal vectors
    are compared once and counted as often as they come.  Vectors that are null, empty or
    zero, or hold null or non-finite components, link with nothing, nor do vectors of other
    lengths.  An empty table gives an empty one; other columns are ignored.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("embedding", lambda v: v != 0)
    classes = rows.where(usable & F.col("vec_id").isNotNull()).groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count_distinct("vec_id").alias("weight"))
    classes = stored(classes, "vectors")
    hashed = stored(
        classes.mapInPandas(_hashed(tables, hashes, probes), "node long, weight long, unit binary, keys array<long>"), "buckets"
    )
    members = hashed.select("node", F.explode(F.array_distinct("keys")).alias("bucket"))
    near = stored(bucket_links(shared_buckets(members).join(hashed, "node"), _close(cosine, probes)), "links")
    found = classes.join(near.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(
        connected_components(near.select(F.col("node").alias("a"), F.col("root").alias("b"))), "node", "left"
    )
    found = found.select(
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    out = rows.join(found, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
