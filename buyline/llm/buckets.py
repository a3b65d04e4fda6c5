"""Verified links between rows that share a bucket.

Hash-based searches put rows that may be alike into shared buckets.  Here the rows of
each bucket are compared and only sums and a spanning forest leave the task: output grows
with the rows, not with the pairs.  A bucket above ``BLOCK_ROWS`` rows is dealt out as
pairs of blocks, so that no task ever holds more than two blocks of one bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
PAIRS_AT_ONCE = 100_000
_KEY = ["bucket", "low_block", "high_block"]

#: Takes a frame of rows; the result tells of two arrays of row numbers which pairs are links.
Linked = Callable[[pd.DataFrame], Callable[[np.ndarray, np.ndarray], np.ndarray]]


def shared_buckets(members: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The rows of ``members`` (bucket, node) in buckets of two or more, with their block pair.

    Every two rows of a bucket meet in exactly one (low_block, high_block) where their
    blocks differ, or in (block, block) where they are the same.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("rows")).where("rows > 1")
    blocks = F.ceil(F.col("rows") / block_rows).cast("int")
    return (
        members.join(sizes, "bucket")
        .withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low_block", F.least("block", "other"))
        .withColumn("high_block", F.greatest("block", "other"))
        .drop("rows", "blocks", "other")
    )


def whole_runs(frames: Iterator[pd.DataFrame], key: list[str]) -> Iterator[pd.DataFrame]:
    """Regroup sorted batches so that no run of equal keys is cut in two."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        if not len(frame):
            continue
        last = np.ones(len(frame), bool)
        for k in key:
            last &= (frame[k] == frame[k].iloc[-1]).to_numpy()
        cut = int(np.argmax(last))
        if cut:
            yield frame.iloc[:cut].reset_index(drop=True)
        rest = frame.iloc[cut:].reset_index(drop=True)
    if rest is not None and len(rest):
        yield rest


def forest(nodes: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(node, smallest node linked with it) for links between the rows a and b of ``nodes``."""
    ids, code = np.unique(nodes[np.concatenate([a, b])], return_inverse=True)
    a, b = code[: len(a)], code[len(a) :]
    root = np.arange(len(ids))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for x in (a, b, root[a], root[b]):
            np.minimum.at(new, x, low)
        new = new[new]
        if (new == root).all():
            return ids, ids[root]
        root = new


def _links(linked: Linked) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_runs(frames, _KEY):
            n = len(rows)
            change = np.zeros(n, bool)
            change[0] = True
            for k in _KEY:
                v = rows[k].to_numpy()
                change[1:] |= v[1:] != v[:-1]
            starts = np.append(np.flatnonzero(change), n)
            partners = np.repeat(starts[1:], np.diff(starts)) - np.arange(n) - 1
            upto = np.concatenate([[0], np.cumsum(partners)])
            block, node = rows["block"].to_numpy(), rows["node"].to_numpy()
            same = (rows["low_block"] == rows["high_block"]).to_numpy()
            weight = rows["weight"].to_numpy()
            is_link = linked(rows)
            at = 0
            while at < n:
                end = max(at + 1, int(np.searchsorted(upto, upto[at] + PAIRS_AT_ONCE, side="right")) - 1)
                a = np.repeat(np.arange(at, end), partners[at:end])
                b = a + 1 + np.arange(len(a)) - np.repeat(upto[at:end] - upto[at], partners[at:end])
                at = end
                keep = (same[a] | (block[a] != block[b])) & (node[a] != node[b])
                a, b = a[keep], b[keep]
                keep = is_link(a, b)
                a, b = a[keep], b[keep]
                if len(a):
                    ids, root = forest(node, a, b)
                    found = np.zeros(len(ids), np.int64)
                    np.add.at(found, np.searchsorted(ids, node[a]), weight[b])
                    np.add.at(found, np.searchsorted(ids, node[b]), weight[a])
                    yield pd.DataFrame({"node": ids, "root": root, "links": found})

    return run


def bucket_links(rows: DataFrame, linked: Linked) -> DataFrame:
    """(node, root, links) from the rows of ``shared_buckets`` with what ``linked`` needs.

    ``weight`` says how many originals a row stands for; ``links`` adds the weights of a
    node's partners, ``root`` is the smallest node that it is joined with.  A node can come
    in several rows.
    """
    return (
        rows.repartition(*_KEY)
        .sortWithinPartitions(*_KEY)
        .mapInPandas(_links(linked), "node long, root long, links long")
    )
