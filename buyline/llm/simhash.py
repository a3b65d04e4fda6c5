"""Near-duplicate documents by SimHash fingerprints.

Each word shingle votes on 64 bits.  The fingerprint is cut into blocks: two fingerprints
that differ in at most ``max_bits`` bits leave at least ``blocks - max_bits`` blocks
untouched, so they meet on some choice of that many blocks.  Candidates that meet are
then checked bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyline.llm.buckets import bucket_links, shared_buckets
from buyline.llm.components import connected_components
from buyline.llm.storage import stored

SEED = 42
_SHINGLES_AT_ONCE = 50_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text as an unsigned 64-bit number; 0 for a text without words.

    Words are what ASCII white space separates, A-Z in lower case.  A bit is 1 if more than
    half of the shingles' hashes have it.  A text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - size + 1], ends[size - 1 :]
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), _SHINGLES_AT_ONCE):
        spans = zip(starts[at : at + _SHINGLES_AT_ONCE].tolist(), ends[at : at + _SHINGLES_AT_ONCE].tolist())
        hashes = np.array([digest(joined[s:e], SEED) for s, e in spans], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(starts)).tobytes(), "big")


def fingerprints(text: Column, shingle_words: int) -> Column:
    """The fingerprint of each text, its 64 bits held in a signed long."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return of(text)


def _block_choices(max_bits: int, blocks: int) -> list[int]:
    """Masks as signed longs: every choice of blocks that a close pair may share."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(c) for c in combinations(parts, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _within(max_bits: int):
    def linked(rows: pd.DataFrame):
        bits = rows["bits"].to_numpy().view(np.uint64)
        return lambda a, b: np.bitwise_count(bits[a] ^ bits[b]) <= max_bits

    return linked


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, blocks: int = 6) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest doc_id that links lead to.  Null and empty texts have
    fingerprint 0 and are linked like any other.  Equal fingerprints are compared once,
    whatever their number.  A row without a doc_id gets its fingerprint's component.
    An empty table gives an empty one; other columns are ignored.
    """
    if not 0 <= max_bits < blocks:
        raise ValueError("blocks must exceed max_bits")
    found = stored(docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("bits")), "fingerprints")
    classes = found.groupBy("bits").agg(F.min("doc_id").alias("node"))
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(m))) for i, m in enumerate(_block_choices(max_bits, blocks))))
    members = classes.where("node is not null").select("node", "bits", F.explode(keys).alias("bucket"))
    near = bucket_links(shared_buckets(members).withColumn("weight", F.lit(1)), _within(max_bits))
    components = connected_components(near.select(F.col("node").alias("a"), F.col("root").alias("b")))
    classes = classes.join(components, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return found.join(classes, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each(docs: DataFrame, **how: int) -> DataFrame:
    """``docs`` without the documents that have a near-duplicate of smaller doc_id.

    All columns stay as they are.  Rows that share a doc_id count as one document and a
    row without a doc_id stays.
    """
    extra = near_duplicates(docs, **how).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)
