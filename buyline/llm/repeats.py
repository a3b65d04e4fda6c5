"""Remove byte strings that a document of smaller id already holds.

Every string of ``length`` bytes is found through one of its suffixes: the one whose first
bytes hash lowest.  Equal strings choose the same suffix, and neighbouring strings mostly
share theirs, so about one suffix in thirteen is looked at and nothing is missed.

1. Suffixes whose first bytes stand in one place only are left out.
2. The others are range-partitioned by their first bytes at sampled splitters.  Each bucket
   sorts them by one eight-byte word after the other and compares neighbours, which tells
   for each string around a suffix whether a smaller document has it.
3. Each document gets its answers back and the bytes so covered are cut out.

Documents travel in chunks of some megabytes, and questions and answers as arrays with a row
for each chunk and bucket, so both steps cost a few bytes for each suffix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyline.llm.storage import stored

CHUNK_BYTES = 4 << 20
#: Suffixes that one bucket compares, roughly.
KEYS_PER_BUCKET = 2_000_000
REGIONS_PER_BUCKET = 200_000
#: First bytes of a suffix that are hashed; a multiple of eight.
LEAD = 24
_SLICE = 1 << 19
_MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
_LAST_ID = np.iinfo(np.int64).max


def _pack(*arrays: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(b"".join(np.ascontiguousarray(a).tobytes() for a in arrays))


def _unpack(data: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(bytes(data))


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number."""
    out = np.empty(len(data) - 7, np.uint64)
    for shift in range(8):
        part = data[shift : shift + 8 * ((len(data) - shift) // 8)].view("<u8")
        out[shift::8] = part[: len(out[shift::8])]
    return out


class Chunk:
    """The texts of some documents and the suffixes that stand for their strings.

    ``at`` is where a suffix begins, ``first`` and ``count`` say which strings, by their
    start, it stands for, ``key`` is a 40-bit hash of its first bytes.
    """

    def __init__(self, ids: list[int | None], sizes: np.ndarray, data: bytes, length: int):
        self.given, self.sizes, self.length = ids, np.asarray(sizes, np.int64), length
        self.ids = np.array([_LAST_ID if i is None or i != i else i for i in ids], np.int64)
        self.ends = np.cumsum(self.sizes)
        self.left = length - LEAD
        self.size = len(data)
        #: With room on both sides for the strings around the outermost suffixes.
        self.data = np.frombuffer(b"\0" * self.left + data + b"\0" * (2 * length + 16), np.uint8)
        found = [self._suffixes(s, min(s + _SLICE, self.size)) for s in range(0, self.size, _SLICE)]
        self.at, self.first, self.count, self.key = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 4
        self.doc = np.searchsorted(self.ends, self.at, side="right")

    def _suffixes(self, start: int, end: int) -> tuple[np.ndarray, ...]:
        span = self.left + 1  # a string has so many suffixes to choose from
        words = _words(self.data[self.left + start : self.left + end + span + LEAD + 8])
        hashes = np.zeros(end - start + span, np.uint64)
        for i in range(0, LEAD, 8):
            hashes = (hashes ^ (hashes >> np.uint64(29)) ^ words[i : i + len(hashes)]) * _MIX[i // 8 % 3]
        hashes ^= hashes >> np.uint64(32)
        hashes *= _MIX[0]
        low = (hashes >> np.uint64(24) << np.uint64(24)) | np.arange(len(hashes), dtype=np.uint64)  # ties to the leftmost
        width = 1
        while 2 * width <= span:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        low = np.minimum(low[: end - start], low[span - width :][: end - start])
        place = np.arange(start, end)
        whole = np.flatnonzero(self.ends[np.searchsorted(self.ends, place, side="right")] - place >= self.length)
        low = low[whole]
        new = np.flatnonzero(np.append(True, (low[1:] != low[:-1]) | (np.diff(whole) > 1))) if len(low) else whole
        return (
            (low[new] & np.uint64(0xFFFFFF)).astype(np.int64) + start,
            whole[new] + start,
            np.diff(np.append(new, len(low))),
            (low[new] >> np.uint64(24)).astype(np.int64),
        )

    def questions(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct keys, the number of each suffix's key, and which keys stand in several documents here."""
        keys, code = np.unique(self.key, return_inverse=True)
        low, high = np.full(len(keys), len(self.sizes)), np.full(len(keys), -1)
        np.minimum.at(low, code, self.doc)
        np.maximum.at(high, code, self.doc)
        return keys, code, low < high

    def regions(self, repeated: np.ndarray) -> Regions:
        """The distinct surroundings of the suffixes whose key is ``repeated``."""
        keys, code, here = self.questions()
        use = np.flatnonzero((repeated | here)[code])
        offset = self.first[use] - self.at[use] + self.left
        texts = np.lib.stride_tricks.sliding_window_view(self.data, self.left + self.length)[self.at[use]]
        return Regions(texts, offset.astype(np.uint8), self.count[use].astype(np.uint8), self.ids[self.doc[use]], use)


class Regions:
    """Rows of ``left + length`` bytes around suffixes, of which ``count`` strings from ``offset`` on are meant."""

    def __init__(self, texts: np.ndarray, offset: np.ndarray, count: np.ndarray, ids: np.ndarray, use: np.ndarray | None = None):
        self.offset, self.count, self.ids, self.use = offset, count, ids, use
        self.length = (texts.shape[1] + LEAD) // 2
        self.left = texts.shape[1] - self.length
        column, begin = np.arange(texts.shape[1]), offset[:, None].astype(int)
        self.texts = np.where((column >= begin) & (column < begin + count[:, None] + self.length - 1), texts, 0).astype(np.uint8)

    def groups(self) -> tuple[np.ndarray, np.ndarray]:
        """The rows sorted by content, then id, and where each group of equal content begins."""
        return sorted_groups(np.column_stack([self.texts, self.offset, self.count]), self.ids)

    def leads(self) -> np.ndarray:
        return leading(self.texts[:, self.left : self.left + 8])

    def covered(self) -> np.ndarray:
        """For each row a bit for each string, by its start: does a smaller id have it?"""
        out = np.zeros(len(self.ids), np.uint64)
        order, begins = self.groups()
        smallest = np.repeat(self.ids[order][begins], np.diff(np.append(begins, len(order))))
        later = self.ids[order] > smallest
        out[order[later]] = np.uint64(2**64 - 1)
        rows = order[begins]  # one row of each content; the others with the same id get its answer
        for start in range(self.left + 1):
            own = rows[(self.offset[rows] <= start) & (start < self.offset[rows].astype(int) + self.count[rows])]
            if len(own) > 1:
                by, firsts = sorted_groups(self.texts[own, start : start + self.length], self.ids[own])
                low = np.repeat(self.ids[own][by][firsts], np.diff(np.append(firsts, len(by))))
                out[own[by][self.ids[own][by] > low]] |= np.uint64(1 << start)
        same = np.repeat(out[rows], np.diff(np.append(begins, len(order))))
        out[order[~later]] = same[~later]
        return out


def leading(texts: np.ndarray) -> np.ndarray:
    """The first eight bytes of each row as a number that sorts like them."""
    return (np.ascontiguousarray(texts).view(">u8").ravel().astype(np.uint64) ^ np.uint64(1 << 63)).view(np.int64)


def sorted_groups(texts: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the rows by their bytes, then id, and where each run of equal bytes begins.

    Rows are sorted by their first eight bytes; only those that tie are sorted by the next.
    """
    words = np.ascontiguousarray(np.pad(texts, ((0, 0), (0, -texts.shape[1] % 8)))).view(">u8").astype(np.uint64)
    order, group = np.arange(len(ids)), np.zeros(len(ids), np.int64)
    tied = np.arange(len(ids))
    for word in [*words.T, ids]:
        tied_rows = order[tied]
        by = np.lexsort((word[tied_rows], group[tied]))
        order[tied] = tied_rows[by]
        if word is ids:
            break
        new = np.zeros(len(ids), bool)
        new[tied[1:]] = (np.diff(group[tied]) != 0) | (word[order[tied[1:]]] != word[order[tied[:-1]]])
        new |= np.append(False, np.diff(group) != 0)
        group = np.cumsum(new)
        size = np.bincount(group)
        tied = np.flatnonzero(size[group] > 1)
        if not len(tied):
            break
    return order, np.flatnonzero(np.append(True, np.diff(group) != 0)) if len(ids) else order


def _chunks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    ids, texts, held, number = [], [], 0, TaskContext.get().partitionId() << 32

    def row() -> pd.DataFrame:
        return pd.DataFrame({"chunk": [number], "ids": [ids], "sizes": [[len(t) for t in texts]], "data": [_pack(np.frombuffer(b"".join(texts), np.uint8))]})

    for frame in frames:
        for doc, text in zip(frame["doc_id"], frame["text"]):
            ids.append(None if pd.isna(doc) else int(doc))
            texts.append((text or "").encode())
            held += len(texts[-1])
            if held >= CHUNK_BYTES:
                yield row()
                ids, texts, held, number = [], [], 0, number + 1
    if ids:
        yield row()


def _opened(frames: Iterator[pd.DataFrame], length: int) -> Iterator[tuple]:
    for frame in frames:
        for row in frame.itertuples(index=False):
            yield row, Chunk(list(row.ids), row.sizes, _unpack(row.data), length)


def _split(bucket: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The rows of each bucket that has any."""
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    return ((b, order[edges[b] : edges[b + 1]]) for b in np.flatnonzero(np.diff(edges)))


def _joined(answers, buckets: np.ndarray, count: int, dtype: str, parts) -> np.ndarray:
    """Answers, in the order in which the questions were put."""
    out, of = np.zeros(count, dtype), {a["bucket"]: a["data"] for a in (answers if answers is not None else [])}
    for b, rows in _split(buckets, parts):
        out[rows] = np.frombuffer(_unpack(of[b]), dtype)
    return out


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """(doc_id, n_bytes, kept, spans) for every row of ``docs`` (doc_id, text).

    Texts are taken as UTF-8, null as empty.  Every byte is cut out that lies in a string of
    ``length`` bytes which also stands in a document of smaller doc_id, overlaps included and
    judged on the texts as they came.  ``kept`` is the rest, which may cut a character in
    two; ``spans`` holds the maximal runs cut out, as start and end in bytes.  Rows of one
    doc_id do not shorten each other; a null doc_id counts as the largest.  An empty table
    gives an empty one; other columns are ignored.
    """
    if not LEAD < length <= LEAD + 63:
        raise ValueError(f"length must be from {LEAD + 1} to {LEAD + 63}")
    chunks = stored(docs.select("doc_id", "text").mapInPandas(_chunks, "chunk long, ids array<long>, sizes array<long>, data binary"), "chunks")
    total = chunks.select(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    suffixes = 2 * total // (length - LEAD + 2)
    key_buckets, buckets = 1 + suffixes // KEYS_PER_BUCKET, 1 + suffixes // REGIONS_PER_BUCKET // 3

    def sampled(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for number, data in zip(frame["chunk"], frame["data"]):
                text = np.frombuffer(_unpack(data) + b"\0" * 8, np.uint8)
                at = np.random.default_rng(number).integers(0, len(text) - 7, 200)
                yield pd.DataFrame({"lead": leading(text[at[:, None] + np.arange(8)])})

    ranks = [i / buckets for i in range(1, buckets)]
    splitters = np.array(chunks.select("chunk", "data").mapInPandas(sampled, "lead long").select(F.percentile_approx("lead", ranks, 10 * buckets)).first()[0] or [] if ranks else [], np.int64)

    def key_bucket(keys: np.ndarray) -> np.ndarray:
        return (keys & 0xFFFFFF) * key_buckets >> 24  # the first bits are low in every chosen suffix

    def ask_keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row, chunk in _opened(frames, length):
            keys = np.unique(chunk.key)
            for b, rows in _split(key_bucket(keys), key_buckets):
                own = keys[rows]
                yield pd.DataFrame({"chunk": [row.chunk], "bucket": [b], "data": [_pack((own >> 8).astype("<u4"), own.astype(np.uint8))]})

    def answer_keys(asked: pd.DataFrame) -> pd.DataFrame:
        own = []
        for data in map(_unpack, asked["data"]):
            n = len(data) // 5
            own.append(np.frombuffer(data, "<u4", n).astype(np.int64) << 8 | np.frombuffer(data, np.uint8, n, 4 * n))
        keys, seen = np.unique(np.concatenate(own), return_counts=True)
        return asked.assign(data=[_pack(seen[np.searchsorted(keys, k)] > 1) for k in own])

    def regions_of(row, chunk: Chunk) -> tuple[Regions, np.ndarray, np.ndarray]:
        keys = np.unique(chunk.key)
        regions = chunk.regions(_joined(row.known, key_bucket(keys), len(keys), "bool", key_buckets))
        order, begins = regions.groups()
        return regions, order, begins

    def ask_regions(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row, chunk in _opened(frames, length):
            regions, order, begins = regions_of(row, chunk)
            one = order[begins]
            for b, rows in _split(np.searchsorted(splitters, regions.leads()[one], side="right"), buckets):
                own = one[rows]
                yield pd.DataFrame({"chunk": [row.chunk], "bucket": [b], "data": [_pack(regions.texts[own], regions.offset[own], regions.count[own], regions.ids[own])]})

    def answer_regions(asked: pd.DataFrame) -> pd.DataFrame:
        width, parts = 2 * length - LEAD, []
        for data in map(_unpack, asked["data"]):
            n = len(data) // (width + 10)
            at = np.cumsum([0, width * n, n, n])
            parts.append((np.frombuffer(data, np.uint8, width * n).reshape(n, width), np.frombuffer(data, np.uint8, n, at[1]), np.frombuffer(data, np.uint8, n, at[2]), np.frombuffer(data, np.int64, n, at[3])))
        covered = Regions(*(np.concatenate(x) for x in zip(*parts))).covered()
        return asked.assign(data=[_pack(x) for x in np.split(covered, np.cumsum([len(p[0]) for p in parts])[:-1])])

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row, chunk in _opened(frames, length):
            regions, order, begins = regions_of(row, chunk)
            one = order[begins]
            told = _joined(row.told, np.searchsorted(splitters, regions.leads()[one], side="right"), len(one), "uint64", buckets)
            size = np.diff(np.append(begins, len(order)))
            later = regions.ids[order] > np.repeat(regions.ids[one], size)
            bits = np.empty(len(order), np.uint64)
            bits[order] = np.where(later, np.uint64(2**64 - 1), np.repeat(told, size))
            change = np.zeros(chunk.size + 1, np.int32)
            for start in range(regions.left + 1):
                hit = (bits >> np.uint64(start) & np.uint64(1)).astype(bool) & (regions.offset <= start) & (start < regions.offset.astype(int) + regions.count)
                at = chunk.at[regions.use[hit]] - regions.left + start
                np.add.at(change, at, 1)
                np.add.at(change, at + length, -1)
            gone = np.cumsum(change[:-1]) > 0
            text, out = chunk.data[chunk.left : chunk.left + chunk.size], []
            for doc, end, n in zip(chunk.given, chunk.ends, chunk.sizes):
                own = gone[end - n : end]
                edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]).astype(np.int8))).reshape(-1, 2)
                out.append((doc, n, text[end - n : end][~own].tobytes(), [{"start": s, "end": e} for s, e in edges.tolist()]))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "kept", "spans"]).astype({"doc_id": "Int64"})

    blob = "chunk long, bucket int, data binary"

    def answers(asked: DataFrame, answer, name: str) -> DataFrame:
        told = asked.groupBy("bucket").applyInPandas(answer, blob)
        return told.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "data")).alias(name))

    known = chunks.join(answers(chunks.mapInPandas(ask_keys, blob), answer_keys, "known"), "chunk", "left")
    told = answers(known.mapInPandas(ask_regions, blob), answer_regions, "told")
    return known.join(told, "chunk", "left").mapInPandas(cut, "doc_id long, n_bytes long, kept binary, spans array<struct<start:long,end:long>>")
