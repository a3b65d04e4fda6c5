"""Pack tokenised documents into sequences of fixed length.

All documents, each closed by an end token, form one stream that is cut every
``sequence_tokens`` ids, so only the last sequence is padded.  Where a document starts in
the stream follows from two prefix sums: inside each partition while it is tokenised, then
over the totals of the partitions.  No data moves for either.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyline.llm.storage import stored

#: How GPT-2's byte-level tokenizer splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: A run of white space too long for the split pattern, which looks ahead from each character.
LONG_BLANK = re.compile(r"[^\S\x1c-\x1f]{50000,}")


def load_encoding(ranks_file: str) -> tiktoken.Encoding:
    """A byte-level tokenizer from a file of base64 tokens and their ids."""
    with open(ranks_file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def added_tokens(tokenizer_file: str) -> dict[str, int]:
    """The tokens that a tokenizer's JSON file adds to its vocabulary, with their ids."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return {token["content"]: token["id"] for token in json.load(f)["added_tokens"]}


def token_ids(encoding: tiktoken.Encoding, text: str, added: Mapping[str, int] | None = None) -> list[int]:
    """The ids of a whole text of any length; ``added`` tokens get theirs wherever they stand."""
    if not added:
        return _plain_ids(encoding, text)
    names = "|".join(map(re.escape, sorted(added, key=len, reverse=True)))
    ids = []
    for i, part in enumerate(re.split(f"({names})", text)):
        ids += [added[part]] if i % 2 else _plain_ids(encoding, part)
    return ids


def _plain_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    ids, at = [], 0
    for run in LONG_BLANK.finditer(text):
        # The pattern takes such a run as one token but for its last character if a word follows.
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[at : run.start()])
        ids += encoding._encode_single_piece(text[run.start() : end])
        at = end
    return ids + encoding.encode_ordinary(text[at:]) if at else encoding.encode_ordinary(text)


def _tokenised(ranks_file: str, added: Mapping[str, int] | None, end_id: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, part, at = load_encoding(ranks_file), TaskContext.get().partitionId(), 0
        for frame in frames:
            ids, begins = [], []
            for text in frame["text"]:
                begins.append(at)
                ids.append(np.array([*token_ids(encoding, text or "", added), end_id], "<u4").tobytes())
                at += len(ids[-1]) // 4
            yield pd.DataFrame({"doc_id": frame["doc_id"], "part": part, "begin": begins, "ids": ids})

    return run


def pack_documents(
    docs: DataFrame, ranks_file: str, added: Mapping[str, int] | None = None, end_id: int = 1, sequence_tokens: int = 2048
) -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    A piece is what one sequence holds of one document: ``length`` ids from the document's
    id number ``start`` on, placed at ``offset`` of the sequence.  ``ids`` holds them as
    little-endian unsigned 32-bit numbers.  Sequences are full but for the last.  A null or
    empty text is a document of the end id alone.  ``added`` maps further tokens, looked for
    before all others, to their ids; without it their names are ordinary text.  Rows that share a doc_id are packed one by one.  An empty table gives an
    empty one; other columns are ignored.  ``ranks_file`` must exist on every executor.
    """
    tokens = stored(
        docs.select("doc_id", "text").mapInPandas(_tokenised(ranks_file, added, end_id), "doc_id long, part int, begin long, ids binary"),
        "tokens",
    )
    # One row per partition that tokenised: the table is as small as the number of tasks.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = tokens.groupBy("part").agg(F.max(F.col("begin") + F.length("ids") / 4).cast("long").alias("total"))
    bases = totals.select(F.col("part").alias("of_part"), F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    placed = tokens.join(F.broadcast(bases), F.col("part") == F.col("of_part")).select(
        "doc_id", "ids", (F.col("base") + F.col("begin")).alias("at"), (F.length("ids") / 4).cast("long").alias("doc_tokens")
    )
    size = F.lit(sequence_tokens).cast("long")
    first, last = F.floor(F.col("at") / size), F.floor((F.col("at") + F.col("doc_tokens") - 1) / size)

    def piece(sequence):
        start = F.greatest(sequence * size - F.col("at"), F.lit(0))
        length = F.least((sequence + 1) * size - F.col("at"), F.col("doc_tokens")) - start
        return F.struct(
            start.alias("start"),
            length.alias("length"),
            F.substring("ids", (start * 4 + 1).cast("int"), (length * 4).cast("int")).alias("ids"),
            sequence.alias("sequence_id"),
            (F.col("at") + start - sequence * size).alias("offset"),
        )

    return placed.select("doc_id", "doc_tokens", F.inline(F.transform(F.sequence(first, last), piece))).select(
        "doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"
    )
