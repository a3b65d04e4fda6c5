"""Packing against a plain tokenizer, one document after the other."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from buyline.llm.packing import LONG_BLANK, added_tokens, load_encoding, pack_documents, token_ids
from buyline.llm.queries import packed_pieces

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PLAIN = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

# Texts made up for the tests.
TEXTS = ["one two", None, "", "née ça 漢字 \n\n  x", "word " * 900, "one two", "a" * 3000]


def test_pieces_rebuild_every_document(spark):
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(TEXTS)], "doc_id long, text string, part int").repartition(3)
    rows = sorted(pack_documents(docs, RANKS, sequence_tokens=64).collect(), key=lambda r: (r.doc_id, r.start))
    for i, text in enumerate(TEXTS):
        want = [*PLAIN.encode(text or "", add_special_tokens=False).ids, 1]
        own = [r for r in rows if r.doc_id == i]
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == want
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert {r.doc_tokens for r in own} == {len(want)}
    lengths = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == lengths.get(r.sequence_id, 0)
        lengths[r.sequence_id] = r.offset + r.length
    assert sorted(lengths) == list(range(len(lengths)))
    assert all(n == 64 for s, n in lengths.items() if s < len(lengths) - 1)


def test_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    assert pack_documents(docs, RANKS).count() == 3
    assert pack_documents(docs.where("false"), RANKS).count() == 0


def test_very_long_blanks():
    encoding, blank = load_encoding(RANKS), " \n" * 40_000
    for text in (blank, f"a{blank}b", f"{blank}\tb{blank}", f"a{blank}"):
        assert LONG_BLANK.search(text)
        assert token_ids(encoding, text) == PLAIN.encode(text, add_special_tokens=False).ids
    assert len(token_ids(encoding, " " * 3_000_000)) > 1000


def test_added_tokens_get_their_ids(spark, tmp_path):
    encoding, added = load_encoding(RANKS), added_tokens(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    end, blank = next(iter(added)), " \n" * 40_000
    for text in (end, f"a {end} b", f"{end}{end}x", f"{blank}{end}{blank}", end[:-1], f"a{blank}{end[1:]}"):
        assert token_ids(encoding, text, added) == PLAIN.encode(text, add_special_tokens=False).ids
    assert token_ids(encoding, end) == encoding.encode_ordinary(end)
    spark.createDataFrame([(5, f"a{end}")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    piece = packed_pieces(spark, str(tmp_path)).first()
    ids = np.array([*PLAIN.encode(f"a{end}").ids, 1], "<u4")
    assert tuple(piece) == (5, 0, 3, zlib.crc32(ids.tobytes()), 3, 0, 0)
