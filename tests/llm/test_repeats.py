"""Removal of repeated strings against a dictionary of all strings."""

import random

import numpy as np
import pytest

from buyline.llm import repeats
from buyline.llm.repeats import remove_repeats, sorted_groups


def plain(texts, length):
    first = {}
    for doc, text in texts:
        for i in range(len(text) - length + 1):
            s = text[i : i + length]
            first[s] = min(doc, first.get(s, doc))
    for doc, text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if first[text[i : i + length]] < doc:
                gone[i : i + length] = [True] * length
        yield doc, bytes(b for b, g in zip(text, gone) if not g)


def made_up_texts(rng):
    words = ["ab", "é", "the ", "x", "\0", "漢", "lorem ipsum "]
    text = lambda n: "".join(rng.choice(words) for _ in range(n))
    shared = [text(60) for _ in range(5)] + ["the " * 40]
    for doc in range(70):
        parts = [rng.choice([text(rng.randrange(30)), rng.choice(shared)[rng.randrange(9) :][: rng.randrange(20, 200)]]) for _ in range(rng.randrange(6))]
        yield doc - 9, "".join(parts)


@pytest.mark.parametrize("length, buckets", [(50, False), (50, True), (30, True)])
def test_against_all_strings(spark, monkeypatch, length, buckets):
    if buckets:
        monkeypatch.setattr(repeats, "KEYS_PER_BUCKET", 100)
        monkeypatch.setattr(repeats, "REGIONS_PER_BUCKET", 40)
    rows = list(made_up_texts(random.Random(length)))
    rows += [(80, rows[5][1]), (80, rows[5][1] + "end"), (81, None), (82, "")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, chunk int").repartition(5)
    got = remove_repeats(docs, length).collect()
    want = sorted(plain([(d, (t or "").encode()) for d, t in rows], length))
    assert sorted((r.doc_id, bytes(r.kept)) for r in got) == want
    for r in got:
        assert r.n_bytes - len(r.kept) == sum(s.end - s.start for s in r.spans)
        assert all(a.end < b.start for a, b in zip(r.spans, r.spans[1:]))


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "q" * 80), (4, "q" * 80)], "doc_id long, text string")
    assert {r.doc_id: len(r.kept) for r in remove_repeats(docs).collect()} == {None: 0, 4: 80}
    assert remove_repeats(docs.where("false")).count() == 0


def test_sort_by_words():
    rng = np.random.default_rng(0)
    texts, ids = rng.integers(0, 2, (500, 19)).astype(np.uint8) * rng.integers(0, 2, (500, 1)).astype(np.uint8), rng.integers(0, 9, 500)
    order, begins = sorted_groups(texts, ids)
    rows = [(texts[i].tobytes(), ids[i]) for i in order]
    assert rows == sorted(rows)
    assert len(begins) == len({t for t, _ in rows})
