"""Removal of repeated passages on made-up texts."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from buyline.llm.lines import _line_chunks, remove_repeated_passages


def lines(rng, n):
    return [f"{rng.random():.6f} line {rng.randrange(9)}" for _ in range(n)]


def test_shared_passages_go_and_the_rest_stays(spark):
    rng = random.Random(3)
    shared = lines(rng, 40)
    own = [lines(rng, 12) for _ in range(6)]
    texts = {i: "\n".join(o[: i + 1] + shared + o[i + 1 :]) for i, o in enumerate(own)}
    texts |= {10: "\n".join(own[0]), 11: "one line", 12: "one line", 13: None, 14: "", 15: "a\n\n\n$1 b\\n\x01\n\x02c\n"}
    docs = spark.createDataFrame([(i, t, "k") for i, t in texts.items()], "doc_id long, text string, gone string").repartition(4)
    got = {r.doc_id: r for r in remove_repeated_passages(docs, count_column="n").collect()}
    assert {r.gone for r in got.values()} == {"k"}
    for i in (0, 11, 12, 13, 14, 15):
        assert got[i].text == texts[i] and got[i].n == 0
    for i in range(1, 6):
        assert got[i].text.split("\n") == own[i] and got[i].n == 1


def test_repeats_within_a_document_and_equal_ids(spark):
    rng = random.Random(4)
    part = lines(rng, 30)
    docs = spark.createDataFrame([(1, "\n".join(part * 3)), (2, "\n".join(part)), (None, "\n".join(part)), (3, "x\ny"), (3, "x\ny")], "doc_id long, text string")
    got = remove_repeated_passages(docs).collect()
    first = next(r.text for r in got if r.doc_id == 1).split("\n")
    assert first == part
    assert [r.text for r in got if r.doc_id == 2] == [""]
    assert [r.text for r in got if r.doc_id is None] == ["\n".join(part)]
    assert [r.text for r in got if r.doc_id == 3] == ["x\ny"] * 2
    assert remove_repeated_passages(docs.where("false")).count() == 0


def plainly_removed(texts):
    """The same by its definition, line by line."""
    seen, out = {}, []
    for doc, text in enumerate(texts):
        rows = text.split("\n")
        full = [i for i, row in enumerate(rows) if row.strip()]
        gone = set()
        for number, (a, b) in enumerate(zip(full, full[1:])):
            first = seen.setdefault(tuple(rows[a : b + 1]), (doc, number))
            if first[0] < doc or first[1] + 1 < number:
                gone.update(range(a, b + 1))
        out.append("\n".join(row for i, row in enumerate(rows) if i not in gone))
    return out


def test_passages_of_any_length_go_whole(spark):
    rng = random.Random(5)
    texts = []
    for n in range(2, 12):
        shared = lines(rng, n)
        texts += ["\n".join(lines(rng, 3) + shared + lines(rng, 2)) for _ in range(2)]
    texts += ["\n".join(rng.choice(["", " ", *"abcdefgh"]) for _ in range(rng.randrange(1, 9))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = [r.text for r in remove_repeated_passages(docs).orderBy("doc_id").collect()]
    assert got == plainly_removed(texts)
    assert [len(t.split("\n")) for t in got[1:20:2]] == [5] * 10


def test_rows_of_one_id_lose_their_own_lines_only(spark):
    docs = spark.createDataFrame([(1, "a\nb"), (2, "a\nb\nc"), (2, "d\ne\nf"), (2, None)], "doc_id long, text string")
    assert {r.text for r in remove_repeated_passages(docs).collect()} == {"a\nb", "c", "d\ne\nf", None}


def test_chunks_cover_all_neighbours_and_stand_alike_wherever_a_passage_does(spark):
    rng = random.Random(6)
    shared = lines(rng, 60)
    texts = [shared, lines(rng, 7) + shared + lines(rng, 5), ["a"] * 9, ["", " ", "a", "", "b"], ["", "a"], ["a"], []]
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    cut = docs.select("doc_id", F.explode(_line_chunks(F.split("text", r"\n(?=[^\S\n]*+\S)"))).alias("c"))
    chunks = {i: [] for i in range(len(texts))}
    for row in cut.orderBy("doc_id", "c.number").collect():
        chunks[row.doc_id].append([bytes(key) for key in row.c.chunk])
    keys = [sha256(f"{a}\n{b}".encode()).digest() for a, b in zip(shared, shared[1:])]
    assert [key for c in chunks[0] for key in c] == keys
    assert len(chunks[0]) > 5 and all(c in chunks[1] for c in chunks[0][1:-1])
    assert [[len(c) for c in chunks[i]] for i in range(2, 7)] == [[8], [1], [], [], []]
