"""Filters in every order, against running each order on made-up documents."""

import random
from itertools import permutations

from buyline.llm.audit import COUNTS, audit_orders, failed_filters


def fails(text):
    words = text.split(" ")
    words = [w for w in words if w]
    out = "A" if len(words) < 200 else ""
    out += "B" if 100 * len(set(words)) < 50 * len(words) else ""
    out += "C" if 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text) else ""
    return out + ("D" if set(text) & set("#$%&*|") else "")


def test_orders_one_by_one(spark):
    rng = random.Random(7)
    texts = [None, "", "a" * 3, "É" * 50 + "Z"]
    for _ in range(120):
        n = rng.choice([5, 199, 200, 260])
        words = [f"w{rng.randrange(rng.choice([60, 10_000]))}" for _ in range(n)] + rng.choice([[], ["#"], ["ABCDEFGHIJKLMNOPQRSTUVWXYZ" * 3]])
        texts.append(" ".join(words))
    texts += rng.choices(texts, k=60)
    docs = [(i, t, rng.choice([None, "", "web", "books"])) for i, t in enumerate(texts)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, len(docs), 2)] + [(None, 1, 1), (4, 0, 0)]
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, source string, part string").repartition(5)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): r for r in audit_orders(failed_filters(df, marks)).collect()}
    assert len(got) == 3 * 600

    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    seen, failed = set(), {}
    for i, t, _ in docs:
        failed[i] = fails(t or "") + ("E" if (t or "") in seen else "")
        seen.add(t or "")
    removed_by = {}
    for part in ("", "web", "books"):
        own = [i for i, _, s in docs if (s or "") == part]
        for order in permutations("ABCDE"):
            left = set(own)
            for step, f in enumerate(order, 1):
                failing = {i for i in own if f in failed[i]}
                gone = left & failing
                want = (len(left - gone), len(gone), len(failing - left), sum(failed[i] == f for i in own), len(gone & good), len(gone & toxic))
                assert tuple(got[part, "".join(order), step][c] for c in COUNTS) == want
                left -= gone
                removed_by[part, f] = removed_by.get((part, f), 0) + len(gone)
    assert all(r.shapley == removed_by[part, order[step - 1]] for (part, order, step), r in got.items())


def test_repeated_ids_and_no_rows(spark):
    rows = [(1, "t", "a"), (1, "t", "a"), (None, "t", "a"), (2, "t", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    got = {(r.part, r.fails): r.documents for r in failed_filters(docs, marks).collect()}
    assert got == {("a", "A"): 3, ("b", "AE"): 1}
    assert audit_orders(failed_filters(docs.where("false"), marks)).count() == 0
