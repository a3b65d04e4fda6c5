"""SimHash groups against every pair compared."""

import random

import xxhash

from buyline.llm.simhash import near_duplicates, one_of_each


def plain_fingerprint(text, size):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(prints, max_bits):
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def made_up_texts():
    rng = random.Random(5)
    words = [f"W{i}é" for i in range(300)]
    texts = [None, "", " \t\n", "one", "ONE", "a b c", "a b c d e", "x\x1cy z w v"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([30, 120, 400]))]
        for _ in range(6):
            near = list(base)
            for _ in range(rng.choice([0, 1, 1, 2])):
                near[rng.randrange(len(near))] = rng.choice(words)
            texts.append(rng.choice([" ", "\n", " \t"]).join(near))
    return texts


def test_groups_match_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i + 3, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, bucket string, node int")
    rows = near_duplicates(docs).collect()
    prints = {i + 3: plain_fingerprint(t, 4) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{p:016x}" for i, p in prints.items()}
    groups = plain_groups(prints, 4)
    assert {r.doc_id: r.component_id for r in rows} == groups
    assert 12 < len(set(groups.values())) < len(texts) - 10
    kept = one_of_each(docs).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(groups.values()))
    assert kept[0].asDict().keys() == {"doc_id", "text", "bucket", "node"}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c d"), (None, None)], "doc_id long, text string")
    assert near_duplicates(docs).count() == 4
    assert near_duplicates(docs.where("false")).count() == 0
    assert one_of_each(docs).count() == 4
