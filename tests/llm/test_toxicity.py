"""The factorization machine on made-up texts: pairs of terms, odd input, held-out documents."""

import os
import random

import numpy as np

from buyline.llm.queries import toxic_documents
from buyline.llm.toxicity import FactorizationMachine, fit, hashed_terms, toxicity_score, train_toxicity


def test_learns_a_pair_that_single_terms_do_not_tell():
    rng = random.Random(2)
    texts, labels = [], []
    for _ in range(3000):
        a, b = rng.random() < 0.5, rng.random() < 0.5
        texts.append(" ".join(["alpha"] * a + ["beta"] * b + [rng.choice("uvwxyz") for _ in range(4)]))
        labels.append(int(a and b))
    rows = [hashed_terms(t) for t in texts]
    model = fit(rows, np.array(labels), epochs=40)
    assert model.score("alpha beta u") > 0.7 > 0.5 > max(model.score("alpha v"), model.score("beta w"), model.score(""))


def test_learns_a_pair_whose_context_is_common_in_clean_texts():
    """Made-up words: a mild insult is toxic only beside the mention of a group."""
    rng = random.Random(1)

    def sample():
        rows, labels, pairs = [], [], []
        for _ in range(12_000):
            words = [f"w{int(3000 * rng.random() ** 2):04d}" for _ in range(20)]
            group, mild, strong = rng.random() < 0.2, rng.random() < 0.03, rng.random() < 0.11
            words += ["group"] * group + [f"mild{rng.choice('abcdef')}"] * mild + [f"vile{rng.choice('abcdef')}"] * strong
            rows.append(hashed_terms(" ".join(words)))
            labels.append(int(strong or (group and mild)))
            pairs.append(group and mild and not strong)
        return rows, np.array(labels), np.array(pairs)

    rows, labels, _ = sample()
    model = fit(rows, labels)
    rows, labels, pairs = sample()
    toxic = model.raw([model.known(r) for r in rows]) > 0.85  # a score of 0.7
    assert toxic[pairs].mean() > 0.8 and toxic[labels == 0].mean() < 0.01


def test_terms_of_long_texts_match_those_of_their_words():
    text = "Straße word " * 200_000 + "last"
    assert hashed_terms(text).tolist() == hashed_terms("last STRASSE word straße strasse".replace("STRASSE ", "").replace(" strasse", "")).tolist()
    assert len(hashed_terms(None)) == len(hashed_terms("")) == 0


def test_words_with_underscores_stay_whole_in_long_texts():
    word = "snake_case_name "
    assert hashed_terms(word * 200_000).tolist() == hashed_terms(word).tolist()


def test_training_on_tables_equals_training_on_rows(spark):
    """Terms that few documents share are left on the executors, without effect on the model."""
    rng = random.Random(3)
    texts = [" ".join([rng.choice("abcdefgh") * 4, *(["vile"] if i % 4 == 0 else []), f"only{i}"]) for i in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (1000, " ".join(f"rare{i}" for i in range(50_000)))], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(1000, 0)], "doc_id long, toxic int")
    model = train_toxicity(docs, labels)
    plain = fit([hashed_terms(r.text) for r in docs.orderBy("doc_id").collect()], np.array([*(i % 4 == 0 for i in range(400)), 0]))
    assert model.terms.tolist() == plain.terms.tolist() and len(model.terms) > 0
    assert model.score("vile") > 0.7 > 0.3 > model.score("aaaa")


def test_score_is_the_sum_over_all_pairs():
    rng = np.random.default_rng(5)
    terms = hashed_terms("one two three four")
    model = FactorizationMachine(terms, rng.normal(size=len(terms)), rng.normal(size=(len(terms), 3)), 0.25)
    row = [0, 2, 3, 6]
    pairs = sum(model.vectors[a] @ model.vectors[b] for i, a in enumerate(row) for b in row[i + 1 :])
    assert np.isclose(model.raw([np.array(row)])[0], 0.25 + model.weights[row].sum() + pairs)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b", 0), (1, "a b", 0), (2, None, 0), (3, "", 0)], "doc_id long, text string, label int")
    labels = spark.createDataFrame([(1, 0), (2, None), (8, 1)], "doc_id long, toxic int")
    for known in (labels, labels.where("false")):
        scored = docs.select(toxicity_score(docs, train_toxicity(docs, known)).alias("s")).collect()
        assert len(scored) == 4 and all(0 <= r.s <= 1 for r in scored)


def test_held_out_documents(spark, data_root):
    """About one toxic label in eight here stands on a text without any telling word."""
    folder = os.path.join(data_root, "sf0.1")
    scored = toxic_documents(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    told = scored[scored["toxic"] == 1]["predicted"]
    assert told.mean() > 0.8 and scored[scored["toxic"] == 0]["predicted"].mean() < 0.01
