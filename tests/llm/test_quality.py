"""The attention model: gradients, odd input and held-out documents."""

import os

import numpy as np

from buyline.llm.queries import document_quality
from buyline.llm.quality import AttentionModel, N_FEATURES, features, fit, passages, quality_score, train_quality


def test_gradients_match_small_steps():
    rng = np.random.default_rng(1)
    x, starts, labels = rng.random((9, N_FEATURES)), np.array([0, 1, 5]), np.array([1.0, 0.0, 1.0])
    model = AttentionModel(hidden=5, gates=3)
    for values in model.parameters.values():
        values += rng.normal(0, 0.3, values.shape)

    def loss():
        score = model.forward(x, starts)["score"]
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    for name, gradient in model.gradients(x, starts, labels).items():
        values = model.parameters[name]
        at = tuple(rng.integers(0, n) for n in values.shape)
        values[at] += 1e-5
        up = loss()
        values[at] -= 2e-5
        assert np.isclose((up - loss()) / 2e-5, gradient[at], atol=1e-7), name
        values[at] += 1e-5


def test_attention_finds_the_one_bad_passage():
    good, bad = "plain words go on. " * 54, "BUY NOW!!! $$$ " * 68
    texts = [good * n for n in (1, 2, 6)] * 30 + [good * n + bad + good for n in (1, 2, 6)] * 30
    model = fit([features(passages(t)) for t in texts], np.repeat([1.0, 0.0], 90))
    assert model.score(good * 9) > 0.7 > 0.3 > model.score(good * 4 + bad + good)
    long = good * 3000  # more passages than are scored at once
    assert len(passages(long)) > 2048 and model.score(long) > 0.7


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b", 0), (1, "a b", 0), (2, None, 0), (3, "", 0)], "doc_id long, text string, label int")
    labels = spark.createDataFrame([(1, 0), (2, None), (8, 1)], "doc_id long, quality int")
    for known in (labels, labels.where("false")):
        scored = docs.select(quality_score(docs, train_quality(docs, known)).alias("s")).collect()
        assert len(scored) == 4 and all(0 <= r.s <= 1 for r in scored)


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scored = document_quality(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    assert (scored["predicted"] == scored["quality"]).mean() > 0.97
