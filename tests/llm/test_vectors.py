"""Vector searches against brute force over made-up vectors."""

import numpy as np
import pytest

from buyline.llm import neighbours
from buyline.llm.neighbours import top_inner_products
from buyline.llm.queries import nearest_vectors
from buyline.llm.vectors import hadamard, link_embeddings

ODD = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [float("inf")] * 24, [None] + [1.0] * 23, [1.0, 2.0], [2.0, 4.0]]


def test_hadamard_keeps_lengths_and_undoes_itself():
    x = np.random.default_rng(0).normal(size=(5, 16))
    assert np.allclose(hadamard(hadamard(x)), 16 * x)


def test_links_against_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 24))
    x = np.concatenate([c + rng.normal(size=(n, 24)) * 0.15 for c, n in zip(centres, [90] + [6] * 59)])
    x = np.concatenate([x, np.repeat(x[:1], 40, axis=0), 3 * x[5:6]])
    rows = [(i, [float(v) for v in r], "b") for i, r in enumerate(x)] + [(1000 + i, v, "b") for i, v in enumerate(ODD)]
    got = link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, bucket string")).toPandas().set_index("vec_id").sort_index()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    own = got.loc[: len(x) - 1]
    assert (own["n_links"].to_numpy() <= linked.sum(axis=1)).all()
    assert own["n_links"].sum() > 0.98 * linked.sum()
    assert own.loc[0, "n_links"] >= 40 and own["kept"].sum() < len(x) / 3
    odd = got.loc[1000:]
    assert odd["n_links"].tolist() == [0] * 6 + [1, 1] and odd["kept"].tolist() == [True] * 7 + [False]


def test_link_tables_that_are_empty(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert link_embeddings(none).count() == 0 and top_inner_products(*[none.selectExpr("vec_id id", "embedding vector")] * 2).count() == 0


@pytest.mark.parametrize("block, part", [(4096, 16384), (5, 40)])
def test_top_k_against_all_scores(spark, monkeypatch, block, part):
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", block)
    monkeypatch.setattr(neighbours, "DATA_PER_SLICE", part)
    rng = np.random.default_rng(4)
    x = np.concatenate([rng.integers(-3, 4, (200, 6)), np.tile(rng.integers(-3, 4, (1, 6)), (60, 1)), rng.integers(900, 1000, (40, 6))])
    data = spark.createDataFrame([(i, r.tolist(), 1) for i, r in enumerate(x)], "id long, vector array<int>, cell int")
    got = top_inner_products(data.where("id % 10 = 0"), data.union(data.limit(9)), k=7).toPandas()
    want = []
    for q in range(0, len(x), 10):
        scores = x @ x[q]
        order = [i for i in np.lexsort((np.arange(len(x)), -scores)) if i != q][:7]
        want += [(q, n + 1, i, scores[i]) for n, i in enumerate(order)]
    assert sorted(got.itertuples(index=False, name=None)) == want


def test_fewer_candidates_than_asked_for(spark):
    data = spark.createDataFrame([(1, [2**40, 1]), (2, [2**20, 3]), (3, [-5, 0])], "id long, vector array<long>")
    got = top_inner_products(data.where("id = 1"), data).collect()
    assert [tuple(r) for r in sorted(got)] == [(1, 1, 2, 2**60 + 3), (1, 2, 3, -5 * 2**40)]


def test_vectors_of_unequal_length_and_useless_ones(spark, tmp_path):
    """The stored search in steps of 1/1024, by hand: 0.5 is 512, -0.0001 is -1."""
    rows = [(0, [0.5, -0.0001]), (1, [0.5]), (2, []), (3, [1.0, 1.0, 9.0]), *((10 + i, v) for i, v in enumerate(ODD) if v and len(v) > 3 and v[0] != 0.0)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = nearest_vectors(spark, str(tmp_path)).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 3, 512 * 1024 - 1024), (0, 2, 1, 512 * 512), (0, 3, 2, 0)]
