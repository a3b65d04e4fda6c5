"""Poisson counts per source against the distribution and the targets."""

import math
from collections import Counter

from buyline.llm.mixing import mix_sources


def test_counts_follow_the_poisson_distribution(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "if(id % 4 = 0, 'a', 'b') AS source", "'0123456789' AS text", "1 AS rate")
    out = mix_sources(docs, {"a": 3, "b": 1, "none": 5 * 0})
    assert out.columns == docs.columns
    copies = Counter(r.doc_id for r in out.where("source = 'a'").select("doc_id").collect())
    counts = Counter(copies.get(i, 0) for i in range(0, 20_000, 4))
    for k in range(7):  # three quarters of 20,000 characters' worth from 5,000 documents: mean 3
        assert abs(counts[k] / 5000 - math.exp(-3) * 3**k / math.factorial(k)) < 0.025
    assert abs(out.where("source = 'b'").count() - 5000) < 350
    assert out.limit(200).where("source = 'a'").count() > 90  # order is random
    assert sorted(out.collect()) == sorted(mix_sources(docs.repartition(7), {"a": 3, "b": 1}).collect())


def test_large_means_and_odd_rows(spark):
    # Made-up rows: a tiny source that must fill half of the mix, null texts and sources, a repeated row.
    rows = [(i, "big", "x" * 50) for i in range(4000)] + [(9000 + i, "tiny", "x" * 50) for i in range(4)] + [(1, None, None), (1, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    out = mix_sources(docs, {"big": 1, "tiny": 1}, copy_column="copy")
    assert 1800 < out.where("source = 'tiny'").count() < 2200
    assert out.where("source IS NULL").count() == 0
    assert out.groupBy("doc_id", "copy").count().where("count > 1").count() == 0
    assert mix_sources(docs).where("source = 'tiny'").count() > 4
    assert mix_sources(docs.where("false")).count() == 0 and mix_sources(docs, {}).count() == 0
