"""Blocks of large buckets, and components over long chains."""

import random

import numpy as np
from pyspark.sql import functions as F

from buyline.llm.buckets import bucket_links, shared_buckets
from buyline.llm.components import connected_components


def test_blocks_compare_every_pair_once(spark):
    members = spark.createDataFrame([(b, n) for b, size in ((7, 100), (8, 1), (9, 3)) for n in range(size)], "bucket long, node long")
    rows = shared_buckets(members, block_rows=16)
    sizes = rows.groupBy("bucket", "low_block", "high_block").count().toPandas()
    assert sizes["count"].max() < 60 and set(sizes["bucket"]) == {7, 9}
    all_linked = lambda rows: lambda a, b: np.ones(len(a), bool)
    out = bucket_links(rows.where("bucket = 7").withColumn("weight", F.lit(2)), all_linked).groupBy("node").sum("links").collect()
    assert {r[0]: r[1] for r in out} == {n: 2 * 99 for n in range(100)}


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    names = list(range(1000))
    rng.shuffle(names)
    links = [(names[i], names[i + 1]) for i in range(300)] + [(names[400], names[i]) for i in range(401, 600)] + [(5, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links * 2, "a long, b long")).collect()}
    want = {n: min(names[:301]) for n in names[:301]} | {n: min(names[400:600]) for n in names[400:600]}
    assert got == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
