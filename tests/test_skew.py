"""Joins in which one vendor holds half of all orders."""

from statistics import median

import pytest
from pyspark.sql import functions as F

from buyline.functions.skew import fits_broadcast, join_lookup
from buyline.operators import spend
from frames import frame


@pytest.fixture
def no_broadcast(spark):
    """Plans as for tables too large to broadcast, in the number of tasks asked for."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.fixture
def orders(spark):
    """V0 holds half of the rows; a twentieth has no vendor."""
    n = F.col("id")
    vendor = F.when(n % 2 == 0, "V0").when(n % 20 != 1, F.concat(F.lit("V"), n % 997))
    price = F.when(n % 3 == 0, 30.0).otherwise(10.0)
    return spark.range(40_000).select(
        F.concat(F.lit("P"), n).alias("po_id"), vendor.alias("vendor_id"), F.concat(F.lit("C"), n % 3).alias("category"),
        price.alias("unit_price"), F.lit(5.0).alias("total_amount"), (n % 7 == 0).alias("is_emergency"),
    )


@pytest.fixture
def contracts(spark):
    rows = [dict(contract_id=f"{i}-{c}", vendor_id=f"V{i}", category=f"C{c}", contracted_price_per_unit=11.0 + c) for i in range(900) for c in range(i % 3)]
    return frame(spark, "contracts", [*rows, dict(contract_id="x", vendor_id="V0", category="C0", contracted_price_per_unit=12.0)])


@pytest.mark.parametrize("rule", [spend.maverick_price_premium, spend.flag_maverick, spend.maverick_spend, spend.maverick_off_contract])
def test_no_task_holds_the_large_vendor(spark, orders, contracts, rule, request):
    plain = sorted(map(str, rule(orders, contracts).collect()))
    request.getfixturevalue("no_broadcast")
    assert not fits_broadcast(contracts)
    found = rule(orders, contracts)
    assert sorted(map(str, found.collect())) == plain
    rows = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert len(rows) == 16 and max(rows) < 3 * median(rows)


def test_any_join_is_kept(spark, no_broadcast):
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(["a"] * 500 + ["b"] * 9 + [None] * 300)], "k string, i int")
    lookup = spark.createDataFrame([("a", 1), ("a", 2), ("c", 3), (None, 4)], "k string, v int")
    for how in ("inner", "left", "left_semi", "left_anti"):
        got = join_lookup(rows, lookup, ["k"], "i", how)
        assert sorted(map(str, got.collect())) == sorted(map(str, rows.join(lookup, "k", how).collect())), how
    assert join_lookup(rows.where("false"), lookup, ["k"], "i").count() == 0
