"""Worked examples of spend drivers and alternative vendors, and a plain replay of inventory policies."""

import random
from datetime import timedelta

import pytest

from buyline.operators import replay, spend
from frames import d, frame


def order(product, day, quantity, amount=None, **more):
    return {"po_id": "PO", "po_line": 1, "category": "Tools", "product_id": product, "order_date": d(day), "quantity": quantity,
            "total_amount": amount} | more


def test_price_volume_and_range_add_up_to_the_change(spark):
    po = frame(spark, "purchase_orders", [
        order("P1", "2024-01-05", 10, 100.0), order("P1", "2024-04-05", 20, 240.0),
        order("P2", "2024-02-05", 5, 50.0), order("P3", "2024-05-05", 1, 7.0),
        order("P4", "2023-12-31", 1, 1.0, category=None), order("P1", "2024-10-01", 1, 9.0, category="Other"),
    ])
    rows = {(r.category, r.quarter): tuple(r)[2:] for r in spend.spend_change_drivers(po).collect()}
    assert rows == {
        ("Tools", "2024Q1"): (0.0, 150.0, 0.0, 0.0, 150.0),
        ("Tools", "2024Q2"): (150.0, 247.0, 40.0, 100.0, -43.0),
        ("Tools", "2024Q3"): (247.0, 0.0, 0.0, 0.0, -247.0),
        ("Other", "2024Q4"): (0.0, 9.0, 0.0, 0.0, 9.0),
    }
    assert spend.spend_change_drivers(po.where("false")).count() == 0


def plain_replay(demand, eoq, reorder_point):
    stock, due, served, stockouts, orders, total = max(reorder_point, 0), {}, 0, 0, 0, 0
    for day, wanted in enumerate(demand):
        stock += due.pop(day, 0)
        sold = min(stock, wanted)
        stock, served, stockouts = stock - sold, served + sold, stockouts + (sold < wanted)
        if eoq > 0 and stock + sum(due.values()) <= reorder_point:
            due[day + 14] = eoq
            orders += 1
        total += stock
    return len(demand), sum(demand), served, stockouts, orders, total / len(demand), 100 * served / sum(demand) if sum(demand) else None


def test_replay_of_many_products_matches_a_plain_one(spark):
    rng = random.Random(8)
    orders, policies, wanted = [], [], {}
    for i in range(300):
        days = [0] * rng.randrange(1, 90)
        for day in {0, len(days) - 1, *(rng.randrange(len(days)) for _ in range(rng.randrange(20)))}:
            parts = [rng.choice([-5, 0, 3, 20, 60, None]) for _ in range(2)]
            orders += [order(f"P{i}", "2024-01-01", q, order_date=d("2024-01-01") + timedelta(days=day + i)) for q in parts]
            days[day] = max(sum(q or 0 for q in parts), 0)
        policies.append((f"P{i}", rng.choice([0, 7, 50]), rng.choice([-3, 0, 10, 80])))
        wanted[f"P{i}"] = plain_replay(days, *policies[-1][1:])
    policy = spark.createDataFrame([*policies, ("unsold", 1, 1)], "product_id string, eoq long, reorder_point long")
    po = frame(spark, "purchase_orders", [*orders, order("unknown", "2024-01-01", 1)])
    got = {r.product_id: tuple(r)[1:] for r in replay.inventory_backtest(po, policy).collect()}
    assert got.keys() == wanted.keys()
    for product, row in wanted.items():
        assert got[product] == pytest.approx(row), product
