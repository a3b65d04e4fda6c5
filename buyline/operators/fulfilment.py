"""What became of orders: deliveries received against them, and the contracts they fall under."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyline.functions.skew import join_lookup

_TERM = ("contract_id", "vendor_id", "category", "start_date", "end_date")


def order_fulfilment(po: DataFrame, deliveries: DataFrame, inspections: DataFrame) -> DataFrame:
    """Each distinct order row with the units delivered and found defective.

    A delivery sent several times counts once.  Versions of one po_id each keep
    a row and share their deliveries.  An order is fulfilled when deliveries
    came and hold at least its quantity.  Inspections are summed per delivery and
    deliveries per order before each join, so every join meets one row per key.
    """
    shipped = deliveries.groupBy("po_id", "delivery_id").agg(
        F.max("quantity_delivered").alias("_units"), F.max("actual_date").alias("_date")
    )
    defects = inspections.groupBy("delivery_id").agg(F.sum("defects_found").alias("_defects"))
    received = shipped.join(defects, "delivery_id", "left").groupBy("po_id").agg(
        F.count(F.lit(1)).alias("_shipments"), F.sum("_units").alias("_units"), F.max("_date").alias("last_delivery_date"),
        F.sum("_defects").alias("_defects"),
    )
    # Dealt out by po_id first: the repeats then meet, and the join needs no second shuffle.
    orders = po.repartition("po_id").distinct()
    zero = F.lit(0).cast("long")
    shipments, units = F.coalesce("_shipments", zero), F.coalesce("_units", zero)
    return orders.join(received, "po_id", "left").select(
        "po_id", "vendor_id", "status", "quantity",
        shipments.alias("shipments"), units.alias("quantity_delivered"), "last_delivery_date",
        F.coalesce("_defects", zero).alias("defects_found"),
        F.coalesce((shipments > 0) & (units >= F.col("quantity")), F.lit(False)).alias("fulfilled"),
    )


def _under_contract(orders: DataFrame, contracts: DataFrame) -> DataFrame:
    """Orders joined to every contract of their vendor and category in force on the order date."""
    in_force = (F.col("order_date") >= F.col("start_date")) & (
        F.col("end_date").isNull() | (F.col("order_date") <= F.col("end_date"))
    )
    return orders.join(contracts, ["vendor_id", "category"]).where(in_force)


def overpriced_orders(po: DataFrame, contracts: DataFrame, threshold: float = 0.15) -> DataFrame:
    """Order rows priced more than ``threshold`` above a contract in force, once for each such
    contract, with its contract_id and contracted_price_per_unit."""
    priced = contracts.where(F.col("contracted_price_per_unit") > 0).select(*_TERM, "contracted_price_per_unit")
    agreed = F.col("contracted_price_per_unit")
    return (
        _under_contract(po, priced)
        .where((F.col("unit_price") - agreed) / agreed > threshold)
        .select(*po.columns, "contract_id", "contracted_price_per_unit")
    )


def contract_price_audit(po: DataFrame, contracts: DataFrame, prices: DataFrame, threshold: float = 0.15) -> DataFrame:
    """Order rows priced more than ``threshold`` above the contracted price of their day.

    The price in force is one of the vendor's contracts for the order's category, valid on
    the order date; of several the one that came into force last, then the lowest, then
    that of the smallest price_id.  ``overpaid`` is what the vendor owes back, null without a
    quantity.  The few prices of a vendor and category travel as one list, so each order
    row meets one row.
    """
    lists = (
        prices.where(F.col("price_per_unit") > 0)
        .join(contracts.select("contract_id", "vendor_id"), "contract_id")
        .groupBy("vendor_id", "category")
        .agg(F.collect_list(F.struct(
            (-F.unix_date("valid_from")).alias("age"), F.col("price_per_unit").alias("price"), "price_id", "valid_from", "valid_to"
        )).alias("_prices"))
    )
    day = F.col("order_date")
    valid = F.filter("_prices", lambda p: (p["valid_from"] <= day) & (p["valid_to"].isNull() | (day <= p["valid_to"])))
    columns = ["po_id", "vendor_id", "category", "order_date", "quantity", "unit_price"]
    found = join_lookup(po.select(*columns), lists, ["vendor_id", "category"], "po_id", "inner").withColumn("_price", F.array_min(valid))
    agreed = F.col("_price.price")
    return found.where((F.col("unit_price") - agreed) / agreed > threshold).select(
        *columns, F.col("_price.price_id").alias("price_id"), agreed.alias("contracted_price"),
        ((F.col("unit_price") - agreed) * F.col("quantity")).alias("overpaid"),
    )


def contract_performance(po: DataFrame, contracts: DataFrame, overpriced: DataFrame) -> DataFrame:
    """Each contract with what was ordered under it and what was paid above its price.

    ``overpriced`` holds the rows of ``overpriced_orders``.  Orders are summed per
    vendor, category and day before they meet the contracts, so a large vendor
    adds at most a row per day.
    """
    days = po.groupBy("vendor_id", "category", "order_date").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("quantity").alias("_units"), F.sum("total_amount").alias("_spend")
    )
    ordered = _under_contract(days, contracts.select(*_TERM)).groupBy("contract_id").agg(
        F.sum("_rows").alias("_rows"), F.sum("_units").alias("_units"), F.sum("_spend").alias("_spend")
    )
    above = F.col("unit_price") - F.col("contracted_price_per_unit")
    paid = overpriced.groupBy("contract_id").agg(
        F.count(F.lit(1)).alias("_overpriced"), F.sum(above * F.col("quantity")).alias("_overpaid")
    )
    zero = F.lit(0).cast("long")
    units = F.coalesce("_units", zero)
    return contracts.join(ordered, "contract_id", "left").join(paid, "contract_id", "left").select(
        "contract_id", "vendor_id", "category",
        F.coalesce("_rows", zero).alias("order_rows"),
        units.alias("ordered_quantity"),
        F.coalesce("_spend", F.lit(0.0)).alias("spend"),
        F.try_divide(100.0 * units, F.col("contracted_volume")).alias("volume_used_pct"),
        F.coalesce("_overpriced", zero).alias("overpriced_rows"),
        F.coalesce("_overpaid", F.lit(0.0)).alias("overpaid"),
    )


# DuckDB SQL stating each result over the stored tables; the tests compare with it.

ORDER_FULFILMENT_SQL = """
WITH o AS (SELECT DISTINCT * FROM purchase_orders),
d AS (SELECT DISTINCT po_id, delivery_id, quantity_delivered, actual_date FROM deliveries),
q AS (SELECT delivery_id, sum(defects_found) AS defects FROM quality_inspections GROUP BY ALL),
r AS (SELECT d.po_id, count(*) AS n, sum(d.quantity_delivered) AS units, max(d.actual_date) AS last_date, sum(q.defects) AS defects
      FROM d LEFT JOIN q ON q.delivery_id = d.delivery_id GROUP BY ALL)
SELECT o.po_id, o.vendor_id, o.status, o.quantity, coalesce(r.n, 0) AS shipments,
       CAST(coalesce(r.units, 0) AS BIGINT) AS quantity_delivered, r.last_date AS last_delivery_date,
       CAST(coalesce(r.defects, 0) AS BIGINT) AS defects_found,
       coalesce(r.n > 0 AND coalesce(r.units, 0) >= o.quantity, false) AS fulfilled
FROM o LEFT JOIN r ON r.po_id = o.po_id
"""

CONTRACT_PERFORMANCE_SQL = """
WITH m AS (SELECT c.contract_id, p.quantity, p.total_amount, p.unit_price - c.contracted_price_per_unit AS above,
                  coalesce(c.contracted_price_per_unit > 0 AND (p.unit_price - c.contracted_price_per_unit)
                           / nullif(c.contracted_price_per_unit, 0) > 0.15e0, false) AS overpriced
           FROM contracts c JOIN purchase_orders p ON p.vendor_id = c.vendor_id AND p.category = c.category
            AND p.order_date >= c.start_date AND (c.end_date IS NULL OR p.order_date <= c.end_date)),
s AS (SELECT contract_id, count(*) AS n, coalesce(sum(quantity), 0) AS units, coalesce(sum(total_amount), 0e0) AS spend,
             count(*) FILTER (WHERE overpriced) AS over_n, coalesce(sum(above * quantity) FILTER (WHERE overpriced), 0e0) AS over_paid
      FROM m GROUP BY ALL)
SELECT c.contract_id, c.vendor_id, c.category, coalesce(s.n, 0) AS order_rows, CAST(coalesce(s.units, 0) AS BIGINT) AS ordered_quantity,
       coalesce(s.spend, 0e0) AS spend, 1e2 * coalesce(s.units, 0) / nullif(c.contracted_volume, 0) AS volume_used_pct,
       coalesce(s.over_n, 0) AS overpriced_rows, coalesce(s.over_paid, 0e0) AS overpaid
FROM contracts c LEFT JOIN s ON s.contract_id = c.contract_id
"""

CONTRACT_PRICE_AUDIT_SQL = """
WITH p AS (SELECT vendor_id, r.* FROM contract_prices r JOIN contracts USING (contract_id) WHERE price_per_unit > 0),
o AS (SELECT row_number() OVER () AS n, * FROM purchase_orders),
f AS (SELECT o.*, p.price_id, p.price_per_unit AS contracted_price,
             row_number() OVER (PARTITION BY n ORDER BY valid_from DESC, price_per_unit, price_id) AS choice
      FROM o JOIN p ON o.vendor_id = p.vendor_id AND o.category = p.category
                   AND order_date >= valid_from AND (valid_to IS NULL OR order_date <= valid_to))
SELECT po_id, vendor_id, category, order_date, quantity, unit_price, price_id, contracted_price,
       (unit_price - contracted_price) * quantity AS overpaid
FROM f WHERE choice = 1 AND (unit_price - contracted_price) / contracted_price > 0.15e0
"""
