"""Declared schemas, primary keys and required columns of the six tables."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, B, DT = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


VENDOR_MASTER = _schema(
    ("vendor_id", S), ("vendor_name", S), ("tier", S), ("category", S), ("state", S),
    ("country", S), ("payment_terms", S), ("lead_time_days_avg", L), ("active", B),
    ("onboarded_date", DT),
)
PRODUCTS = _schema(
    ("product_id", S), ("sku", S), ("description", S), ("category", S),
    ("unit_of_measure", S), ("unit_cost", D), ("abc_class", S), ("reorder_point", L),
)
CONTRACTS = _schema(
    ("contract_id", S), ("vendor_id", S), ("category", S), ("start_date", DT),
    ("end_date", DT), ("contracted_volume", L), ("contracted_price_per_unit", D),
    ("auto_renew", B), ("status", S),
)
#: Prices of the contracts over time; read only by the audit of contract prices.
CONTRACT_PRICES = _schema(
    ("price_id", S), ("contract_id", S), ("category", S), ("price_per_unit", D),
    ("valid_from", DT), ("valid_to", DT),
)
PURCHASE_ORDERS = _schema(
    ("po_id", S), ("po_line", L), ("vendor_id", S), ("product_id", S), ("order_date", DT),
    ("requested_delivery_date", DT), ("quantity", L), ("unit_price", D), ("total_amount", D),
    ("status", S), ("category", S), ("abc_class", S), ("is_emergency", B),
)
DELIVERIES = _schema(
    ("delivery_id", S), ("po_id", S), ("vendor_id", S), ("scheduled_date", DT),
    ("actual_date", DT), ("quantity_delivered", L), ("on_time", B), ("days_early_late", L),
    ("carrier", S),
)
QUALITY_INSPECTIONS = _schema(
    ("inspection_id", S), ("delivery_id", S), ("po_id", S), ("inspection_date", DT),
    ("inspector_id", S), ("quantity_inspected", L), ("defects_found", L), ("defect_rate", D),
    ("passed", B), ("rejection_reason", S),
)

SCHEMAS: dict[str, T.StructType] = {
    "vendor_master": VENDOR_MASTER,
    "products": PRODUCTS,
    "contracts": CONTRACTS,
    "purchase_orders": PURCHASE_ORDERS,
    "deliveries": DELIVERIES,
    "quality_inspections": QUALITY_INSPECTIONS,
}

TABLE_NAMES = tuple(SCHEMAS)

PRIMARY_KEYS: dict[str, str] = {
    "purchase_orders": "po_id",
    "vendor_master": "vendor_id",
    "products": "product_id",
    "deliveries": "delivery_id",
    "quality_inspections": "inspection_id",
    "contracts": "contract_id",
}

# Columns each table must carry, non-null, for the analyses to run.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "purchase_orders": (
        "po_id", "vendor_id", "product_id", "order_date", "quantity", "unit_price",
        "total_amount", "status",
    ),
    "vendor_master": ("vendor_id", "vendor_name", "tier", "active"),
    "products": ("product_id", "unit_cost", "abc_class"),
    "deliveries": ("delivery_id", "po_id", "vendor_id", "quantity_delivered", "on_time"),
    "quality_inspections": ("inspection_id", "delivery_id", "defects_found", "defect_rate"),
    "contracts": (),
}

# Plausible inclusive ranges of numeric columns, wherever a table has them.
VALUE_RANGES: dict[str, tuple[float, float]] = {
    "quantity": (0.0, 1e6),
    "unit_price": (0.0, 1e6),
    "unit_cost": (0.0, 1e6),
    "total_amount": (0.0, 1e8),
    "defect_rate": (0.0, 1.0),
}

# Allowed codes per (table, column); matched exactly.
ALLOWED_VALUES: dict[tuple[str, str], tuple[str, ...]] = {
    ("products", "abc_class"): ("A", "B", "C"),
    ("purchase_orders", "abc_class"): ("A", "B", "C"),
    ("vendor_master", "tier"): ("Tier 1", "Tier 2", "Tier 3"),
    ("purchase_orders", "status"): ("Open", "Received", "Partially Received", "Cancelled"),
    ("contracts", "status"): ("Active", "Expired"),
}
