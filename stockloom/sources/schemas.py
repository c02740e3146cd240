"""Declared schemas for all input tables and tables shared between jobs.

Monetary values are decimals and statistics are doubles. Columns ending in ``_pct`` hold fractions: 0.15 is 15%.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
FLAG = BooleanType()
PRICE = DecimalType(12, 2)
AMOUNT = DecimalType(14, 2)
TOTAL = DecimalType(24, 2)
FRACTION = DecimalType(5, 4)

# A "pair" is a store-product combination.
PAIR = ("store_id", "product_id")
PAIR_DAY = ("date", *PAIR)


def schema_of(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by a nullable field for each of ``columns``."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


SUPPLIERS = schema_of(
    supplier_id=TEXT,
    supplier_name=TEXT,
    category=TEXT,
    base_lead_time_days=INT,
    defect_rate_base=FRACTION,
)
STORES = schema_of(
    store_id=TEXT, city=TEXT, region=TEXT, store_type=TEXT, floor_area=INT
)
PRODUCTS = schema_of(
    product_id=TEXT,
    product_name=TEXT,
    category=TEXT,
    subcategory=TEXT,
    brand=TEXT,
    cost_price=PRICE,
    selling_price=PRICE,
    launch_date=DATE,
    primary_supplier_id=TEXT,
)
DATES = schema_of(
    date=DATE,
    year=INT,
    month=INT,
    week=INT,
    day_of_week=TEXT,
    is_weekend=FLAG,
    is_holiday=FLAG,
)
PROMOTIONS = schema_of(
    promotion_id=TEXT,
    product_id=TEXT,
    start_date=DATE,
    end_date=DATE,
    discount_pct=FRACTION,
    campaign_type=TEXT,
    marketing_cost=PRICE,
    channel=TEXT,
)
SALES = schema_of(
    transaction_id=LONG,
    date=DATE,
    store_id=TEXT,
    product_id=TEXT,
    quantity=INT,
    selling_price=PRICE,
    discount_pct=FRACTION,
    revenue=AMOUNT,
    cost=AMOUNT,
    profit=AMOUNT,
    promotion_id=TEXT,
)
CLEAN_SALES = schema_of(StructField("ingest_order", LONG), *SALES)
RAW_SALES = schema_of(*CLEAN_SALES, load_date=DATE)
INVENTORY = schema_of(
    date=DATE,
    store_id=TEXT,
    product_id=TEXT,
    opening_stock=INT,
    received=INT,
    sold=INT,
    closing_stock=INT,
    stockout_flag=FLAG,
)
ORDERS = schema_of(
    order_id=TEXT,
    supplier_id=TEXT,
    store_id=TEXT,
    product_id=TEXT,
    order_date=DATE,
    quantity_ordered=INT,
    expected_delivery=DATE,
)
DELIVERIES = schema_of(
    order_id=TEXT,
    supplier_id=TEXT,
    promised_date=DATE,
    actual_date=DATE,
    quantity_ordered=INT,
    quantity_received=INT,
    defect_units=INT,
)
MOVEMENTS = schema_of(
    movement_id=LONG,
    date=DATE,
    store_id=TEXT,
    product_id=TEXT,
    demand=INT,
    received=INT,
)
REORDER_POLICIES = schema_of(
    store_id=TEXT,
    product_id=TEXT,
    initial_stock=INT,
    reorder_point=DecimalType(10, 2),
    order_qty=INT,
    lead_days=INT,
)
SCENARIOS = schema_of(
    scenario_id=TEXT,
    demand_growth=DOUBLE,
    discount=DOUBLE,
    lead_time=INT,
    service_level=DOUBLE,
)
LANDING_LINES = schema_of(
    line_id=LONG, feed=TEXT, file_name=TEXT, line_no=INT, line_text=TEXT
)

TABLES = {
    "dim_supplier": SUPPLIERS,
    "dim_store": STORES,
    "dim_product": PRODUCTS,
    "dim_date": DATES,
    "fact_promotions": PROMOTIONS,
    "fact_sales_raw": RAW_SALES,
    "fact_sales": SALES,
    "fact_inventory": INVENTORY,
    "fact_orders": ORDERS,
    "fact_supplier_deliveries": DELIVERIES,
    "stock_movements": MOVEMENTS,
    "reorder_policies": REORDER_POLICIES,
    "whatif_scenarios": SCENARIOS,
    "landing_lines": LANDING_LINES,
}
# Tables supplied in a data folder. The other two are generated by jobs.
INPUT_TABLES = tuple(name for name in TABLES if name not in ("dim_date", "fact_sales"))

INVENTORY_POLICY = schema_of(
    store_id=TEXT,
    product_id=TEXT,
    d_avg=DOUBLE,
    sigma_d=DOUBLE,
    supplier_id=TEXT,
    cost_price=PRICE,
    base_lead_time_days=INT,
    safety_stock=DOUBLE,
    reorder_point=DOUBLE,
    annual_demand=DOUBLE,
    holding_cost=DOUBLE,
    eoq=DOUBLE,
)
ORDER_PLAN = schema_of(store_id=TEXT, product_id=TEXT, recommended_order_qty=DOUBLE)
