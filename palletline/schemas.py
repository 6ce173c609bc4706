"""Declared schemas of the staged feeds and the warehouse tables.

Schemas are fixed and declared, never inferred.  Staging columns are all
nullable; the warehouse adds surrogate keys and a ``load_date``.
"""

from __future__ import annotations

from pyspark.sql import types as T

SKU_ATTRIBUTES = [
    "brand", "segment", "category", "avg_price", "avg_delivery_days", "units_per_pack",
    "packs_per_pallet", "units_per_pallet", "weight_lbs_per_pallet", "requires_refrigeration",
    "shelf_life_days",
]

RETAILER_ATTRIBUTES = [
    "customer_id", "customer_name", "us_region", "channel", "n_stores", "contract_start_date",
    "annual_revenue_potential", "account_status",
]

# The nine measured values a fact carries, in table order.
FACT_VALUES = [
    "units_sold", "delivered_qty", "pallets_shipped", "weight_lbs_shipped", "stock_available",
    "avg_price", "revenue", "promotion_flag", "avg_delivery_days",
]

SKU_STAGE_DDL = (
    "sku STRING, brand STRING, segment STRING, category STRING, pack_type STRING, "
    "avg_price DECIMAL(18,6), avg_delivery_days DECIMAL(8,3), units_per_pack INT, "
    "packs_per_pallet INT, units_per_pallet INT, weight_lbs_per_pallet INT, "
    "requires_refrigeration BOOLEAN, shelf_life_days INT, file_date DATE"
)

RETAILER_STAGE_DDL = (
    "retailer_id STRING, customer_id STRING, customer_name STRING, us_region STRING, "
    "channel STRING, n_stores INT, contract_start_date DATE, annual_revenue_potential DECIMAL(18,2), "
    "account_status STRING, file_date DATE"
)

DEMAND_COLUMNS_DDL = (
    "date DATE, sku STRING, pack_type STRING, retailer_id STRING, us_region STRING, channel STRING, "
    "units_sold INT, delivered_qty INT, pallets_shipped INT, weight_lbs_shipped DECIMAL(18,2), "
    "stock_available INT, avg_price DECIMAL(18,6), revenue DECIMAL(18,4), promotion_flag BOOLEAN, "
    "avg_delivery_days DECIMAL(8,3)"
)

DEMAND_STAGE_DDL = DEMAND_COLUMNS_DDL + ", file_date DATE"

LANDING_LINES_DDL = "file_name STRING, line_no INT, line STRING"

RUN_LOG_DDL = (
    "execution_id BIGINT, job_name STRING, step_id INT, step_name STRING, "
    "execution_start_time TIMESTAMP_NTZ, execution_end_time TIMESTAMP_NTZ, duration_seconds INT, "
    "row_count BIGINT, run_status INT, message STRING"
)

JOB_CATALOG_DDL = "job_name STRING, description STRING, enabled BOOLEAN, notify_level INT"

REGION_MAP_DDL = (
    "fmcg_region STRING, us_region STRING, us_states STRING, anchor_city STRING, anchor_state STRING"
)

MANUFACTURERS_DDL = (
    "manufacturer_id STRING, manufacturer_name STRING, brand STRING, categories STRING, "
    "country STRING, hq_city STRING, hq_state STRING, contract_type STRING"
)

DC_SITES_DDL = (
    "facility_id STRING, facility_name STRING, facility_type STRING, city STRING, state STRING, "
    "us_region STRING, dc_role STRING, has_refrigeration BOOLEAN, dock_doors INT, "
    "storage_capacity_pallets INT, latitude DOUBLE, longitude DOUBLE, operating_hours STRING"
)

CUSTOMER_ACCOUNTS_DDL = (
    "customer_id STRING, customer_name STRING, customer_type STRING, credit_terms_days INT, "
    "primary_freight_type STRING, account_status STRING, contract_start_date DATE, "
    "annual_revenue_potential DECIMAL(18,2), role STRING, linked_manufacturer_id STRING, "
    "us_region STRING, channel STRING"
)

ORDER_FEEDBACK_DDL = (
    "order_id STRING, retailer_id STRING, order_date DATE, order_value_usd DECIMAL(18,2), "
    "payment_date DATE, satisfaction_score_1_5 INT, support_tickets INT, "
    "lead_time_days_actual INT, market_segment STRING"
)

DIM_SKU_DDL = (
    "sku_key BIGINT, sku STRING, pack_type STRING, brand STRING, segment STRING, category STRING, "
    "avg_price DECIMAL(18,6), avg_delivery_days DECIMAL(8,3), units_per_pack INT, "
    "packs_per_pallet INT, units_per_pallet INT, weight_lbs_per_pallet INT, "
    "requires_refrigeration BOOLEAN, shelf_life_days INT, load_date TIMESTAMP_NTZ"
)

DIM_RETAILER_DDL = (
    "retailer_key BIGINT, retailer_id STRING, customer_id STRING, customer_name STRING, "
    "us_region STRING, channel STRING, n_stores INT, contract_start_date DATE, "
    "annual_revenue_potential DECIMAL(18,2), account_status STRING, load_date TIMESTAMP_NTZ"
)

FACT_DDL = (
    "fact_key BIGINT, date DATE, sku_key BIGINT, retailer_key BIGINT, units_sold INT, "
    "delivered_qty INT, pallets_shipped INT, weight_lbs_shipped DECIMAL(18,2), stock_available INT, "
    "avg_price DECIMAL(18,6), revenue DECIMAL(18,4), promotion_flag BOOLEAN, "
    "avg_delivery_days DECIMAL(8,3), load_date TIMESTAMP_NTZ"
)

# Raw feed tables by name, with their declared schemas.
TABLE_DDL = {
    "sku_stage": SKU_STAGE_DDL,
    "retailer_stage": RETAILER_STAGE_DDL,
    "demand_stage": DEMAND_STAGE_DDL,
    "landing_lines": LANDING_LINES_DDL,
    "run_history": RUN_LOG_DDL,
    "job_catalog": JOB_CATALOG_DDL,
    "region_map": REGION_MAP_DDL,
    "manufacturers": MANUFACTURERS_DDL,
    "dc_sites": DC_SITES_DDL,
    "customer_accounts": CUSTOMER_ACCOUNTS_DDL,
    "order_feedback": ORDER_FEEDBACK_DDL,
}


_SIMPLE_TYPES = {
    "STRING": T.StringType(), "INT": T.IntegerType(), "BIGINT": T.LongType(),
    "BOOLEAN": T.BooleanType(), "DATE": T.DateType(), "DOUBLE": T.DoubleType(),
    "TIMESTAMP": T.TimestampType(), "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def _split_columns(ddl: str) -> list[str]:
    parts, depth, current = [], 0, []
    for ch in ddl:
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(current).strip())
            current = []
        else:
            current.append(ch)
    parts.append("".join(current).strip())
    return [p for p in parts if p]


def _type_of(name: str) -> T.DataType:
    name = name.strip().upper()
    if name.startswith("DECIMAL"):
        precision, scale = name[name.index("(") + 1:name.index(")")].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


def struct_of(ddl: str) -> T.StructType:
    """Turn a ``name TYPE, ...`` column list into a StructType (all nullable)."""
    fields = []
    for column in _split_columns(ddl):
        name, type_name = column.split(None, 1)
        fields.append(T.StructField(name, _type_of(type_name), True))
    return T.StructType(fields)


def column_names(ddl: str) -> list[str]:
    return [f.name for f in struct_of(ddl).fields]


# Text length limits the warehouse enforces on write (characters).
SKU_LENGTH_LIMITS = {"sku": 50, "pack_type": 100, "brand": 200, "segment": 200, "category": 200}
RETAILER_LENGTH_LIMITS = {
    "retailer_id": 50, "customer_id": 50, "account_status": 50, "us_region": 100, "channel": 100,
    "customer_name": 300,
}
DEMAND_TEXT_LIMITS = {"sku": 50, "retailer_id": 50, "pack_type": 100, "us_region": 100, "channel": 100}
