"""Partner jobs: order experience per retailer and revenue per manufacturer.

These read the auxiliary feeds (order feedback, manufacturers) next to the
star.  ``*_SQL`` constants restate results in DuckDB SQL for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palletline.functions.arith import count_where, mean_double, sum_long, sum_money
from palletline.functions.normalize import norm_key, strip_ws
from palletline.operators.dimensions import build_dim_retailer, current_retailers
from palletline.plans.star import Star
from palletline.plans.star_sql import WS, key_sql, star_query
from palletline.sources.csv_feeds import split_list
from palletline.sources.tables import read_table

RECEIVABLES_AS_OF = dt.date(2024, 12, 31)


def customer_experience_by_retailer(spark: SparkSession, root: str) -> DataFrame:
    """Orders, order value, satisfaction, support tickets, lead time and unpaid
    orders per retailer, with the retailer's current region; orders whose
    retailer is not in the dimension form their own group."""
    orders = read_table(spark, root, "order_feedback").withColumn(
        "_k", norm_key("retailer_id"))
    dim = build_dim_retailer(read_table(spark, root, "retailer_stage")).select(
        F.col("retailer_id").alias("_k"), "retailer_key", "us_region")
    per = orders.join(dim, "_k", "left").groupBy("retailer_key", "us_region").agg(
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        F.sum("order_value_usd").cast("decimal(28,2)").alias("order_value"),
        mean_double("satisfaction_score_1_5").alias("avg_satisfaction"),
        sum_long("support_tickets").alias("support_tickets"),
        mean_double("lead_time_days_actual").alias("avg_lead_time_days"),
        count_where(F.col("payment_date").isNull()).alias("unpaid_orders"))
    return per


CUSTOMER_EXPERIENCE_BY_RETAILER_SQL = star_query(f"""
SELECT r.retailer_key, r.us_region, count(*) AS order_count, sum(o.order_value_usd) AS order_value,
       avg(o.satisfaction_score_1_5) AS avg_satisfaction, sum(o.support_tickets) AS support_tickets,
       avg(o.lead_time_days_actual) AS avg_lead_time_days,
       count(*) FILTER (WHERE o.payment_date IS NULL) AS unpaid_orders
FROM order_feedback o LEFT JOIN dim_retailer r ON r.retailer_id = {key_sql('o.retailer_id')}
GROUP BY r.retailer_key, r.us_region
""")


def revenue_by_manufacturer(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units and product-pack rows sold per manufacturer, through the
    brand each manufacturer owns; brands with no manufacturer form their own
    group."""
    facts = Star.unnumbered(spark, root).facts(sku_attrs=["brand"]).withColumn(
        "_brand", F.upper(strip_ws("brand")))
    # One row per manufacturer; the planner broadcasts it when its size allows.
    makers = read_table(spark, root, "manufacturers").select(
        F.upper(strip_ws("brand")).alias("_brand"), "manufacturer_id", "manufacturer_name")
    joined = facts.join(makers, "_brand", "left")
    return joined.groupBy("manufacturer_id", "manufacturer_name").agg(
        sum_money("revenue").alias("total_revenue"), sum_long("units_sold").alias("total_units"),
        F.countDistinct("sku_key").cast("bigint").alias("active_skus"))


REVENUE_BY_MANUFACTURER_SQL = star_query(f"""
SELECT m.manufacturer_id, m.manufacturer_name, sum(f.revenue) AS total_revenue,
       sum(f.units_sold) AS total_units, count(DISTINCT f.sku_key) AS active_skus
FROM facts f JOIN dim_sku s ON s.sku_key = f.sku_key
LEFT JOIN manufacturers m ON upper(trim(m.brand, {WS})) = upper(trim(s.brand, {WS}))
GROUP BY m.manufacturer_id, m.manufacturer_name
""")


def dc_capacity_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Distribution centres, docks, storage and refrigerated share per region, each
    centre's region looked up by its state."""
    regions = read_table(spark, root, "region_map").select(
        "us_region", F.explode(split_list("us_states")).alias("_state")).groupBy(
        F.upper("_state").alias("_state")).agg(F.min("us_region").alias("us_region"))
    sites = read_table(spark, root, "dc_sites").select(
        F.upper(strip_ws("state")).alias("_state"), "dock_doors", "storage_capacity_pallets", "has_refrigeration")
    return sites.join(regions, "_state", "left").groupBy("us_region").agg(
        F.count("*").alias("dc_count"), sum_long("dock_doors").alias("dock_doors"),
        sum_long("storage_capacity_pallets").alias("storage_capacity_pallets"),
        (F.count_if("has_refrigeration") * 100.0 / F.count("*")).cast("double").alias("refrigerated_pct"))


DC_CAPACITY_BY_REGION_SQL = f"""
WITH m AS (SELECT upper(trim(unnest(string_split(us_states, ',')), {WS})) AS state, us_region FROM region_map),
one AS (SELECT state, min(us_region) AS us_region FROM m WHERE state <> '' GROUP BY state)
SELECT o.us_region, count(*) AS dc_count, sum(d.dock_doors) AS dock_doors,
       sum(d.storage_capacity_pallets) AS storage_capacity_pallets,
       100.0 * count(*) FILTER (WHERE d.has_refrigeration) / count(*) AS refrigerated_pct
FROM dc_sites d LEFT JOIN one o ON o.state = upper(trim(d.state, {WS})) GROUP BY o.us_region
"""


def receivables_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Open and overdue order value per customer account against its credit terms.
    Orders without a known account form one group and are never overdue."""
    as_of = F.lit(RECEIVABLES_AS_OF)
    orders = read_table(spark, root, "order_feedback").where(F.col("order_date") <= as_of).select(
        norm_key("retailer_id").alias("_retailer"), "order_date", "payment_date", "order_value_usd")
    retailers = current_retailers(read_table(spark, root, "retailer_stage")).select(
        F.col("retailer_id").alias("_retailer"), F.col("customer_id").alias("_customer"))
    accounts = read_table(spark, root, "customer_accounts").select(
        F.col("customer_id").alias("_customer"), "customer_id", "credit_terms_days")
    owed = orders.join(retailers, "_retailer", "left").join(accounts, "_customer", "left").withColumn(
        "due", F.date_add("order_date", F.col("credit_terms_days"))).withColumn(
        "open", F.col("payment_date").isNull() | (F.col("payment_date") > as_of)).withColumn(
        "overdue", F.coalesce(F.col("open") & (F.col("due") < as_of), F.lit(False)))

    def value(which: str):
        return F.sum(F.when(F.col(which), F.coalesce("order_value_usd", F.lit(0))).otherwise(0)).cast("decimal(28,2)")

    return owed.groupBy("customer_id").agg(
        F.count("*").alias("orders"), count_where(F.col("open")).alias("open_orders"),
        count_where(F.col("overdue")).alias("overdue_orders"), value("open").alias("open_value"),
        value("overdue").alias("overdue_value"), F.min(F.when(F.col("overdue"), F.col("due"))).alias("oldest_due_date"),
        F.avg(F.when(~F.col("open"), F.datediff("payment_date", "order_date"))).alias("avg_days_to_pay"))


RECEIVABLES_BY_CUSTOMER_SQL = star_query(f"""
, o AS (SELECT a.customer_id, o.order_date, o.payment_date, coalesce(o.order_value_usd, 0) AS value,
               o.order_date + a.credit_terms_days AS due,
               (o.payment_date IS NULL OR o.payment_date > DATE '2024-12-31') AS open
        FROM order_feedback o LEFT JOIN dim_retailer r ON r.retailer_id = {key_sql('o.retailer_id')}
        LEFT JOIN customer_accounts a ON a.customer_id = r.customer_id WHERE o.order_date <= DATE '2024-12-31'),
d AS (SELECT *, coalesce(open AND due < DATE '2024-12-31', false) AS overdue FROM o)
SELECT customer_id, count(*) AS orders, count(*) FILTER (WHERE open) AS open_orders,
       count(*) FILTER (WHERE overdue) AS overdue_orders, coalesce(sum(value) FILTER (WHERE open), 0) AS open_value,
       coalesce(sum(value) FILTER (WHERE overdue), 0) AS overdue_value,
       CAST(min(due) FILTER (WHERE overdue) AS DATE) AS oldest_due_date,
       avg(payment_date - order_date) FILTER (WHERE NOT open) AS avg_days_to_pay
FROM d GROUP BY customer_id
""")
