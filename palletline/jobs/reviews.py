"""Review jobs: the quarter's scorecard, and revenue by region on the day of sale.

``*_SQL`` constants restate results in DuckDB SQL for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palletline.operators import reviews as R
from palletline.operators.dimensions import (
    RETAILER_SPEC,
    accepted_states,
    normalize_retailer_stage,
    version_history,
)
from palletline.plans.star import Star
from palletline.plans.star_sql import star_query
from palletline.session import job_root
from palletline.sources.sinks import write_table
from palletline.sources.tables import read_table

QUARTER = dt.date(2024, 10, 1), dt.date(2024, 12, 31)
REVIEWED_CATEGORIES = ["Snacks", "Beverages", "Dairy"]


def quarterly_business_review(spark: SparkSession, root: str) -> DataFrame:
    """The quarter's scorecard per region and channel for the reviewed categories."""
    return R.quarterly_review(Star.unnumbered(spark, root), *QUARTER, REVIEWED_CATEGORIES)


QUARTERLY_BUSINESS_REVIEW_SQL = star_query("""
, f AS (SELECT r.us_region, r.channel, s.sku, f.retailer_key, f.revenue, f.units_sold, f.date >= DATE '2024-10-01' AS now
        FROM facts f JOIN dim_sku s ON s.sku_key = f.sku_key JOIN dim_retailer r ON r.retailer_key = f.retailer_key
        WHERE s.category IN ('Snacks', 'Beverages', 'Dairy')
          AND (f.date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31' OR f.date BETWEEN DATE '2023-10-01' AND DATE '2023-12-31')),
total AS (SELECT us_region, channel, sum(revenue) FILTER (WHERE now) AS total_revenue,
                 sum(revenue) FILTER (WHERE NOT now) AS last_year,
                 count(DISTINCT retailer_key) FILTER (WHERE now AND units_sold > 0) AS active
          FROM f GROUP BY ALL HAVING count(*) FILTER (WHERE now) > 0),
product AS (SELECT us_region, channel, sku, coalesce(sum(revenue), 0) AS revenue,
                   row_number() OVER (PARTITION BY us_region, channel ORDER BY coalesce(sum(revenue), 0) DESC, sku DESC) AS place
            FROM f WHERE now GROUP BY us_region, channel, sku),
retailer AS (SELECT us_region, channel, coalesce(sum(revenue), 0) AS revenue,
                    rank() OVER (PARTITION BY us_region, channel ORDER BY coalesce(sum(revenue), 0) DESC) AS place,
                    count(*) OVER (PARTITION BY us_region, channel) AS n
             FROM f WHERE now GROUP BY us_region, channel, retailer_key),
tenth AS (SELECT us_region, channel, sum(revenue) AS revenue FROM retailer WHERE place <= greatest(1, n // 10) GROUP BY ALL),
known AS (SELECT us_region, channel, count(*) AS n FROM dim_retailer GROUP BY ALL)
SELECT t.us_region, t.channel, t.total_revenue, t.last_year AS revenue_last_year,
       CASE WHEN coalesce(t.last_year, 0) = 0 THEN 0.0
            ELSE (coalesce(t.total_revenue, 0) - t.last_year)::DOUBLE / t.last_year::DOUBLE * 100 END AS yoy_growth_pct,
       p.sku AS top_sku, p.revenue AS top_sku_revenue, t.active AS active_retailers,
       k.n - t.active AS inactive_retailers, e.revenue AS top_tenth_revenue
FROM total t
JOIN product p ON p.place = 1 AND p.us_region IS NOT DISTINCT FROM t.us_region AND p.channel IS NOT DISTINCT FROM t.channel
JOIN tenth e ON e.us_region IS NOT DISTINCT FROM t.us_region AND e.channel IS NOT DISTINCT FROM t.channel
JOIN known k ON k.us_region IS NOT DISTINCT FROM t.us_region AND k.channel IS NOT DISTINCT FROM t.channel
""")


def revenue_by_region_at_sale(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by region on the day of sale beside revenue by current region; also
    writes the retailer history with the first and last day of each version."""
    states = accepted_states(normalize_retailer_stage(read_table(spark, root, "retailer_stage")), RETAILER_SPEC)
    history = write_table(version_history(states, RETAILER_SPEC).select(
        "retailer_id", "attrs.*", "valid_from", "valid_to"), job_root(spark, root, "history") + "/retailer_history")
    # What was sold before a retailer's first extract belongs to its first version.
    first = history.groupBy("retailer_id").agg(F.min("valid_from").alias("first"))
    open_start = history.join(first, "retailer_id").withColumn(
        "valid_from", F.when(F.col("valid_from") > F.col("first"), F.col("valid_from")))
    return R.revenue_by_region_at_sale(Star.unnumbered(spark, root), open_start)


REVENUE_BY_REGION_AT_SALE_SQL = star_query("""
, version AS (
  SELECT retailer_id, attrs.us_region AS region, lead(file_date) OVER known AS until,
         CASE WHEN row_number() OVER known > 1 THEN file_date END AS since
  FROM ret_acc WINDOW known AS (PARTITION BY retailer_id ORDER BY file_date)),
sold AS (
  SELECT f.revenue, r.us_region AS current_region, v.region AS region_then
  FROM facts f JOIN dim_retailer r ON r.retailer_key = f.retailer_key
  JOIN version v ON v.retailer_id = r.retailer_id AND (v.since IS NULL OR f.date >= v.since)
                AND (v.until IS NULL OR f.date < v.until))
SELECT us_region, sum(revenue) FILTER (WHERE part = 1) AS revenue_at_sale,
       sum(revenue) FILTER (WHERE part = 2) AS revenue_current
FROM (SELECT region_then AS us_region, revenue, 1 AS part FROM sold
      UNION ALL SELECT current_region, revenue, 2 FROM sold)
GROUP BY us_region
""")
