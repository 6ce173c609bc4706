"""Data-quality jobs over the staged feeds and the warehouse built from them.

``*_SQL`` constants restate results in DuckDB SQL for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palletline.operators import quality as Q
from palletline.plans.star import Star
from palletline.plans.star_sql import WS, key_sql, pack_sql, star_query
from palletline.schemas import DEMAND_STAGE_DDL, RETAILER_STAGE_DDL, SKU_STAGE_DDL, column_names
from palletline.session import job_root
from palletline.sources.sinks import append_rows, write_table
from palletline.sources.tables import StagedFeeds, read_table

# Time stamped on alerts raised by the nightly gate.
ALERT_TIME = dt.datetime(2025, 4, 1, 2, 0)
PRICE_TOLERANCE = 0.5


def staging_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows in each staged feed, repeats and NULL-bearing rows included."""
    feeds = StagedFeeds.read(spark, root)
    return Q.row_counts({"stg_dim_skus": feeds.sku, "stg_dim_retailers": feeds.retailer,
                         "stg_fact_sku_demand_daily": feeds.demand})


STAGING_ROW_COUNTS_SQL = """
SELECT 'stg_dim_skus' AS table_name, count(*) AS row_count FROM sku_stage
UNION ALL SELECT 'stg_dim_retailers', count(*) FROM retailer_stage
UNION ALL SELECT 'stg_fact_sku_demand_daily', count(*) FROM demand_stage
"""


def warehouse_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows in each warehouse table after the build."""
    star = Star.unnumbered(spark, root)
    return Q.row_counts({"dw.dim_sku": star.dim_sku, "dw.dim_retailer": star.dim_retailer,
                         "dw.fact_sku_demand_daily": star.facts()}, "object_name", "rows")


WAREHOUSE_ROW_COUNTS_SQL = star_query("""
SELECT 'dw.dim_sku' AS object_name, count(*) AS rows FROM dim_sku
UNION ALL SELECT 'dw.dim_retailer', count(*) FROM dim_retailer
UNION ALL SELECT 'dw.fact_sku_demand_daily', count(*) FROM facts
""")


def missing_keys(spark: SparkSession, root: str) -> DataFrame:
    """Staged demand lines lacking a SKU or a retailer key."""
    return Q.missing_keys(read_table(spark, root, "demand_stage"))


MISSING_KEYS_SQL = f"""
SELECT count(*) FILTER (WHERE sku IS NULL OR trim(sku, {WS}) = '') AS missing_sku,
       count(*) FILTER (WHERE retailer_id IS NULL OR trim(retailer_id, {WS}) = '') AS missing_retailer
FROM demand_stage
"""


def duplicate_natural_keys(spark: SparkSession, root: str) -> DataFrame:
    """Product keys sent more than once within one extract."""
    return Q.duplicate_natural_keys(read_table(spark, root, "sku_stage"))


DUPLICATE_NATURAL_KEYS_SQL = f"""
SELECT file_date, sku, pack_type, count(*) AS cnt, count(DISTINCT row) AS distinct_rows
FROM (SELECT file_date, {key_sql('sku')} AS sku, {pack_sql('pack_type')} AS pack_type,
             row(sku, brand, segment, category, pack_type, avg_price, avg_delivery_days,
                 units_per_pack, packs_per_pallet, units_per_pallet, weight_lbs_per_pallet,
                 requires_refrigeration, shelf_life_days, file_date) AS row
      FROM sku_stage)
WHERE sku IS NOT NULL AND pack_type IS NOT NULL
GROUP BY file_date, sku, pack_type HAVING count(*) > 1
"""


def orphan_facts(spark: SparkSession, root: str) -> DataFrame:
    """Dated demand lines whose product or retailer does not resolve."""
    return Q.orphan_lines(Star.unnumbered(spark, root).resolved())


ORPHAN_FACTS_SQL = star_query("""
SELECT count(*) FILTER (WHERE sku_key IS NULL OR retailer_key IS NULL) AS orphan_count,
       count(*) FILTER (WHERE sku_key IS NULL) AS missing_sku_side,
       count(*) FILTER (WHERE retailer_key IS NULL) AS missing_retailer_side
FROM resolved WHERE date IS NOT NULL
""")


def negative_units(spark: SparkSession, root: str) -> DataFrame:
    """Facts with negative units sold (returns)."""
    return Q.negative_units(Star.unnumbered(spark, root).facts())


NEGATIVE_UNITS_SQL = star_query("""
SELECT count(*) FILTER (WHERE units_sold < 0) AS negative_units_count FROM facts
""")


def price_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Facts priced more than half away from the product's list price."""
    star = Star.read(spark, root)
    return Q.price_mismatch(star.facts(), star.dim_sku, PRICE_TOLERANCE)


PRICE_MISMATCH_SQL = star_query("""
SELECT f.date, f.sku_key, f.retailer_key, f.avg_price AS fact_price, s.avg_price AS dim_price,
       CAST(abs(f.avg_price - s.avg_price) AS DOUBLE) / CAST(s.avg_price AS DOUBLE) AS pct_diff
FROM facts f JOIN dim_sku s ON s.sku_key = f.sku_key
WHERE f.avg_price IS NOT NULL AND s.avg_price > 0
  AND abs(f.avg_price - s.avg_price) > 0.5 * s.avg_price
""")


def fact_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Latest fact date in the warehouse."""
    return Q.freshness(Star.unnumbered(spark, root).facts())


FACT_FRESHNESS_SQL = star_query("SELECT max(date) AS max_fact_date FROM facts")


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows breaking required-key, length, uniqueness and foreign-key rules."""
    star = Star.unnumbered(spark, root)
    feeds = StagedFeeds.read(spark, root)
    return Q.constraint_violations(feeds.sku, feeds.retailer, star.resolved())


def _blank_sql(col: str) -> str:
    return f"({col} IS NULL OR trim({col}, {WS}) = '')"


CONSTRAINT_VIOLATIONS_SQL = star_query(f"""
, sk AS (SELECT file_date, {_blank_sql('sku')} OR {_blank_sql('pack_type')} AS nn,
                coalesce(length(sku) > 50, false) OR coalesce(length(pack_type) > 100, false)
                  OR coalesce(length(brand) > 200, false) OR coalesce(length(segment) > 200, false)
                  OR coalesce(length(category) > 200, false) AS ln
         FROM sku_stage),
rt AS (SELECT {_blank_sql('retailer_id')} AS nn,
              coalesce(length(retailer_id) > 50, false) OR coalesce(length(customer_id) > 50, false)
              OR coalesce(length(account_status) > 50, false) OR coalesce(length(us_region) > 100, false)
              OR coalesce(length(channel) > 100, false) OR coalesce(length(customer_name) > 300, false)
                AS ln
       FROM retailer_stage),
sk_u AS (SELECT coalesce(sum(c - 1), 0) AS u FROM (
           SELECT count(*) AS c FROM sku_n WHERE sku IS NOT NULL AND pack_type IS NOT NULL
           GROUP BY file_date, sku, pack_type)),
rt_u AS (SELECT coalesce(sum(c - 1), 0) AS u FROM (
           SELECT count(*) AS c FROM ret_n WHERE retailer_id IS NOT NULL
           GROUP BY file_date, retailer_id)),
dm AS (SELECT date IS NULL OR {_blank_sql('sku')} OR {_blank_sql('pack_type')}
              OR {_blank_sql('retailer_id')} AS nn,
              sku_key IS NULL OR retailer_key IS NULL AS unresolved
       FROM resolved)
SELECT 'sku_stage' AS table_name, 'not_null' AS rule, count(*) FILTER (WHERE nn) AS violations FROM sk
UNION ALL SELECT 'sku_stage', 'length', count(*) FILTER (WHERE ln) FROM sk
UNION ALL SELECT 'sku_stage', 'unique', u FROM sk_u
UNION ALL SELECT 'retailer_stage', 'not_null', count(*) FILTER (WHERE nn) FROM rt
UNION ALL SELECT 'retailer_stage', 'length', count(*) FILTER (WHERE ln) FROM rt
UNION ALL SELECT 'retailer_stage', 'unique', u FROM rt_u
UNION ALL SELECT 'demand_stage', 'not_null', count(*) FILTER (WHERE nn) FROM dm
UNION ALL SELECT 'demand_stage', 'foreign_key', count(*) FILTER (WHERE NOT nn AND unresolved) FROM dm
""")


def _gate(spark: SparkSession, root: str) -> DataFrame:
    star = Star.read(spark, root)
    return Q.quality_gate(star.dim_sku, star.dim_retailer, star.facts())


def enforce_gate(gate: DataFrame) -> None:
    """Stop the load when any gate check failed (the gate has a handful of rows)."""
    failed = [r["check_name"] for r in gate.where(F.col("status") == "fail")
              .select("check_name").collect()]
    if failed:
        raise Q.QualityGateFailed(f"quality gate failed: {', '.join(sorted(failed))}")


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Gate over the built warehouse; the result is written, and a failing check stops the load."""
    written = write_table(_gate(spark, root), job_root(spark, root, "quality") + "/quality_gate")
    enforce_gate(written)
    return written


QUALITY_GATE_SQL = star_query("""
, c AS (SELECT (SELECT count(*) FROM dim_sku) AS ds, (SELECT count(*) FROM dim_retailer) AS dr,
               (SELECT count(*) FROM facts) AS fr,
               (SELECT count(*) FROM facts f WHERE f.sku_key NOT IN (SELECT sku_key FROM dim_sku)
                  OR f.retailer_key NOT IN (SELECT retailer_key FROM dim_retailer)) AS orph,
               (SELECT count(*) FROM facts WHERE units_sold < 0) AS neg)
SELECT 'dim_sku_rows' AS check_name, ds AS value, CASE WHEN ds = 0 THEN 'fail' ELSE 'pass' END AS status FROM c
UNION ALL SELECT 'dim_retailer_rows', dr, CASE WHEN dr = 0 THEN 'fail' ELSE 'pass' END FROM c
UNION ALL SELECT 'fact_rows', fr, CASE WHEN fr = 0 THEN 'fail' ELSE 'pass' END FROM c
UNION ALL SELECT 'orphan_facts', orph, CASE WHEN orph > 0 THEN 'fail' ELSE 'pass' END FROM c
UNION ALL SELECT 'negative_units', neg, CASE WHEN neg > 0 THEN 'warn' ELSE 'pass' END FROM c
""")


def column_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Percent of non-NULL values of every column of the three staged feeds."""
    feeds = StagedFeeds.read(spark, root)
    return Q.column_completeness({"sku_stage": feeds.sku, "retailer_stage": feeds.retailer,
                                  "demand_stage": feeds.demand})


def _completeness_sql() -> str:
    parts = []
    for table, ddl in (("sku_stage", SKU_STAGE_DDL), ("retailer_stage", RETAILER_STAGE_DDL),
                       ("demand_stage", DEMAND_STAGE_DDL)):
        for column in column_names(ddl):
            parts.append(f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
                         f"100.0 * count({column}) / count(*) AS pct_non_null FROM {table}")
    return "\nUNION ALL ".join(parts)


COLUMN_COMPLETENESS_SQL = _completeness_sql()


def quality_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alert rows for failed or warned gate checks, appended to the alert table."""
    alerts = Q.quality_alerts(_gate(spark, root), ALERT_TIME)
    path = job_root(spark, root, "quality") + "/quality_alerts"
    batch = write_table(alerts, path + "_batch")
    append_rows(batch, path)
    return batch


def fact_grain_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Grain cells (day, product-pack, retailer) holding more than one fact."""
    return Q.fact_grain_repeats(Star.read(spark, root).facts())


FACT_GRAIN_REPEATS_SQL = star_query("""
SELECT date, sku_key, retailer_key, count(*) AS fact_count,
       count(DISTINCT (units_sold, delivered_qty, pallets_shipped, weight_lbs_shipped,
                       stock_available, avg_price, revenue, promotion_flag, avg_delivery_days))
           AS distinct_rows
FROM facts GROUP BY date, sku_key, retailer_key HAVING count(*) > 1
""")


def dc_state_mapping_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Distribution centres whose state is unmapped or whose region disagrees with the map."""
    return Q.dc_state_mapping_gaps(read_table(spark, root, "dc_sites"),
                                   read_table(spark, root, "region_map"))


DC_STATE_MAPPING_GAPS_SQL = f"""
WITH m AS (SELECT DISTINCT upper(trim(s, {WS})) AS st, us_region AS mapped
           FROM (SELECT us_region, unnest(string_split(us_states, ',')) AS s FROM region_map)
           WHERE trim(s, {WS}) <> ''),
j AS (SELECT d.facility_id, d.state, d.us_region, min(m.mapped) AS mapped_region,
             count(m.mapped) AS n, count(*) FILTER (WHERE m.mapped = d.us_region) AS hit
      FROM dc_sites d LEFT JOIN m ON m.st = upper(trim(d.state, {WS}))
      GROUP BY d.facility_id, d.state, d.us_region)
SELECT facility_id, state, us_region, mapped_region,
       CASE WHEN n = 0 THEN 'unmapped_state' ELSE 'region_mismatch' END AS issue
FROM j WHERE n = 0 OR hit = 0
"""
