"""Measure jobs: the dashboard's named measures under fixed groupings.

Each job evaluates measures from the measure library over the star built
from a source folder's staged feeds.  ``*_SQL`` constants restate the
result in DuckDB SQL over the raw tables for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from palletline.functions.arith import count_where, ratio_or_zero, sum_money
from palletline.operators import measures as M
from palletline.operators.numbering import exact_quantile, rank_desc
from palletline.plans.star import DEFAULT_FACT_LOAD_TS, Star, ts_literal
from palletline.plans.star_sql import star_query

MEASURE_AS_OF = dt.date(2024, 12, 15)
RECENCY_AS_OF = dt.date(2025, 4, 2)


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.trunc("date", "month").cast("date"))


def sales_measures_by_category_month(spark: SparkSession, root: str) -> DataFrame:
    """Basic sales measures by category and month, plus a grand-total row."""
    star = Star.unnumbered(spark, root)
    facts = _with_month(star.facts(sku_attrs=["category"]))
    names = ["total_revenue", "total_units_sold", "total_pallets_shipped", "total_weight_shipped",
             "avg_price_per_unit", "transaction_count", "unique_days", "unique_skus",
             "unique_retailers", "avg_daily_revenue", "revenue_per_sku", "revenue_per_retailer",
             "avg_units_per_transaction", "avg_revenue_per_transaction", "avg_revenue_per_day"]
    out = M.evaluate(star, names, by=["category", "month"], facts=facts,
                     grouping_sets=[["category", "month"], []])
    return out.select(
        "category", "month", (F.col("grouping_id") == 3).alias("is_total"),
        F.col("total_revenue"), F.col("total_units_sold").alias("total_units"),
        F.col("total_pallets_shipped").alias("total_pallets"),
        F.col("total_weight_shipped").alias("total_weight"), *names[4:])


_DIV = "CASE WHEN coalesce({b}, 0) = 0 THEN 0.0 ELSE CAST({a} AS DOUBLE) / {b} END"

SALES_MEASURES_BY_CATEGORY_MONTH_SQL = star_query(f"""
, f2 AS (SELECT f.*, s.category, CAST(date_trunc('month', f.date) AS DATE) AS month
         FROM facts f JOIN dim_sku s ON s.sku_key = f.sku_key),
g AS (
  SELECT category, month, grouping(category, month) = 3 AS is_total,
         sum(revenue) AS total_revenue, sum(units_sold) AS total_units,
         sum(pallets_shipped) AS total_pallets, sum(weight_lbs_shipped) AS total_weight,
         avg(avg_price) AS avg_price_per_unit, count(*) AS transaction_count,
         count(DISTINCT date) AS unique_days, count(DISTINCT sku_key) AS unique_skus,
         count(DISTINCT retailer_key) AS unique_retailers,
         count(DISTINCT date) FILTER (WHERE revenue IS NOT NULL) AS rev_days,
         sum(units_sold) AS u, count(*) AS n
  FROM f2 GROUP BY GROUPING SETS ((category, month), ()))
SELECT category, month, is_total, total_revenue, total_units, total_pallets, total_weight,
       avg_price_per_unit, transaction_count, unique_days, unique_skus, unique_retailers,
       CASE WHEN rev_days = 0 THEN NULL ELSE CAST(total_revenue AS DOUBLE) / rev_days END
           AS avg_daily_revenue,
       {_DIV.format(a='total_revenue', b='unique_skus')} AS revenue_per_sku,
       {_DIV.format(a='total_revenue', b='unique_retailers')} AS revenue_per_retailer,
       {_DIV.format(a='u', b='n')} AS avg_units_per_transaction,
       {_DIV.format(a='total_revenue', b='n')} AS avg_revenue_per_transaction,
       {_DIV.format(a='total_revenue', b='unique_days')} AS avg_revenue_per_day
FROM g
""")


def promo_measures_by_brand(spark: SparkSession, root: str) -> DataFrame:
    """Promoted and non-promoted revenue, units and their ratios by brand."""
    star = Star.unnumbered(spark, root)
    out = M.evaluate(star, ["total_revenue", "promo_revenue", "promo_units", "non_promo_revenue",
                            "promo_revenue_percent", "promo_impact"], by=["brand"])
    return out.withColumnRenamed("promo_revenue_percent", "promo_revenue_pct")


PROMO_MEASURES_BY_BRAND_SQL = star_query(f"""
, b AS (
  SELECT s.brand, sum(f.revenue) AS total_revenue,
         sum(f.revenue) FILTER (WHERE f.promotion_flag) AS promo_revenue,
         sum(f.units_sold) FILTER (WHERE f.promotion_flag) AS promo_units,
         sum(f.revenue) FILTER (WHERE NOT coalesce(f.promotion_flag, false)) AS non_promo_revenue
  FROM facts f JOIN dim_sku s ON s.sku_key = f.sku_key GROUP BY s.brand)
SELECT brand, total_revenue, promo_revenue, promo_units, non_promo_revenue,
       {_DIV.format(a='promo_revenue', b='total_revenue')} * 100 AS promo_revenue_pct,
       {_DIV.format(a='promo_revenue', b='non_promo_revenue')} * 100 AS promo_impact
FROM b
""")


def fulfilment_measures_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Delivered quantity, fulfilment and fill rates, stock, delivery days and
    days of inventory by retailer region."""
    star = Star.unnumbered(spark, root)
    out = M.evaluate(star, ["total_delivered", "total_units_sold", "fulfillment_rate", "fill_rate",
                            "avg_stock_available", "avg_delivery_days", "unique_days",
                            "days_inventory_outstanding"], by=["us_region"])
    return out.withColumnRenamed("total_units_sold", "total_units")


FULFILMENT_MEASURES_BY_REGION_SQL = star_query(f"""
, b AS (
  SELECT r.us_region, sum(f.delivered_qty) AS total_delivered, sum(f.units_sold) AS total_units,
         avg(f.stock_available) AS avg_stock_available,
         avg(f.avg_delivery_days) AS avg_delivery_days, count(DISTINCT f.date) AS unique_days
  FROM facts f JOIN dim_retailer r ON r.retailer_key = f.retailer_key GROUP BY r.us_region)
SELECT us_region, total_delivered, total_units,
       {_DIV.format(a='total_delivered', b='(coalesce(total_delivered, 0) + coalesce(total_units, 0))')} * 100
           AS fulfillment_rate,
       {_DIV.format(a='total_delivered', b='total_units')} * 100 AS fill_rate,
       avg_stock_available, avg_delivery_days, unique_days,
       {_DIV.format(a='avg_stock_available', b=_DIV.format(a='total_units', b='unique_days'))}
           AS days_inventory_outstanding
FROM b
""")

# The slicer selection of the sliced-measures report.
REPORT_SLICERS = M.Slicers(
    values={"us_region": ["South", "West"], "channel": ["Discount", "Retail"],
            "pack_type": ["Carton", "Single"], "promotion_flag": [False]},
    date_range=(dt.date(2024, 1, 1), dt.date(2024, 6, 30)))


def sliced_category_measures(spark: SparkSession, root: str) -> DataFrame:
    """Revenue under multi-value slicers by category, promoted revenue that
    overrides the promotion slicer, and stock extremes that ignore them all."""
    star = Star.unnumbered(spark, root)
    return M.evaluate(star, ["total_revenue", "promo_revenue", "max_stock_level",
                             "min_stock_level"], by=["category"], slicers=REPORT_SLICERS)


SLICED_CATEGORY_MEASURES_SQL = star_query("""
, x AS (
  SELECT f.*, s.category, s.pack_type, r.us_region, r.channel,
         f.date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
           AND r.us_region IN ('South', 'West') AND r.channel IN ('Discount', 'Retail')
           AND s.pack_type IN ('Carton', 'Single') AS base_ok
  FROM facts f JOIN dim_sku s ON s.sku_key = f.sku_key
  JOIN dim_retailer r ON r.retailer_key = f.retailer_key)
SELECT category,
       sum(revenue) FILTER (WHERE base_ok AND promotion_flag = false) AS total_revenue,
       sum(revenue) FILTER (WHERE base_ok AND promotion_flag) AS promo_revenue,
       (SELECT max(stock_available) FROM facts) AS max_stock_level,
       (SELECT min(stock_available) FROM facts) AS min_stock_level
FROM x GROUP BY category
HAVING count(*) FILTER (WHERE base_ok AND promotion_flag = false) > 0
""")


def date_hierarchy_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and units by year, quarter, month and day with every subtotal."""
    facts = Star.unnumbered(spark, root).facts().select(
        F.year("date").alias("year"), F.quarter("date").alias("quarter"),
        F.month("date").alias("month"), "date", "revenue", "units_sold")
    rolled = facts.rollup("year", "quarter", "month", "date").agg(
        F.grouping_id().alias("_gid"), sum_money("revenue").alias("total_revenue"),
        F.sum("units_sold").cast("bigint").alias("total_units"))
    level = (F.when(F.col("_gid") == 0, "day").when(F.col("_gid") == 1, "month")
             .when(F.col("_gid") == 3, "quarter").when(F.col("_gid") == 7, "year")
             .otherwise("total"))
    return rolled.select(level.alias("level"), "year", "quarter", "month", "date",
                         "total_revenue", "total_units")


DATE_HIERARCHY_ROLLUP_SQL = star_query("""
SELECT CASE grouping(y, q, m, date) WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'quarter'
            WHEN 7 THEN 'year' ELSE 'total' END AS level,
       y AS year, q AS quarter, m AS month, date, sum(revenue) AS total_revenue,
       sum(units_sold) AS total_units
FROM (SELECT *, year(date) AS y, quarter(date) AS q, month(date) AS m FROM facts)
GROUP BY ROLLUP (y, q, m, date)
""")


def quality_measures_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly negative-unit, zero-stock and slow-delivery counts and the quality score."""
    star = Star.unnumbered(spark, root)
    facts = _with_month(star.facts())
    return M.evaluate(star, ["negative_units_count", "zero_stock_count", "high_delivery_count",
                             "transaction_count", "data_quality_score"], by=["month"], facts=facts)


QUALITY_MEASURES_BY_MONTH_SQL = star_query("""
SELECT CAST(date_trunc('month', date) AS DATE) AS month,
       count(*) FILTER (WHERE units_sold < 0) AS negative_units_count,
       count(*) FILTER (WHERE coalesce(stock_available, 0) = 0) AS zero_stock_count,
       count(*) FILTER (WHERE avg_delivery_days > 5) AS high_delivery_count,
       count(*) AS transaction_count,
       (1 - (count(*) FILTER (WHERE units_sold < 0)
             + count(*) FILTER (WHERE coalesce(stock_available, 0) = 0)) / count(*)) * 100
           AS data_quality_score
FROM facts GROUP BY 1
""")


def load_recency_measures(spark: SparkSession, root: str) -> DataFrame:
    """Last load time of the product dimension and facts loaded since yesterday's midnight."""
    star = Star.unnumbered(spark, root)
    last = star.dim_sku.agg(F.max("load_date").alias("last_load_time"))
    since = F.date_sub(F.lit(RECENCY_AS_OF), 1).cast("timestamp_ntz")
    recent = star.facts().select(ts_literal(DEFAULT_FACT_LOAD_TS).alias("load_date")).agg(
        count_where(F.col("load_date") >= since).alias("records_last_24h"))
    return last.crossJoin(recent)


LOAD_RECENCY_MEASURES_SQL = star_query("""
SELECT (SELECT max(load_date) FROM dim_sku) AS last_load_time,
       (SELECT count(*) FROM facts
        WHERE TIMESTAMP '2025-04-01 02:00:00' >= TIMESTAMP '2025-04-01 00:00:00') AS records_last_24h
""")


def retailer_activity_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Retailers with a positive sale per month and the rest of the retailer dimension."""
    star = Star.unnumbered(spark, root)
    active = M.evaluate(star, ["active_retailers"], by=["month"], facts=_with_month(star.facts()))
    dim_rows = star.dim_retailer.agg(F.count(F.lit(1)).alias("_dim_rows"))
    return active.crossJoin(dim_rows).select(
        "month", "active_retailers",
        (F.col("_dim_rows") - F.col("active_retailers")).cast("bigint").alias("inactive_retailers"))


RETAILER_ACTIVITY_BY_MONTH_SQL = star_query("""
SELECT CAST(date_trunc('month', date) AS DATE) AS month,
       count(DISTINCT retailer_key) FILTER (WHERE units_sold > 0) AS active_retailers,
       (SELECT count(*) FROM dim_retailer)
         - count(DISTINCT retailer_key) FILTER (WHERE units_sold > 0) AS inactive_retailers
FROM facts GROUP BY 1
""")


def revenue_concentration_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of the top tenth of retailers in each region and its share."""
    star = Star.read(spark, root)
    per_retailer = star.facts(retailer_attrs=["us_region"]).groupBy("us_region", "retailer_key").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("total"), F.sum("revenue").alias("_raw"))
    # Ranks within a region come from range-partitioned running counts, so a
    # region holding most retailers is still ranked by many tasks.
    ranked = rank_desc(per_retailer, "total", "_rank", by=["us_region"])
    sizes = per_retailer.groupBy("us_region").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_retailers")).withColumn(
        "k", F.greatest(F.lit(1), F.floor(F.col("n_retailers") / 10)).cast("bigint"))
    joined = ranked.join(sizes, ranked.us_region.eqNullSafe(sizes.us_region)).drop(
        sizes.us_region)
    out = joined.groupBy("us_region").agg(
        F.first("n_retailers").alias("n_retailers"), F.first("k").alias("k"),
        F.sum(F.when(F.col("_rank") <= F.col("k"), F.col("total"))).cast("decimal(28,4)")
        .alias("top_revenue"),
        F.sum("_raw").cast("decimal(28,4)").alias("region_revenue"))
    return out.select("us_region", "n_retailers", "k", "top_revenue", "region_revenue",
                      (ratio_or_zero(F.col("top_revenue"), F.col("region_revenue")) * 100)
                      .alias("concentration_pct"))


REVENUE_CONCENTRATION_BY_REGION_SQL = star_query("""
, t AS (
  SELECT r.us_region, f.retailer_key, coalesce(sum(f.revenue), 0) AS total, sum(f.revenue) AS raw
  FROM facts f JOIN dim_retailer r ON r.retailer_key = f.retailer_key
  GROUP BY r.us_region, f.retailer_key),
rk AS (
  SELECT *, rank() OVER (PARTITION BY us_region ORDER BY total DESC) AS rnk,
         count(*) OVER (PARTITION BY us_region) AS n FROM t)
SELECT us_region, any_value(n) AS n_retailers, greatest(1, floor(any_value(n) / 10)) AS k,
       sum(total) FILTER (WHERE rnk <= greatest(1, floor(n / 10))) AS top_revenue,
       sum(raw) AS region_revenue,
       CASE WHEN coalesce(sum(raw), 0) = 0 THEN 0.0
            ELSE 100.0 * coalesce(sum(total) FILTER (WHERE rnk <= greatest(1, floor(n / 10))), 0)
                 / sum(raw) END AS concentration_pct
FROM rk GROUP BY us_region
""")


def dimension_diversity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct channels and regions of the retailer dimension and the sum of category totals."""
    star = Star.unnumbered(spark, root)
    diversity = star.dim_retailer.agg(
        F.countDistinct(F.struct("channel")).cast("bigint").alias("channel_diversity"),
        F.countDistinct(F.struct("us_region")).cast("bigint").alias("regional_diversity"))
    by_cat = star.facts(sku_attrs=["category"]).groupBy("category").agg(
        F.sum("revenue").alias("_cat")).agg(sum_money("_cat").alias("revenue_by_cat"))
    return diversity.crossJoin(by_cat)


DIMENSION_DIVERSITY_SQL = star_query("""
SELECT (SELECT count(DISTINCT coalesce(channel, chr(0))) FROM dim_retailer) AS channel_diversity,
       (SELECT count(DISTINCT coalesce(us_region, chr(0))) FROM dim_retailer) AS regional_diversity,
       (SELECT sum(c) FROM (SELECT sum(f.revenue) AS c FROM facts f
                            JOIN dim_sku s ON s.sku_key = f.sku_key GROUP BY s.category))
           AS revenue_by_cat
""")


def time_intelligence_by_category(spark: SparkSession, root: str) -> DataFrame:
    """This month, last month, growth and the last 7 and 30 days of revenue by category."""
    star = Star.unnumbered(spark, root)
    out = M.evaluate(star, ["revenue_this_month", "revenue_last_month", "mom_growth_percent",
                            "revenue_last_7_days", "revenue_last_30_days"],
                     by=["category"], as_of=MEASURE_AS_OF)
    return out.withColumnRenamed("mom_growth_percent", "mom_growth_pct")


TIME_INTELLIGENCE_BY_CATEGORY_SQL = star_query("""
, b AS (
  SELECT s.category,
         sum(f.revenue) FILTER (WHERE date_trunc('month', f.date) = DATE '2024-12-01') AS this_m,
         sum(f.revenue) FILTER (WHERE date_trunc('month', f.date) = DATE '2024-11-01') AS last_m,
         sum(f.revenue) FILTER (WHERE f.date >= DATE '2024-12-08') AS d7,
         sum(f.revenue) FILTER (WHERE f.date >= DATE '2024-11-15') AS d30
  FROM facts f JOIN dim_sku s ON s.sku_key = f.sku_key GROUP BY s.category)
SELECT category, this_m AS revenue_this_month, last_m AS revenue_last_month,
       CASE WHEN coalesce(last_m, 0) = 0 THEN 0.0
            ELSE CAST(coalesce(this_m, 0) - last_m AS DOUBLE) / last_m * 100 END AS mom_growth_pct,
       d7 AS revenue_last_7_days, d30 AS revenue_last_30_days
FROM b
""")


def yoy_growth_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue against the same calendar month a year earlier."""
    out = M.period_comparison(Star.unnumbered(spark, root), 12, current_null_as_zero=True)
    return out.select(F.col("period").alias("month"), "revenue",
                      F.col("previous_revenue").alias("revenue_last_year"),
                      F.col("growth_pct").alias("yoy_growth_pct"))


YOY_GROWTH_BY_MONTH_SQL = star_query("""
, m AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, sum(revenue) AS revenue
        FROM facts GROUP BY 1)
SELECT a.month, a.revenue, b.revenue AS revenue_last_year,
       CASE WHEN coalesce(b.revenue, 0) = 0 THEN 0.0
            ELSE CAST(coalesce(a.revenue, 0) - b.revenue AS DOUBLE) / b.revenue * 100 END
           AS yoy_growth_pct
FROM m a LEFT JOIN m b ON b.month = a.month - INTERVAL 12 MONTH
""")


def mom_growth_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Each month's revenue growth against the calendar month before it."""
    out = M.period_comparison(Star.unnumbered(spark, root), 1)
    return out.select(F.col("period").alias("month"), "revenue",
                      F.col("previous_revenue").alias("prev_month_revenue"), "growth_pct")


MOM_GROWTH_BY_MONTH_SQL = star_query("""
, m AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, sum(revenue) AS revenue
        FROM facts GROUP BY 1)
SELECT a.month, a.revenue, b.revenue AS prev_month_revenue,
       CASE WHEN coalesce(b.revenue, 0) = 0 THEN 0.0
            ELSE CAST(a.revenue - b.revenue AS DOUBLE) / b.revenue * 100 END AS growth_pct
FROM m a LEFT JOIN m b ON b.month = a.month - INTERVAL 1 MONTH
""")


def _top_member(facts: DataFrame, group: str, member: str, out_name: str, out_rev: str
                ) -> DataFrame:
    """Per ``group``: the ``member`` with the greatest revenue (NULL read as
    0), ties to the greatest member; NULL members never win.  Member totals
    are one aggregate; the pick is a ``max`` over (total, member) structs."""
    totals = facts.groupBy(group, member).agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,4)").alias("_t"))
    best = totals.groupBy(group).agg(F.max(F.when(
        F.col(member).isNotNull(), F.struct(F.col("_t"), F.col(member)))).alias("_best"))
    return best.select(group, F.col(f"_best.{member}").alias(out_name),
                       F.col("_best._t").alias(out_rev))


def top_category_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Highest-revenue category within each retailer region."""
    facts = Star.unnumbered(spark, root).facts(sku_attrs=["category"], retailer_attrs=["us_region"])
    return _top_member(facts, "us_region", "category", "top_category", "top_category_revenue")


def _top_member_sql(group: str, member: str, name: str, rev: str, join: str) -> str:
    return star_query(f"""
, t AS (SELECT {group}, {member}, coalesce(sum(f.revenue), 0) AS total
        FROM facts f {join} GROUP BY {group}, {member}),
w AS (SELECT {group}, {member}, total,
             row_number() OVER (PARTITION BY {group} ORDER BY total DESC, {member} DESC) AS rn
      FROM t WHERE {member} IS NOT NULL)
SELECT g.{group}, w.{member} AS {name}, w.total AS {rev}
FROM (SELECT DISTINCT {group} FROM t) g LEFT JOIN w ON w.{group} IS NOT DISTINCT FROM g.{group} AND w.rn = 1
""")


_BOTH = ("JOIN dim_sku s ON s.sku_key = f.sku_key "
         "JOIN dim_retailer r ON r.retailer_key = f.retailer_key")

TOP_CATEGORY_BY_REGION_SQL = _top_member_sql("us_region", "category", "top_category",
                                             "top_category_revenue", _BOTH)


def top_sku_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Highest-revenue SKU code, pack types combined, within each channel."""
    facts = Star.unnumbered(spark, root).facts(sku_attrs=["sku"], retailer_attrs=["channel"])
    return _top_member(facts, "channel", "sku", "top_sku", "top_sku_revenue")


TOP_SKU_BY_CHANNEL_SQL = _top_member_sql("channel", "sku", "top_sku", "top_sku_revenue", _BOTH)


def top_retailer_name_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Highest-revenue retailer name per region, namesakes merged."""
    facts = Star.unnumbered(spark, root).facts(retailer_attrs=["customer_name", "us_region"])
    return _top_member(facts, "us_region", "customer_name", "top_retailer_name",
                       "top_retailer_revenue")


TOP_RETAILER_NAME_BY_REGION_SQL = _top_member_sql(
    "us_region", "customer_name", "top_retailer_name", "top_retailer_revenue",
    "JOIN dim_retailer r ON r.retailer_key = f.retailer_key")


def last_member_revenue_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of the alphabetically last category and channel in each region."""
    facts = Star.unnumbered(spark, root).facts(sku_attrs=["category"],
                                         retailer_attrs=["us_region", "channel"])
    cells = facts.groupBy("us_region", "category", "channel").agg(F.sum("revenue").alias("_rev"))
    region = Window.partitionBy("us_region")
    marked = cells.select("*", F.max("category").over(region).alias("last_category"),
                          F.max("channel").over(region).alias("last_channel"))
    return marked.groupBy("us_region").agg(
        F.first("last_category").alias("last_category"),
        sum_money(F.when(F.col("category") == F.col("last_category"), F.col("_rev")))
        .alias("category_revenue"),
        F.first("last_channel").alias("last_channel"),
        sum_money(F.when(F.col("channel") == F.col("last_channel"), F.col("_rev")))
        .alias("channel_revenue"),
        sum_money("_rev").alias("region_revenue"))


LAST_MEMBER_REVENUE_BY_REGION_SQL = star_query(f"""
, x AS (SELECT r.us_region, s.category, r.channel, f.revenue FROM facts f {_BOTH}),
m AS (SELECT us_region, max(category) AS lc, max(channel) AS lch FROM x GROUP BY us_region)
SELECT m.us_region, m.lc AS last_category,
       sum(x.revenue) FILTER (WHERE x.category = m.lc) AS category_revenue,
       m.lch AS last_channel,
       sum(x.revenue) FILTER (WHERE x.channel = m.lch) AS channel_revenue,
       sum(x.revenue) AS region_revenue
FROM x JOIN m ON m.us_region IS NOT DISTINCT FROM x.us_region
GROUP BY m.us_region, m.lc, m.lch
""")


def sku_revenue_rank(spark: SparkSession, root: str) -> DataFrame:
    """Rank of every product-pack row by revenue and by units, with a descending
    percent rank; unsold rows count as zero."""
    star = Star.read(spark, root)
    totals = star.facts().groupBy("sku_key").agg(F.sum("revenue").alias("_r"),
                                                  F.sum("units_sold").alias("_u"))
    rows = (star.dim_sku.select("sku_key", "sku", "pack_type").join(totals, "sku_key", "left")
            .select("sku_key", "sku", "pack_type",
                    F.coalesce(F.col("_r"), F.lit(0)).cast("decimal(28,4)").alias("total_revenue"),
                    F.coalesce(F.col("_u"), F.lit(0)).cast("bigint").alias("total_units")))
    ranked = rank_desc(rank_desc(rows, "total_revenue", "revenue_rank"), "total_units", "sales_rank")
    n = star.dim_sku.agg(F.count(F.lit(1)).alias("_rows"))
    pct = F.when(F.col("_rows") <= 1, F.lit(0.0)).otherwise(
        (F.col("revenue_rank") - 1).cast("double") / (F.col("_rows") - 1))
    return ranked.crossJoin(n).select("sku_key", "sku", "pack_type", "total_revenue",
                                      "total_units", "revenue_rank", "sales_rank",
                                      pct.alias("revenue_percentile"))


SKU_REVENUE_RANK_SQL = star_query("""
, t AS (SELECT s.sku_key, s.sku, s.pack_type, coalesce(sum(f.revenue), 0) AS total_revenue,
               coalesce(sum(f.units_sold), 0) AS total_units
        FROM dim_sku s LEFT JOIN facts f ON f.sku_key = s.sku_key
        GROUP BY s.sku_key, s.sku, s.pack_type)
SELECT sku_key, sku, pack_type, total_revenue, total_units,
       CAST(rank() OVER (ORDER BY total_revenue DESC) AS INTEGER) AS revenue_rank,
       CAST(rank() OVER (ORDER BY total_units DESC) AS INTEGER) AS sales_rank,
       CASE WHEN count(*) OVER () <= 1 THEN 0.0
            ELSE (rank() OVER (ORDER BY total_revenue DESC) - 1) / (count(*) OVER () - 1) END
           AS revenue_percentile
FROM t
""")


def revenue_p90_exact(spark: SparkSession, root: str) -> DataFrame:
    """Exact interpolated 90th percentile of fact-row revenue.

    Exact selection inside an approximate bracket: no task orders or holds
    the whole revenue column (see ``exact_quantile``)."""
    facts = Star.unnumbered(spark, root).facts()
    return exact_quantile(facts, "revenue", 0.9).select(
        F.col("quantile").alias("top10_revenue_threshold"))


REVENUE_P90_EXACT_SQL = star_query("""
SELECT quantile_cont(CAST(revenue AS DOUBLE), 0.9) AS top10_revenue_threshold FROM facts
""")

# Relative rank error of the approximate percentiles: 1 / accuracy.
PERCENTILE_ACCURACY = 10_000


def revenue_p90_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 90th percentile of fact-row revenue (rank error at most 1/10,000 of n)."""
    facts = Star.unnumbered(spark, root).facts()
    return facts.agg(F.percentile_approx(F.col("revenue").cast("double"), 0.9, PERCENTILE_ACCURACY)
                     .alias("approx_p90"))


def approx_distinct_retailers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct retailers (HyperLogLog++, 1% relative standard error) and exact
    fact counts per month."""
    facts = _with_month(Star.read(spark, root).facts())
    return facts.groupBy("month").agg(
        F.approx_count_distinct("retailer_key", rsd=0.01).cast("bigint").alias("approx_retailers"),
        F.count(F.lit(1)).cast("bigint").alias("transaction_count"))


def approx_revenue_quantiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of fact revenue per category
    (rank error at most 1/10,000 of the category's rows)."""
    facts = Star.unnumbered(spark, root).facts(sku_attrs=["category"]).where(
        F.col("revenue").isNotNull())
    q = F.percentile_approx(F.col("revenue").cast("double"), [0.5, 0.9], PERCENTILE_ACCURACY)
    return facts.groupBy("category").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                                         q.alias("_q")).select(
        "category", "n_rows", F.col("_q")[0].alias("approx_median"),
        F.col("_q")[1].alias("approx_p90"))
