"""Report jobs: the data behind each dashboard visual.

Every job reads the three staged feeds of a source folder, builds the star
(dimensions replayed from every extract, demand resolved to surrogate keys)
and returns one report dataset.  Each ``*_SQL`` constant states the same
result in DuckDB SQL over the raw tables; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from palletline.operators import reports as R
from palletline.plans.star import Star
from palletline.plans.star_sql import star_query
from palletline.sources.tables import read_table
from palletline.operators.dimensions import build_dim_retailer

# Report date the rolling windows are anchored on, and the clock for ages.
REPORT_AS_OF = dt.date(2024, 12, 15)
REPORT_NOW = dt.datetime(2025, 4, 2, 0, 0)


def sales_summary_by_sku(spark: SparkSession, root: str) -> DataFrame:
    """Trading days, units, revenue, mean price, delivered and mean stock per product-pack."""
    return R.sales_summary_by_sku(Star.unnumbered(spark, root))


SALES_SUMMARY_BY_SKU_SQL = star_query("""
SELECT s.sku, s.pack_type, s.brand, s.category, count(DISTINCT f.date) AS trading_days,
       sum(f.units_sold) AS total_units, sum(f.revenue) AS total_revenue,
       avg(f.avg_price) AS avg_price_per_unit, sum(f.delivered_qty) AS total_delivered,
       CAST(trunc(avg(f.stock_available)) AS INTEGER) AS avg_stock
FROM facts f JOIN dim_sku s ON s.sku_key = f.sku_key
GROUP BY s.sku, s.pack_type, s.brand, s.category
""")


def regional_performance(spark: SparkSession, root: str) -> DataFrame:
    """Retailers, units, revenue, delivery days, promoted revenue and days by region and channel."""
    return R.regional_performance(Star.unnumbered(spark, root))


REGIONAL_PERFORMANCE_SQL = star_query("""
SELECT r.us_region, r.channel, count(DISTINCT f.retailer_key) AS retailer_count,
       sum(f.units_sold) AS total_units, sum(f.revenue) AS total_revenue,
       avg(f.avg_delivery_days) AS avg_delivery_days,
       sum(CASE WHEN f.promotion_flag THEN f.revenue ELSE 0 END) AS promo_revenue,
       count(DISTINCT f.date) AS trading_days
FROM facts f JOIN dim_retailer r ON r.retailer_key = f.retailer_key
GROUP BY r.us_region, r.channel
""")


def category_trends(spark: SparkSession, root: str) -> DataFrame:
    """Daily units, revenue and SKU count per category over the 30 days before the report date."""
    return R.category_trends(Star.unnumbered(spark, root), REPORT_AS_OF)


CATEGORY_TRENDS_SQL = star_query("""
SELECT f.date, s.category, sum(f.units_sold) AS units, sum(f.revenue) AS revenue,
       count(DISTINCT s.sku) AS sku_count
FROM facts f JOIN dim_sku s ON s.sku_key = f.sku_key
WHERE f.date >= DATE '2024-12-15' - INTERVAL 30 DAY
GROUP BY f.date, s.category
""")


def overview_cards(spark: SparkSession, root: str) -> DataFrame:
    """Headline revenue, units, active product-pack rows and trading days."""
    return R.overview_cards(Star.unnumbered(spark, root))


OVERVIEW_CARDS_SQL = star_query("""
SELECT sum(revenue) AS total_revenue, sum(units_sold) AS total_units,
       count(DISTINCT sku_key) AS active_skus, count(DISTINCT date) AS trading_days
FROM facts
""")


def revenue_trend_30d(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue and units from 30 days before the report date on."""
    return R.revenue_trend(Star.unnumbered(spark, root), REPORT_AS_OF, 30)


REVENUE_TREND_30D_SQL = star_query("""
SELECT date, sum(revenue) AS revenue, sum(units_sold) AS units
FROM facts WHERE date >= DATE '2024-12-15' - INTERVAL 30 DAY GROUP BY date
""")


def top_skus(spark: SparkSession, root: str) -> DataFrame:
    """The five product-pack rows with the highest revenue."""
    return R.top_skus(Star.read(spark, root), 5)


TOP_SKUS_SQL = star_query("""
SELECT CAST(row_number() OVER (ORDER BY t.total_revenue DESC, t.sku_key) AS INTEGER) AS position,
       t.sku_key, s.sku, s.pack_type, s.category, t.total_revenue
FROM (SELECT sku_key, coalesce(sum(revenue), 0) AS total_revenue FROM facts GROUP BY sku_key
      ORDER BY total_revenue DESC, sku_key LIMIT 5) t
JOIN dim_sku s ON s.sku_key = t.sku_key
""")


def revenue_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per channel and each channel's share of all revenue."""
    return R.revenue_by_channel(Star.unnumbered(spark, root))


REVENUE_BY_CHANNEL_SQL = star_query("""
SELECT channel, total_revenue,
       CASE WHEN coalesce(sum(total_revenue) OVER (), 0) = 0 THEN 0.0
            ELSE 100.0 * coalesce(total_revenue, 0) / sum(total_revenue) OVER () END AS share_pct
FROM (SELECT r.channel, sum(f.revenue) AS total_revenue
      FROM facts f JOIN dim_retailer r ON r.retailer_key = f.retailer_key GROUP BY r.channel)
""")


def sku_revenue_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of each category by pack type."""
    return R.sku_revenue_matrix(Star.unnumbered(spark, root))


SKU_REVENUE_MATRIX_SQL = star_query("""
SELECT s.category,
       sum(CASE WHEN s.pack_type = 'Carton' THEN f.revenue END) AS carton_revenue,
       sum(CASE WHEN s.pack_type = 'Multipack' THEN f.revenue END) AS multipack_revenue,
       sum(CASE WHEN s.pack_type = 'Single' THEN f.revenue END) AS single_revenue
FROM facts f JOIN dim_sku s ON s.sku_key = f.sku_key GROUP BY s.category
""")


def units_vs_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Units, revenue and mean price per product-pack row."""
    return R.units_vs_revenue(Star.read(spark, root))


UNITS_VS_REVENUE_SQL = star_query("""
SELECT sku_key, sum(units_sold) AS total_units, sum(revenue) AS total_revenue,
       avg(avg_price) AS avg_price
FROM facts GROUP BY sku_key
""")


def top_performers(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units and mean price per SKU code, brand and segment, best first."""
    return R.top_performers(Star.unnumbered(spark, root))


TOP_PERFORMERS_SQL = star_query("""
SELECT s.sku, s.brand, s.segment, sum(f.revenue) AS total_revenue,
       sum(f.units_sold) AS total_units, avg(f.avg_price) AS avg_price
FROM facts f JOIN dim_sku s ON s.sku_key = f.sku_key GROUP BY s.sku, s.brand, s.segment
""")


def price_vs_demand(spark: SparkSession, root: str) -> DataFrame:
    """Price elasticity per product-pack row: slope of log units on log price."""
    return R.price_vs_demand(Star.read(spark, root))


PRICE_VS_DEMAND_SQL = star_query("""
SELECT sku_key, count(*) FILTER (WHERE units_sold > 0 AND avg_price > 0) AS n_points,
       CASE WHEN count(*) FILTER (WHERE units_sold > 0 AND avg_price > 0) >= 2
             AND var_pop(ln(avg_price)) FILTER (WHERE units_sold > 0 AND avg_price > 0) > 0
            THEN regr_slope(ln(units_sold), ln(avg_price))
                 FILTER (WHERE units_sold > 0 AND avg_price > 0) END AS elasticity,
       avg(avg_price) FILTER (WHERE units_sold > 0 AND avg_price > 0) AS mean_price
FROM facts GROUP BY sku_key
""")


def shelf_life_impact(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and units by shelf life."""
    return R.shelf_life_impact(Star.unnumbered(spark, root))


SHELF_LIFE_IMPACT_SQL = star_query("""
SELECT s.shelf_life_days, sum(f.revenue) AS total_revenue, sum(f.units_sold) AS total_units
FROM facts f JOIN dim_sku s ON s.sku_key = f.sku_key GROUP BY s.shelf_life_days
""")


def promotion_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    """Promoted against non-promoted revenue per product-pack row."""
    return R.promotion_effectiveness(Star.read(spark, root))


PROMOTION_EFFECTIVENESS_SQL = star_query("""
SELECT sku_key, sum(revenue) FILTER (WHERE promotion_flag) AS promo_revenue,
       sum(revenue) FILTER (WHERE NOT coalesce(promotion_flag, false)) AS non_promo_revenue
FROM facts GROUP BY sku_key
""")


def revenue_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per retailer region (the retailer's current region)."""
    return R.revenue_by_region(Star.unnumbered(spark, root))


REVENUE_BY_REGION_SQL = star_query("""
SELECT r.us_region, sum(f.revenue) AS total_revenue
FROM facts f JOIN dim_retailer r ON r.retailer_key = f.retailer_key GROUP BY r.us_region
""")


def regional_trends_60d(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue per region from 60 days before the report date on."""
    return R.regional_trends(Star.unnumbered(spark, root), REPORT_AS_OF, 60)


REGIONAL_TRENDS_60D_SQL = star_query("""
SELECT f.date, r.us_region, sum(f.revenue) AS revenue
FROM facts f JOIN dim_retailer r ON r.retailer_key = f.retailer_key
WHERE f.date >= DATE '2024-12-15' - INTERVAL 60 DAY GROUP BY f.date, r.us_region
""")


def channel_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue per channel."""
    return R.channel_distribution(Star.unnumbered(spark, root))


CHANNEL_DISTRIBUTION_SQL = star_query("""
SELECT r.channel, sum(f.units_sold) AS total_units, sum(f.revenue) AS total_revenue
FROM facts f JOIN dim_retailer r ON r.retailer_key = f.retailer_key GROUP BY r.channel
""")


def stores_vs_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Store count against revenue for each retailer with sales."""
    return R.stores_vs_revenue(Star.read(spark, root))


STORES_VS_REVENUE_SQL = star_query("""
SELECT f.retailer_key, r.retailer_id, r.n_stores, sum(f.revenue) AS total_revenue
FROM facts f JOIN dim_retailer r ON r.retailer_key = f.retailer_key
GROUP BY f.retailer_key, r.retailer_id, r.n_stores
""")


def account_status_mix(spark: SparkSession, root: str) -> DataFrame:
    """Retailers per cleaned account status."""
    return R.account_status_mix(build_dim_retailer(read_table(spark, root, "retailer_stage")))


ACCOUNT_STATUS_MIX_SQL = star_query("""
SELECT account_status, count(*) AS retailer_count FROM dim_retailer GROUP BY account_status
""")


def top_retailers(spark: SparkSession, root: str) -> DataFrame:
    """The ten retailers with the highest revenue."""
    return R.top_retailers(Star.read(spark, root), 10)


TOP_RETAILERS_SQL = star_query("""
SELECT CAST(row_number() OVER (ORDER BY t.total_revenue DESC, t.retailer_key) AS INTEGER) AS position,
       t.retailer_key, r.customer_name, r.us_region, r.channel, r.account_status, t.total_revenue
FROM (SELECT retailer_key, coalesce(sum(revenue), 0) AS total_revenue FROM facts
      GROUP BY retailer_key ORDER BY total_revenue DESC, retailer_key LIMIT 10) t
JOIN dim_retailer r ON r.retailer_key = t.retailer_key
""")


def supply_chain_cards(spark: SparkSession, root: str) -> DataFrame:
    """Delivery days, fulfilment and fill rates and stock, each against its target."""
    return R.supply_chain_cards(Star.unnumbered(spark, root))


SUPPLY_CHAIN_CARDS_SQL = star_query("""
SELECT avg_delivery_days, avg_delivery_days < 3 AS delivery_on_target,
       fulfillment_rate, fill_rate, fulfillment_rate > 95 AS fulfillment_on_target,
       avg_stock_available
FROM (SELECT avg(avg_delivery_days) AS avg_delivery_days,
             CASE WHEN d + u = 0 THEN 0.0 ELSE 100.0 * d / (d + u) END AS fulfillment_rate,
             CASE WHEN u = 0 THEN 0.0 ELSE 100.0 * d / u END AS fill_rate,
             avg(stock_available) AS avg_stock_available
      FROM (SELECT *, coalesce(sum(delivered_qty) OVER (), 0) AS d,
                   coalesce(sum(units_sold) OVER (), 0) AS u FROM facts)
      GROUP BY d, u)
""")


def pallets_trend(spark: SparkSession, root: str) -> DataFrame:
    """Pallets shipped per day."""
    return R.pallets_trend(Star.unnumbered(spark, root))


PALLETS_TREND_SQL = star_query("""
SELECT date, sum(pallets_shipped) AS total_pallets FROM facts GROUP BY date
""")


def delivery_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows per one-day bin of delivery days."""
    return R.delivery_histogram(Star.unnumbered(spark, root), 1.0)


DELIVERY_HISTOGRAM_SQL = star_query("""
SELECT CAST(floor(avg_delivery_days) AS INTEGER) AS bin_start, count(*) AS row_count
FROM facts WHERE avg_delivery_days IS NOT NULL GROUP BY 1
""")


def stock_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Stock summed by category and pack type."""
    return R.stock_by_category(Star.unnumbered(spark, root))


STOCK_BY_CATEGORY_SQL = star_query("""
SELECT s.category, s.pack_type, sum(f.stock_available) AS total_stock
FROM facts f JOIN dim_sku s ON s.sku_key = f.sku_key GROUP BY s.category, s.pack_type
""")


def quality_cards(spark: SparkSession, root: str) -> DataFrame:
    """Last load time and age, and counts of negative-unit, zero-stock and slow-delivery facts."""
    return R.quality_cards(Star.unnumbered(spark, root), REPORT_NOW)


QUALITY_CARDS_SQL = star_query("""
SELECT l.last_load_time,
       CAST(floor(epoch(TIMESTAMP '2025-04-02 00:00:00' - l.last_load_time) / 3600) AS BIGINT)
           AS hours_since_load,
       c.negative_units_count, c.zero_stock_count, c.high_delivery_count
FROM (SELECT max(load_date) AS last_load_time FROM dim_sku) l,
     (SELECT count(*) FILTER (WHERE units_sold < 0) AS negative_units_count,
             count(*) FILTER (WHERE coalesce(stock_available, 0) = 0) AS zero_stock_count,
             count(*) FILTER (WHERE avg_delivery_days > 5) AS high_delivery_count
      FROM facts) c
""")


def revenue_by_week_and_region(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units and fact counts per ISO week and retailer region."""
    return R.revenue_by_week(Star.unnumbered(spark, root))


REVENUE_BY_WEEK_AND_REGION_SQL = star_query("""
SELECT CAST(date_trunc('week', f.date) AS DATE) AS week_start, r.us_region,
       CAST(isoyear(f.date) AS INTEGER) AS iso_year, CAST(week(f.date) AS INTEGER) AS iso_week,
       sum(f.revenue) AS total_revenue, sum(f.units_sold) AS total_units, count(*) AS fact_count
FROM facts f JOIN dim_retailer r ON r.retailer_key = f.retailer_key GROUP BY ALL
""")


def fill_rate_trend_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Delivered over sold quantity per month and retailer channel."""
    return R.fill_rate_trend(Star.unnumbered(spark, root))


FILL_RATE_TREND_BY_CHANNEL_SQL = star_query("""
SELECT CAST(date_trunc('month', f.date) AS DATE) AS month, r.channel,
       coalesce(sum(f.delivered_qty), 0) AS total_delivered, coalesce(sum(f.units_sold), 0) AS total_units,
       CASE WHEN coalesce(sum(f.units_sold), 0) = 0 THEN 0.0
            ELSE coalesce(sum(f.delivered_qty), 0)::DOUBLE / sum(f.units_sold) * 100 END AS fill_rate
FROM facts f JOIN dim_retailer r ON r.retailer_key = f.retailer_key GROUP BY ALL
""")


def stockout_risk(spark: SparkSession, root: str) -> DataFrame:
    """Products at retailers whose stock runs out before the next delivery."""
    return R.stockout_risk(Star.read(spark, root), REPORT_AS_OF)


STOCKOUT_RISK_SQL = star_query("""
, f AS (SELECT * FROM facts WHERE date BETWEEN DATE '2024-11-16' AND DATE '2024-12-15'),
p AS (SELECT sku_key, retailer_key, coalesce(sum(units_sold), 0) AS units, avg(avg_delivery_days)::DOUBLE AS delivery_days,
             max(date) FILTER (WHERE stock_available IS NOT NULL) AS last FROM f GROUP BY ALL),
s AS (SELECT p.*, (SELECT min(stock_available) FROM f WHERE f.sku_key = p.sku_key AND f.retailer_key = p.retailer_key
                   AND f.date = p.last) AS stock FROM p)
SELECT s.sku_key, s.retailer_key, k.sku, k.pack_type, r.retailer_id, s.units, s.stock,
       s.stock * 30 / s.units::DOUBLE AS days_of_cover, s.delivery_days
FROM s JOIN dim_sku k ON k.sku_key = s.sku_key JOIN dim_retailer r ON r.retailer_key = s.retailer_key
WHERE s.units > 0 AND s.stock * 30 / s.units::DOUBLE < s.delivery_days
""")
