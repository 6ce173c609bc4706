"""Datasets behind the dashboard's visuals.

Each function takes a ``Star`` and returns a lazy DataFrame.  Facts are
grouped on the narrowest key that carries the answer; dimension attributes
arrive through the key-resolution join, and totals over a handful of groups
(channels, regions) are finished with a window over the already-aggregated
rows, never over facts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palletline.functions.arith import (
    ntz,
    count_where,
    mean_double,
    ratio_or_zero,
    sum_long,
    sum_money,
)
from palletline.functions.normalize import PACK_TYPES
from palletline.plans.star import Star


def _since(days: int, as_of: dt.date):
    return F.col("date") >= F.date_sub(F.lit(as_of), days)


def sales_summary_by_sku(star: Star) -> DataFrame:
    """Per product-pack row: trading days, units, revenue, mean price,
    delivered quantity and mean stock (integer mean, truncated)."""
    per_key = star.facts().groupBy("sku_key").agg(
        F.countDistinct("date").cast("bigint").alias("trading_days"),
        sum_long("units_sold").alias("total_units"),
        sum_money("revenue").alias("total_revenue"),
        mean_double("avg_price").alias("avg_price_per_unit"),
        sum_long("delivered_qty").alias("total_delivered"),
        F.sum("stock_available").alias("_stock_sum"),
        F.count("stock_available").alias("_stock_n"))
    dims = star.dim_sku.select("sku_key", "sku", "pack_type", "brand", "category")
    return per_key.join(dims, "sku_key").select(
        "sku", "pack_type", "brand", "category", "trading_days", "total_units", "total_revenue",
        "avg_price_per_unit", "total_delivered",
        F.when(F.col("_stock_n") > 0, F.expr("_stock_sum div _stock_n")).cast("int")
        .alias("avg_stock"))


def regional_performance(star: Star) -> DataFrame:
    facts = star.facts(retailer_attrs=["us_region", "channel"])
    return facts.groupBy("us_region", "channel").agg(
        F.countDistinct("retailer_key").cast("bigint").alias("retailer_count"),
        sum_long("units_sold").alias("total_units"),
        sum_money("revenue").alias("total_revenue"),
        mean_double("avg_delivery_days").alias("avg_delivery_days"),
        F.sum(F.when(F.col("promotion_flag"), F.col("revenue")).otherwise(F.lit(0)))
        .cast("decimal(28,4)").alias("promo_revenue"),
        F.countDistinct("date").cast("bigint").alias("trading_days"))


def category_trends(star: Star, as_of: dt.date, days: int = 30) -> DataFrame:
    facts = star.facts(sku_attrs=["category", "sku"]).where(_since(days, as_of))
    return facts.groupBy("date", "category").agg(
        sum_long("units_sold").alias("units"),
        sum_money("revenue").alias("revenue"),
        F.countDistinct("sku").cast("bigint").alias("sku_count"))


def overview_cards(star: Star) -> DataFrame:
    return star.facts().agg(
        sum_money("revenue").alias("total_revenue"),
        sum_long("units_sold").alias("total_units"),
        F.countDistinct("sku_key").cast("bigint").alias("active_skus"),
        F.countDistinct("date").cast("bigint").alias("trading_days"))


def revenue_trend(star: Star, as_of: dt.date, days: int = 30) -> DataFrame:
    return star.facts().where(_since(days, as_of)).groupBy("date").agg(
        sum_money("revenue").alias("revenue"), sum_long("units_sold").alias("units"))


def _top_by_revenue(facts: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` keys with the greatest revenue (NULL read as 0), ties to the
    smaller key, numbered 1..k.  ``limit`` after ``orderBy`` plans a
    distributed top-k; only k rows reach the numbering window."""
    totals = facts.groupBy(key).agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,4)").alias("total_revenue"))
    top = totals.orderBy(F.col("total_revenue").desc(), F.col(key).asc()).limit(k)
    return top.withColumn("position", F.row_number().over(
        Window.orderBy(F.col("total_revenue").desc(), F.col(key).asc())).cast("int"))


def top_skus(star: Star, k: int = 5) -> DataFrame:
    top = _top_by_revenue(star.facts(), "sku_key", k)
    dims = star.dim_sku.select("sku_key", "sku", "pack_type", "category")
    return top.join(dims, "sku_key").select(
        "position", "sku_key", "sku", "pack_type", "category", "total_revenue")


def revenue_by_channel(star: Star) -> DataFrame:
    per_channel = star.facts(retailer_attrs=["channel"]).groupBy("channel").agg(
        sum_money("revenue").alias("total_revenue"))
    overall = F.sum("total_revenue").over(Window.partitionBy())
    return per_channel.select(
        "channel", "total_revenue",
        (ratio_or_zero(F.col("total_revenue"), overall) * 100).alias("share_pct"))


def sku_revenue_matrix(star: Star) -> DataFrame:
    facts = star.facts(sku_attrs=["category", "pack_type"])
    pivoted = facts.groupBy("category").pivot("pack_type", PACK_TYPES).agg(
        sum_money("revenue"))
    return pivoted.select(
        "category", *[F.col(p).alias(f"{p.lower()}_revenue") for p in PACK_TYPES])


def units_vs_revenue(star: Star) -> DataFrame:
    return star.facts().groupBy("sku_key").agg(
        sum_long("units_sold").alias("total_units"),
        sum_money("revenue").alias("total_revenue"),
        mean_double("avg_price").alias("avg_price"))


def top_performers(star: Star) -> DataFrame:
    facts = star.facts(sku_attrs=["sku", "brand", "segment"])
    return facts.groupBy("sku", "brand", "segment").agg(
        sum_money("revenue").alias("total_revenue"),
        sum_long("units_sold").alias("total_units"),
        mean_double("avg_price").alias("avg_price")).orderBy(
        F.col("total_revenue").desc_nulls_last(), "sku", "brand", "segment")


def price_vs_demand(star: Star) -> DataFrame:
    """Per product-pack row: ordinary least-squares slope of ln(units) on
    ln(price) over its facts with positive units and price."""
    point = (F.col("units_sold") > 0) & (F.col("avg_price") > 0)
    y = F.when(point, F.ln(F.col("units_sold").cast("double")))
    x = F.when(point, F.ln(F.col("avg_price").cast("double")))
    per_key = star.facts().groupBy("sku_key").agg(
        count_where(point).alias("n_points"),
        F.regr_slope(y, x).alias("_slope"),
        (F.min(x) < F.max(x)).alias("_varies"),
        F.avg(F.when(point, F.col("avg_price"))).cast("double").alias("mean_price"))
    return per_key.select(
        "sku_key", "n_points",
        F.when((F.col("n_points") >= 2) & F.col("_varies"), F.col("_slope"))
        .alias("elasticity"),
        "mean_price")


def shelf_life_impact(star: Star) -> DataFrame:
    return star.facts(sku_attrs=["shelf_life_days"]).groupBy("shelf_life_days").agg(
        sum_money("revenue").alias("total_revenue"), sum_long("units_sold").alias("total_units"))


def promotion_effectiveness(star: Star) -> DataFrame:
    promoted = F.coalesce(F.col("promotion_flag"), F.lit(False))
    return star.facts().groupBy("sku_key").agg(
        sum_money(F.when(promoted, F.col("revenue"))).alias("promo_revenue"),
        sum_money(F.when(~promoted, F.col("revenue"))).alias("non_promo_revenue"))


def revenue_by_region(star: Star) -> DataFrame:
    return star.facts(retailer_attrs=["us_region"]).groupBy("us_region").agg(
        sum_money("revenue").alias("total_revenue"))


def regional_trends(star: Star, as_of: dt.date, days: int = 60) -> DataFrame:
    facts = star.facts(retailer_attrs=["us_region"]).where(_since(days, as_of))
    return facts.groupBy("date", "us_region").agg(sum_money("revenue").alias("revenue"))


def channel_distribution(star: Star) -> DataFrame:
    return star.facts(retailer_attrs=["channel"]).groupBy("channel").agg(
        sum_long("units_sold").alias("total_units"), sum_money("revenue").alias("total_revenue"))


def stores_vs_revenue(star: Star) -> DataFrame:
    per_key = star.facts().groupBy("retailer_key").agg(sum_money("revenue").alias("total_revenue"))
    dims = star.dim_retailer.select("retailer_key", "retailer_id", "n_stores")
    return per_key.join(dims, "retailer_key").select(
        "retailer_key", "retailer_id", "n_stores", "total_revenue")


def account_status_mix(dim_retailer: DataFrame) -> DataFrame:
    return dim_retailer.groupBy("account_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("retailer_count"))


def top_retailers(star: Star, k: int = 10) -> DataFrame:
    top = _top_by_revenue(star.facts(), "retailer_key", k)
    dims = star.dim_retailer.select("retailer_key", "customer_name", "us_region", "channel",
                                    "account_status")
    return top.join(dims, "retailer_key").select(
        "position", "retailer_key", "customer_name", "us_region", "channel", "account_status",
        "total_revenue")


# Targets the supply-chain cards are coloured against.
DELIVERY_DAYS_TARGET = 3
FULFILMENT_TARGET_PCT = 95


def supply_chain_cards(star: Star) -> DataFrame:
    totals = star.facts().agg(
        mean_double("avg_delivery_days").alias("avg_delivery_days"),
        F.coalesce(F.sum("delivered_qty"), F.lit(0)).alias("_delivered"),
        F.coalesce(F.sum("units_sold"), F.lit(0)).alias("_units"),
        mean_double("stock_available").alias("avg_stock_available"))
    fulfilment = ratio_or_zero(F.col("_delivered"), F.col("_delivered") + F.col("_units")) * 100
    fill = ratio_or_zero(F.col("_delivered"), F.col("_units")) * 100
    return totals.select(
        "avg_delivery_days",
        (F.col("avg_delivery_days") < DELIVERY_DAYS_TARGET).alias("delivery_on_target"),
        fulfilment.alias("fulfillment_rate"),
        fill.alias("fill_rate"),
        (fulfilment > FULFILMENT_TARGET_PCT).alias("fulfillment_on_target"),
        "avg_stock_available")


def pallets_trend(star: Star) -> DataFrame:
    return star.facts().groupBy("date").agg(sum_long("pallets_shipped").alias("total_pallets"))


def delivery_histogram(star: Star, width: float = 1.0) -> DataFrame:
    facts = star.facts().where(F.col("avg_delivery_days").isNotNull())
    bin_start = (F.floor(F.col("avg_delivery_days") / F.lit(width)) * F.lit(width)).cast("int")
    return facts.groupBy(bin_start.alias("bin_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"))


def stock_by_category(star: Star) -> DataFrame:
    facts = star.facts(sku_attrs=["category", "pack_type"])
    return facts.groupBy("category", "pack_type").agg(
        sum_long("stock_available").alias("total_stock"))


def quality_counts() -> list:
    """Negative-unit, zero-stock (0 or NULL) and slow-delivery (> 5 days) counts."""
    return [
        count_where(F.col("units_sold") < 0).alias("negative_units_count"),
        count_where(F.coalesce(F.col("stock_available"), F.lit(0)) == 0).alias("zero_stock_count"),
        count_where(F.col("avg_delivery_days") > 5).alias("high_delivery_count"),
    ]


def quality_cards(star: Star, now: dt.datetime) -> DataFrame:
    last = star.dim_sku.agg(F.max("load_date").alias("last_load_time"))
    counts = star.facts().agg(*quality_counts())
    now_col = ntz(now)
    return last.crossJoin(counts).select(
        "last_load_time",
        F.timestamp_diff("HOUR", F.col("last_load_time"), now_col).cast("bigint")
        .alias("hours_since_load"),
        "negative_units_count", "zero_stock_count", "high_delivery_count")


def revenue_by_week(star: Star) -> DataFrame:
    """Per ISO week (Monday to Sunday, numbered in its own year) and region."""
    week = F.trunc("date", "week")
    return star.facts(retailer_attrs=["us_region"]).groupBy(week.alias("week_start"), "us_region").agg(
        sum_money("revenue").alias("total_revenue"), sum_long("units_sold").alias("total_units"),
        F.count("*").alias("fact_count")).select(
        "week_start", "us_region", F.extract(F.lit("YEAROFWEEK"), "week_start").cast("int").alias("iso_year"),
        F.weekofyear("week_start").alias("iso_week"), "total_revenue", "total_units", "fact_count")


def fill_rate_trend(star: Star) -> DataFrame:
    totals = star.facts(retailer_attrs=["channel"]).groupBy(F.trunc("date", "month").alias("month"), "channel").agg(
        F.coalesce(sum_long("delivered_qty"), F.lit(0)).alias("total_delivered"),
        F.coalesce(sum_long("units_sold"), F.lit(0)).alias("total_units"))
    return totals.withColumn("fill_rate", ratio_or_zero("total_delivered", "total_units") * 100)


def stockout_risk(star: Star, as_of: dt.date, days: int = 30) -> DataFrame:
    """Pairs of product and retailer whose latest stock lasts, at the pace of the last
    ``days`` days, less long than a delivery takes."""
    latest = F.when(F.col("stock_available").isNotNull(),  # the smallest of the latest day
                    F.struct("date", (-F.col("stock_available")).alias("low")))
    pairs = star.facts().where(F.col("date").between(F.date_sub(F.lit(as_of), days - 1), F.lit(as_of))).groupBy(
        "sku_key", "retailer_key").agg(
        F.coalesce(sum_long("units_sold"), F.lit(0)).alias("units"), (-F.max(latest)["low"]).alias("stock"),
        mean_double("avg_delivery_days").alias("delivery_days")).where("units > 0")
    at_risk = pairs.withColumn("days_of_cover", F.col("stock").cast("double") * days / F.col("units")).where(
        "days_of_cover < delivery_days")
    return (at_risk.join(star.dim_sku.select("sku_key", "sku", "pack_type"), "sku_key")
            .join(star.dim_retailer.select("retailer_key", "retailer_id"), "retailer_key")
            .select("sku_key", "retailer_key", "sku", "pack_type", "retailer_id", "units", "stock", "days_of_cover",
                    "delivery_days"))
