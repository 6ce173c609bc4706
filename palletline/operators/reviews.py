"""Scorecards that put measures of different grain, or of different days, side by side."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palletline.functions.arith import sum_money, zero_if_null
from palletline.plans.star import Star


def _year_before(day: dt.date) -> dt.date:
    """The same day one year earlier; 28 February for a leap day."""
    return day.replace(year=day.year - 1, day=28) if (day.month, day.day) == (2, 29) else day.replace(year=day.year - 1)


def quarterly_review(star: Star, first: dt.date, last: dt.date, categories: Sequence[str]) -> DataFrame:
    """Growth, top product, active retailers and revenue concentration per region and
    channel, for facts of some categories dated ``first`` to ``last``.

    Product totals, retailer totals and last year's revenue come from one
    aggregation: facts are summed per product code and retailer, and those sums
    are grouped once by product and once by retailer.
    """
    place = ["us_region", "channel"]
    now = F.col("date").between(F.lit(first), F.lit(last))
    before = F.col("date").between(F.lit(_year_before(first)), F.lit(_year_before(last)))
    facts = star.facts(["sku", "category"], ["retailer_id", *place]).where(
        F.col("category").isin(list(categories)) & (now | before))
    cells = facts.groupBy(*place, "sku", "retailer_id").agg(
        F.sum(F.when(now, F.col("revenue"))).alias("revenue"), F.sum(F.when(before, F.col("revenue"))).alias("earlier"),
        F.count_if(now).alias("facts"), F.count_if(now & (F.col("units_sold") > 0)).alias("sales"))
    by_retailer = F.grouping("sku") == 1
    members = cells.groupingSets([[*place, F.col("sku")], [*place, F.col("retailer_id")]], *place, "sku", "retailer_id").agg(
        by_retailer.alias("is_retailer"), *[F.sum(c).alias(c) for c in ("revenue", "earlier", "facts", "sales")])
    current = F.col("facts") > 0
    field = Window.partitionBy(*place, "is_retailer", current)
    ranked = members.withColumn("place", F.rank().over(field.orderBy(zero_if_null("revenue").desc()))).withColumn(
        "kept", F.greatest(F.lit(1), F.floor(F.count("*").over(field) / 10)))
    retailer = F.col("is_retailer")
    best = F.max(F.when(~retailer & current, F.struct(zero_if_null("revenue").alias("revenue"), "sku")))
    review = ranked.groupBy(*place).agg(
        sum_money(F.when(retailer, F.col("revenue"))).alias("total_revenue"),
        sum_money(F.when(retailer, F.col("earlier"))).alias("revenue_last_year"), best.alias("best"),
        F.count_if(retailer & (F.col("sales") > 0)).alias("active_retailers"),
        sum_money(F.when(retailer & current & (F.col("place") <= F.col("kept")), zero_if_null("revenue")))
        .alias("top_tenth_revenue")).where("best is not null")
    known = star.dim_retailer.groupBy(*[F.col(c).alias(f"_{c}") for c in place]).agg(F.count("*").alias("known"))
    joined = review.join(known, F.col("us_region").eqNullSafe(F.col("_us_region"))
                         & F.col("channel").eqNullSafe(F.col("_channel")))
    earlier = F.col("revenue_last_year").cast("double")
    growth = (zero_if_null("total_revenue") - F.col("revenue_last_year")).cast("double") / earlier * 100
    return joined.select(
        *place, "total_revenue", "revenue_last_year",
        F.when(zero_if_null("revenue_last_year") == 0, F.lit(0.0)).otherwise(growth).alias("yoy_growth_pct"),
        F.col("best.sku").alias("top_sku"), F.col("best.revenue").cast("decimal(28,4)").alias("top_sku_revenue"),
        "active_retailers", (F.col("known") - F.col("active_retailers")).alias("inactive_retailers"), "top_tenth_revenue")


def revenue_by_region_at_sale(star: Star, history: DataFrame) -> DataFrame:
    """Revenue by the region a retailer was in on the day of sale, and by its current one.

    ``history`` has the versions of every retailer (``retailer_id``, ``us_region``,
    ``valid_from``, ``valid_to``).  Facts are summed per retailer and day before
    they meet the versions.
    """
    daily = star.facts(retailer_attrs=["retailer_id", "us_region"]).groupBy(
        "retailer_id", "date", F.col("us_region").alias("current")).agg(F.sum("revenue").alias("revenue"))
    versions = history.select("retailer_id", F.col("us_region").alias("at_sale"), "valid_from", "valid_to")
    held = (F.col("date") >= F.coalesce("valid_from", "date")) & (F.col("date") <= F.coalesce("valid_to", "date"))
    placed = daily.join(versions, "retailer_id").where(held)
    nothing = F.lit(None).cast("decimal(28,4)")
    revenue = F.col("revenue").cast("decimal(28,4)")
    both = placed.select(F.explode(F.array(
        F.struct(F.col("at_sale").alias("us_region"), revenue.alias("at_sale"), nothing.alias("current")),
        F.struct(F.col("current").alias("us_region"), nothing.alias("at_sale"), revenue.alias("current")))).alias("r"))
    return both.groupBy("r.us_region").agg(sum_money("r.at_sale").alias("revenue_at_sale"),
                                           sum_money("r.current").alias("revenue_current"))
