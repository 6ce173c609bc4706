"""Drilling through sales without reading the facts again.

The monthly summary keeps one row per month, category and region.  Besides counts
it holds what can be merged later: bitmaps of the products and retailers sold (by
surrogate key), a bit for each day, and a quantile sketch of the revenues.  Any
coarser level is the union of such rows, so distinct counts stay exact and
percentiles keep the sketch's rank error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palletline.functions.arith import sum_money
from palletline.plans.star import Star

# Size of the quantile sketches; keeps the rank error under half a percent.
SKETCH_SIZE = 1000
_CELL = ["month", "category", "us_region"]
_LEVELS = {"month": "month", "quarter": "quarter", "year": "year", "total": None}


def monthly_summary(star: Star) -> DataFrame:
    """One mergeable row per month, category and region, from one pass over the facts."""
    facts = star.facts(["category"], ["us_region"]).withColumn("month", F.trunc("date", "month"))
    bucket = {key: F.bitmap_bucket_number(key) for key in ("sku_key", "retailer_key")}
    parts = facts.groupBy(*_CELL, bucket["sku_key"].alias("skus"), bucket["retailer_key"].alias("retailers")).agg(
        F.count("*").alias("facts"), F.expr("bit_or(shiftleft(1, day(date) - 1))").alias("days"),
        F.kll_sketch_agg_double(F.col("revenue").cast("double"), SKETCH_SIZE).alias("revenues"),
        *[F.bitmap_construct_agg(F.bitmap_bit_position(key)).alias(key) for key in bucket])
    return parts.groupBy(*_CELL).agg(
        F.sum("facts").alias("fact_count"), F.bit_or("days").alias("days"),
        F.kll_merge_agg_double("revenues", SKETCH_SIZE).alias("revenues"),
        F.collect_list(F.struct(F.col("skus").alias("bucket"), F.col("sku_key").alias("bits"))).alias("skus"),
        F.collect_list(F.struct(F.col("retailers").alias("bucket"), F.col("retailer_key").alias("bits"))).alias("retailers"))


def drill_levels(summary: DataFrame) -> DataFrame:
    """Every period of every level, with category and region each kept or rolled up,
    answered from the monthly summary alone."""
    periods = [F.struct(F.lit(level).alias("level"), (F.trunc("month", unit) if unit else F.lit(None).cast("date"))
                        .alias("period_start")) for level, unit in _LEVELS.items()]
    rows = summary.withColumn("period", F.explode(F.array(*periods))).select("*", "period.*")
    key = ["level", "period_start", "category", "us_region", "grouping_id"]

    def rolled(df: DataFrame, extra: Sequence[str], *values: Column) -> DataFrame:
        period = ["level", "period_start", *extra]
        sets = [[*period, *kept] for kept in (["category", "us_region"], ["category"], ["us_region"], [])]
        return df.groupingSets(sets, *period, "category", "us_region").agg(
            (2 * F.grouping("category") + F.grouping("us_region")).cast("int").alias("grouping_id"), *values)

    def distinct(column: str, name: str) -> DataFrame:
        bits = rows.select(*key[:-1], F.explode(column).alias("part")).select(*key[:-1], "part.*")
        return rolled(bits, ["bucket"], F.bitmap_or_agg("bits").alias("bits")).groupBy(*key).agg(
            F.sum(F.bitmap_count("bits")).alias(name))

    counts = rolled(rows, [], F.sum("fact_count").alias("fact_count"),
                    F.kll_merge_agg_double("revenues", SKETCH_SIZE).alias("revenues"))
    some = F.kll_sketch_get_n_double("revenues") > 0
    measured = counts.select(*key, "fact_count", *[
        F.when(some, F.kll_sketch_get_quantile_double("revenues", F.lit(q))).alias(name)
        for q, name in ((0.5, "median_revenue"), (0.9, "p90_revenue"))])
    days = rolled(rows, ["month"], F.bit_or("days").alias("days")).groupBy(*key).agg(
        F.sum(F.bit_count("days")).cast("bigint").alias("unique_days"))
    # Each part has its own measures for the same groups; one grouping puts them side by side.
    parts = [measured, distinct("skus", "unique_skus"), distinct("retailers", "unique_retailers"), days]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part, allowMissingColumns=True)
    names = ["fact_count", "unique_skus", "unique_retailers", "unique_days", "median_revenue", "p90_revenue"]
    return together.groupBy(*key).agg(*[F.max(name).alias(name) for name in names])


DECLINE_DIMENSIONS = ["category", "brand", "sku", "pack_type", "us_region", "channel", "retailer_id", "promotion_flag"]


def decline_cells(star: Star, before: Column, after: Column) -> DataFrame:
    """Revenue in two periods for every combination of the dimensions."""
    facts = star.facts(["category", "brand", "sku", "pack_type"], ["us_region", "channel", "retailer_id"])
    revenue = F.coalesce("revenue", F.lit(0))
    return facts.where(before | after).withColumn("promotion_flag", F.col("promotion_flag").cast("string")).groupBy(
        *DECLINE_DIMENSIONS).agg(sum_money(F.when(before, revenue).otherwise(0)).alias("revenue_before"),
                                 sum_money(F.when(after, revenue).otherwise(0)).alias("revenue_after"))


def revenue_decline_tree(cells: DataFrame) -> DataFrame:
    """Trace a decline to its cause.

    Each level is split by the dimension with the member that fell most beyond its
    share of the level's change, and the next level is that member alone.  ``cells``
    should be a stored table: every level reads it, filtered, and only the chosen
    member of each dimension comes to the driver.
    """
    unused, level, result = list(DECLINE_DIMENSIONS), cells, None
    # Exact comparison needs whole numbers: revenues in ten-thousandths.
    whole = lambda c: (F.col(c) * 10_000).cast("decimal(18,0)")
    for number in range(1, len(DECLINE_DIMENSIONS) + 1):
        total = level.agg(sum_money("revenue_before").alias("before"), sum_money("revenue_after").alias("after")).first()
        if not total["before"] or not total["after"]:
            break
        lost = total["after"] - total["before"]
        names = ", ".join(f"'{name}', {name}" for name in unused)
        members = level.selectExpr(f"stack({len(unused)}, {names}) as (dimension, member)", "revenue_before",
                                   "revenue_after").groupBy("dimension", "member").agg(
            sum_money("revenue_before").alias("revenue_before"), sum_money("revenue_after").alias("revenue_after")
        ).withColumn("change", (F.col("revenue_after") - F.col("revenue_before")).cast("decimal(28,4)"))
        size, sign = F.lit(abs(int(total["before"] * 10_000))).cast("decimal(18,0)"), 1 if total["before"] > 0 else -1
        beyond = whole("change") * size - whole("revenue_before") * F.lit(sign * int(lost * 10_000)).cast("decimal(18,0)")
        worst = members.groupBy("dimension").agg(F.count("*").alias("members"), F.min(F.struct(
            beyond.alias("beyond"), "member")).alias("worst")).where("members > 1").collect()
        if not worst:
            break
        chosen = min(worst, key=lambda r: (r["worst"]["beyond"], unused.index(r["dimension"])))
        name, member = chosen["dimension"], chosen["worst"]["member"]
        followed = F.col("member").eqNullSafe(F.lit(member))
        share = F.col("revenue_before").cast("double") / float(total["before"])
        rows = members.where(F.col("dimension") == name).select(
            F.lit(number).alias("level"), "dimension", "member", "revenue_before", "revenue_after", "change",
            (share * float(lost)).alias("expected_change"), followed.alias("followed"))
        result = rows if result is None else result.unionByName(rows)
        level = level.where(F.col(name).eqNullSafe(F.lit(member)))
        unused.remove(name)
        if not unused:
            break
    if result is None:
        empty = cells.where(F.lit(False))
        return empty.select(F.lit(0).alias("level"), F.lit("").alias("dimension"), F.col("category").alias("member"),
                            "revenue_before", "revenue_after", F.col("revenue_before").alias("change"),
                            F.lit(0.0).alias("expected_change"), F.lit(False).alias("followed"))
    return result
