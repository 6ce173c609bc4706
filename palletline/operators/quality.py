"""Data-quality checks over the staged feeds and the built warehouse.

Every check is an aggregate (often a single row) or a filter; none pulls
rows to the driver.  The gate turns check values into pass / warn / fail
rows, and the caller decides to stop a load on a failure.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palletline.functions.arith import count_where, ntz
from palletline.functions.normalize import norm_key, norm_pack_type, strip_ws
from palletline.schemas import (
    FACT_VALUES,
    RETAILER_LENGTH_LIMITS,
    SKU_LENGTH_LIMITS,
)


def row_counts(tables: Mapping[str, DataFrame], name_col: str = "table_name",
               count_col: str = "row_count") -> DataFrame:
    """One ``(name, rows)`` row per table, every row counted."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias(count_col))
             .select(F.lit(name).alias(name_col), count_col) for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _blank(col: str) -> Column:
    return F.col(col).isNull() | (strip_ws(col) == "")


def missing_keys(demand: DataFrame) -> DataFrame:
    return demand.agg(count_where(_blank("sku")).alias("missing_sku"),
                      count_where(_blank("retailer_id")).alias("missing_retailer"))


def duplicate_natural_keys(sku_stage: DataFrame) -> DataFrame:
    """Normalized product keys sent more than once within one extract, with
    the number of rows and of distinct rows (all columns as stored)."""
    keyed = sku_stage.select(
        "file_date", norm_key("sku").alias("_sku"), norm_pack_type("pack_type").alias("_pack"),
        F.struct(*sku_stage.columns).alias("_row"))
    grouped = (keyed.where(F.col("_sku").isNotNull() & F.col("_pack").isNotNull())
               .groupBy("file_date", "_sku", "_pack")
               .agg(F.count(F.lit(1)).cast("bigint").alias("cnt"),
                    F.countDistinct("_row").cast("bigint").alias("distinct_rows")))
    return grouped.where(F.col("cnt") > 1).select(
        "file_date", F.col("_sku").alias("sku"), F.col("_pack").alias("pack_type"), "cnt",
        "distinct_rows")


def orphan_lines(resolved: DataFrame) -> DataFrame:
    """Dated demand lines whose product or retailer side does not resolve."""
    dated = resolved.where(F.col("date").isNotNull())
    no_sku = F.col("sku_key").isNull()
    no_ret = F.col("retailer_key").isNull()
    return dated.agg(count_where(no_sku | no_ret).alias("orphan_count"),
                     count_where(no_sku).alias("missing_sku_side"),
                     count_where(no_ret).alias("missing_retailer_side"))


def negative_units(facts: DataFrame) -> DataFrame:
    return facts.agg(count_where(F.col("units_sold") < 0).alias("negative_units_count"))


def price_mismatch(facts: DataFrame, dim_sku: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Facts priced more than ``tolerance`` (a fraction) away from the list price.

    The comparison is exact decimal arithmetic, so a difference of exactly
    the tolerance is never flagged."""
    prices = dim_sku.select("sku_key", F.col("avg_price").alias("dim_price"))
    joined = facts.select("date", "sku_key", "retailer_key",
                          F.col("avg_price").alias("fact_price")).join(prices, "sku_key")
    gap = F.abs(F.col("fact_price") - F.col("dim_price"))
    flagged = joined.where(F.col("fact_price").isNotNull() & F.col("dim_price").isNotNull()
                           & (F.col("dim_price") > 0)
                           & (gap > F.col("dim_price") * F.lit(tolerance).cast("decimal(4,3)")))
    return flagged.select("date", "sku_key", "retailer_key", "fact_price", "dim_price",
                          (gap.cast("double") / F.col("dim_price").cast("double")).alias("pct_diff"))


def freshness(facts: DataFrame) -> DataFrame:
    return facts.agg(F.max("date").alias("max_fact_date"))


def _too_long(limits: Mapping[str, int]) -> Column:
    cond = F.lit(False)
    for col, limit in limits.items():
        cond = cond | F.coalesce(F.length(col) > limit, F.lit(False))
    return cond


def _extra_rows(df: DataFrame, keys: list[Column], valid: Column) -> DataFrame:
    """Rows beyond the first per key, as a one-row count."""
    per_key = (df.where(valid).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")))
    return per_key.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("unique"))


def constraint_violations(sku_stage: DataFrame, retailer_stage: DataFrame, resolved: DataFrame
                          ) -> DataFrame:
    """Rows breaking the rules the warehouse enforces on write, per table and rule."""
    sku_keyed = sku_stage.select("*", norm_key("sku").alias("_k"),
                                 norm_pack_type("pack_type").alias("_p"))
    sku_counts = sku_keyed.agg(
        count_where(_blank("sku") | _blank("pack_type")).alias("not_null"),
        count_where(_too_long(SKU_LENGTH_LIMITS)).alias("length")).crossJoin(
        _extra_rows(sku_keyed, [F.col("file_date"), F.col("_k"), F.col("_p")],
                    F.col("_k").isNotNull() & F.col("_p").isNotNull()))

    ret_keyed = retailer_stage.select("*", norm_key("retailer_id").alias("_k"))
    ret_counts = ret_keyed.agg(
        count_where(_blank("retailer_id")).alias("not_null"),
        count_where(_too_long(RETAILER_LENGTH_LIMITS)).alias("length")).crossJoin(
        _extra_rows(ret_keyed, [F.col("file_date"), F.col("_k")], F.col("_k").isNotNull()))

    required = F.col("date").isNull() | _blank("sku") | _blank("pack_type") | _blank("retailer_id")
    unresolved = F.col("sku_key").isNull() | F.col("retailer_key").isNull()
    demand_counts = resolved.agg(
        count_where(required).alias("not_null"),
        count_where(~required & unresolved).alias("foreign_key"))

    def stacked(table: str, counts: DataFrame, rules: list[str]) -> DataFrame:
        stack = ", ".join(f"'{r}', CAST(`{r}` AS BIGINT)" for r in rules)
        return counts.selectExpr(f"'{table}' AS table_name",
                                 f"stack({len(rules)}, {stack}) AS (rule, violations)")

    return (stacked("sku_stage", sku_counts, ["not_null", "length", "unique"])
            .unionByName(stacked("retailer_stage", ret_counts, ["not_null", "length", "unique"]))
            .unionByName(stacked("demand_stage", demand_counts, ["not_null", "foreign_key"])))


def quality_gate(dim_sku: DataFrame, dim_retailer: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per check: table sizes and orphan facts fail, negative units warn."""
    sizes = {
        "dim_sku_rows": dim_sku.agg(F.count(F.lit(1)).alias("v")),
        "dim_retailer_rows": dim_retailer.agg(F.count(F.lit(1)).alias("v")),
        "fact_rows": facts.agg(F.count(F.lit(1)).alias("v")),
    }
    orphans = (facts.select("sku_key", "retailer_key")
               .join(dim_sku.select("sku_key", F.lit(True).alias("_s")), "sku_key", "left")
               .join(dim_retailer.select("retailer_key", F.lit(True).alias("_r")), "retailer_key",
                     "left")
               .agg(count_where(F.col("_s").isNull() | F.col("_r").isNull()).alias("v")))
    negatives = facts.agg(count_where(F.col("units_sold") < 0).alias("v"))

    rows = [df.select(F.lit(name).alias("check_name"), F.col("v").cast("bigint").alias("value"),
                      F.when(F.col("v") == 0, "fail").otherwise("pass").alias("status"))
            for name, df in sizes.items()]
    rows.append(orphans.select(F.lit("orphan_facts").alias("check_name"),
                               F.col("v").cast("bigint").alias("value"),
                               F.when(F.col("v") > 0, "fail").otherwise("pass").alias("status")))
    rows.append(negatives.select(F.lit("negative_units").alias("check_name"),
                                 F.col("v").cast("bigint").alias("value"),
                                 F.when(F.col("v") > 0, "warn").otherwise("pass").alias("status")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


class QualityGateFailed(RuntimeError):
    """Raised to stop a load when the quality gate has a failing check."""


def column_completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Percent of non-NULL values of every column, one aggregate per table."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count(F.col(c)).alias(c) for c in df.columns])
        long = counts.unpivot("_rows", df.columns, "column_name", "_non_null")
        parts.append(long.select(
            F.lit(name).alias("table_name"), "column_name",
            F.try_divide(F.col("_non_null").cast("double") * 100, F.col("_rows")).alias("pct_non_null")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_alerts(gate: DataFrame, alert_time: dt.datetime) -> DataFrame:
    """Alert rows for failed (Critical) and warned (Warning) gate checks."""
    flagged = gate.where(F.col("status").isin("fail", "warn"))
    severity = F.when(F.col("status") == "fail", "Critical").otherwise("Warning")
    return flagged.select(
        ntz(alert_time).alias("alert_time"),
        severity.alias("severity"), "check_name", "value",
        F.format_string("[%s] Warehouse quality check %s", severity, F.col("check_name"))
        .alias("subject"),
        F.format_string("Check %s returned %d and was marked %s", F.col("check_name"),
                        F.col("value"), F.col("status")).alias("issue"))


def fact_grain_repeats(facts: DataFrame) -> DataFrame:
    """Grain cells (date, product-pack, retailer) holding more than one fact."""
    grouped = facts.groupBy("date", "sku_key", "retailer_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("fact_count"),
        F.countDistinct(F.struct(*FACT_VALUES)).cast("bigint").alias("distinct_rows"))
    return grouped.where(F.col("fact_count") > 1)


def dc_state_mapping_gaps(dc_sites: DataFrame, region_map: DataFrame) -> DataFrame:
    """Distribution centres whose state is unmapped or mapped to other regions."""
    state_regions = region_map.select(
        "us_region", F.explode(F.split("us_states", ",")).alias("_state")).select(
        F.upper(strip_ws("_state")).alias("_state"), F.col("us_region").alias("_mapped")).where(
        F.col("_state") != "").distinct()
    sites = dc_sites.select("facility_id", "state", "us_region",
                            F.upper(strip_ws("state")).alias("_state"))
    per_site = sites.join(state_regions, "_state", "left").groupBy(
        "facility_id", "state", "us_region").agg(
        F.min("_mapped").alias("mapped_region"),
        F.count("_mapped").alias("_n_mapped"),
        count_where(F.col("_mapped") == F.col("us_region")).alias("_n_match"))
    issue = (F.when(F.col("_n_mapped") == 0, "unmapped_state")
             .when(F.col("_n_match") == 0, "region_mismatch"))
    return per_site.select("facility_id", "state", "us_region", "mapped_region",
                           issue.alias("issue")).where(F.col("issue").isNotNull())

