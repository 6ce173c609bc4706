"""Named measures evaluated under any grouping and any slicers.

A measure is an aggregate expression built against a *keep* condition: the
slicers the measure honours beyond those applied to every measure of the
request.  ``evaluate`` applies the slicers that all requested measures keep
as a ``WHERE`` (so they reach the scan), folds the remaining ones into each
measure's conditional aggregate, and answers every measure in one
``groupBy(...).agg(...)``.  This is how a measure that overrides a slicer
(promoted revenue under a promotion slicer, say) is computed in the same
pass as the measures that keep it.

Measures that ignore grouping and slicers altogether (global stock extremes)
are computed once over all facts and joined to every row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palletline.functions.arith import safe_div, count_where
from palletline.plans.star import Star
from palletline.schemas import RETAILER_ATTRIBUTES, SKU_ATTRIBUTES

SKU_COLUMNS = {"sku", "pack_type", *SKU_ATTRIBUTES}
RETAILER_COLUMNS = {"retailer_id", *RETAILER_ATTRIBUTES}

Builder = Callable[[Column, "Context"], Column]


@dataclass(frozen=True)
class Context:
    """Parameters a measure may read: the report date replacing today."""

    as_of: dt.date | None = None


@dataclass(frozen=True)
class Measure:
    name: str
    build: Builder
    overrides: frozenset[str] = field(default_factory=frozenset)
    global_only: bool = False


def _when(keep: Column, col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(keep, c)


def _rev(keep):
    return F.sum(_when(keep, "revenue"))


def _units(keep):
    return F.sum(_when(keep, "units_sold"))


def _n(keep):
    return count_where(keep)


def _distinct(keep, col):
    return F.countDistinct(_when(keep, col)).cast("bigint")


def _promoted(keep):
    return keep & F.coalesce(F.col("promotion_flag"), F.lit(False))


def _not_promoted(keep):
    return keep & ~F.coalesce(F.col("promotion_flag"), F.lit(False))


def _month_of(as_of: dt.date, shift: int) -> Column:
    return F.add_months(F.trunc(F.lit(as_of), "month"), shift)


def _in_month(keep, ctx: Context, shift: int) -> Column:
    return keep & (F.trunc(F.col("date"), "month") == _month_of(ctx.as_of, shift))


def _since(keep, ctx: Context, days: int) -> Column:
    return keep & (F.col("date") >= F.date_sub(F.lit(ctx.as_of), days))


def _delivered(keep):
    return F.sum(_when(keep, "delivered_qty"))


_CATALOG: dict[str, Measure] = {}


def measure(name: str, overrides: Sequence[str] = (), global_only: bool = False):
    def register(fn: Builder) -> Builder:
        _CATALOG[name] = Measure(name, fn, frozenset(overrides), global_only)
        return fn
    return register


# Basic aggregates and sales ratios ---------------------------------------------------------
measure("total_revenue")(lambda k, c: _rev(k).cast("decimal(28,4)"))
measure("total_units_sold")(lambda k, c: _units(k).cast("bigint"))
measure("total_pallets_shipped")(lambda k, c: F.sum(_when(k, "pallets_shipped")).cast("bigint"))
measure("total_weight_shipped")(
    lambda k, c: F.sum(_when(k, "weight_lbs_shipped")).cast("decimal(28,2)"))
measure("avg_price_per_unit")(lambda k, c: F.avg(_when(k, "avg_price")).cast("double"))
measure("transaction_count")(lambda k, c: _n(k))
measure("unique_days")(lambda k, c: _distinct(k, "date"))
measure("unique_skus")(lambda k, c: _distinct(k, "sku_key"))
measure("unique_retailers")(lambda k, c: _distinct(k, "retailer_key"))
measure("avg_daily_revenue")(lambda k, c: F.try_divide(
    _rev(k).cast("double"), _distinct(k & F.col("revenue").isNotNull(), "date").cast("double")))
measure("revenue_per_sku")(lambda k, c: safe_div(_rev(k), _distinct(k, "sku_key")))
measure("revenue_per_retailer")(lambda k, c: safe_div(_rev(k), _distinct(k, "retailer_key")))
measure("avg_units_per_transaction")(lambda k, c: safe_div(_units(k), _n(k)))
measure("avg_revenue_per_transaction")(lambda k, c: safe_div(_rev(k), _n(k)))
measure("avg_revenue_per_day")(lambda k, c: safe_div(_rev(k), _distinct(k, "date")))

# Promotion, fulfilment and stock ------------------------------------------------------------
measure("promo_revenue", overrides=["promotion_flag"])(
    lambda k, c: _rev(_promoted(k)).cast("decimal(28,4)"))
measure("promo_units", overrides=["promotion_flag"])(
    lambda k, c: _units(_promoted(k)).cast("bigint"))
measure("non_promo_revenue", overrides=["promotion_flag"])(
    lambda k, c: _rev(_not_promoted(k)).cast("decimal(28,4)"))
measure("promo_revenue_percent", overrides=["promotion_flag"])(
    lambda k, c: safe_div(_rev(_promoted(k)), _rev(k)) * 100)
measure("promo_impact", overrides=["promotion_flag"])(
    lambda k, c: safe_div(_rev(_promoted(k)), _rev(_not_promoted(k))) * 100)
measure("total_delivered")(lambda k, c: _delivered(k).cast("bigint"))
measure("fulfillment_rate")(lambda k, c: safe_div(
    _delivered(k), F.coalesce(_delivered(k), F.lit(0)) + F.coalesce(_units(k), F.lit(0))) * 100)
measure("fill_rate")(lambda k, c: safe_div(_delivered(k), _units(k)) * 100)
measure("avg_stock_available")(lambda k, c: F.avg(_when(k, "stock_available")).cast("double"))
measure("avg_delivery_days")(lambda k, c: F.avg(_when(k, "avg_delivery_days")).cast("double"))
measure("days_inventory_outstanding")(lambda k, c: safe_div(
    F.avg(_when(k, "stock_available")), safe_div(_units(k), _distinct(k, "date"))))
measure("max_stock_level", global_only=True)(lambda k, c: F.max("stock_available"))
measure("min_stock_level", global_only=True)(lambda k, c: F.min("stock_available"))

# Time intelligence (``as_of`` replaces today; these override the date slicer) ---------------
measure("revenue_this_month", overrides=["date"])(
    lambda k, c: _rev(_in_month(k, c, 0)).cast("decimal(28,4)"))
measure("revenue_last_month", overrides=["date"])(
    lambda k, c: _rev(_in_month(k, c, -1)).cast("decimal(28,4)"))
measure("mom_growth_percent", overrides=["date"])(lambda k, c: F.when(
    F.coalesce(_rev(_in_month(k, c, -1)), F.lit(0)) == 0, F.lit(0.0)).otherwise(
    (F.coalesce(_rev(_in_month(k, c, 0)), F.lit(0)) - _rev(_in_month(k, c, -1))).cast("double")
    / _rev(_in_month(k, c, -1)).cast("double") * 100))
measure("revenue_last_7_days", overrides=["date"])(
    lambda k, c: _rev(_since(k, c, 7)).cast("decimal(28,4)"))
measure("revenue_last_30_days", overrides=["date"])(
    lambda k, c: _rev(_since(k, c, 30)).cast("decimal(28,4)"))

# Data quality ---------------------------------------------------------------------------------
measure("negative_units_count")(lambda k, c: _n(k & (F.col("units_sold") < 0)))
measure("zero_stock_count")(
    lambda k, c: _n(k & (F.coalesce(F.col("stock_available"), F.lit(0)) == 0)))
measure("high_delivery_count")(lambda k, c: _n(k & (F.col("avg_delivery_days") > 5)))
measure("data_quality_score")(lambda k, c: (F.lit(1.0) - (
    _n(k & (F.col("units_sold") < 0)) + _n(k & (F.coalesce(F.col("stock_available"), F.lit(0)) == 0))
).cast("double") / _n(k).cast("double")) * 100)

# Retailers ------------------------------------------------------------------------------------
measure("active_retailers")(lambda k, c: _distinct(k & (F.col("units_sold") > 0), "retailer_key"))

# Other names the dashboard uses for the same measures.
ALIASES = {
    "promotion_sales_percent": "promo_revenue_percent",
    "avg_stock_availability": "avg_stock_available",
    "has_negative_units": "negative_units_count",
    "zero_stock_days": "zero_stock_count",
    "high_delivery_day_count": "high_delivery_count",
    "zero_stock_days_count": "zero_stock_count",
    "high_delivery_days_count": "high_delivery_count",
}


def catalog() -> dict[str, Measure]:
    return dict(_CATALOG)


def get(name: str) -> Measure:
    return _CATALOG[ALIASES.get(name, name)]


@dataclass(frozen=True)
class Slicers:
    """Multi-value filters: OR within a column, AND across columns.

    ``values`` maps a fact or dimension column to its allowed values (a NULL
    never passes); ``date_range`` bounds the fact date inclusively.
    """

    values: Mapping[str, Sequence] = field(default_factory=dict)
    date_range: tuple[dt.date, dt.date] | None = None

    def names(self) -> list[str]:
        return [*self.values, *(["date"] if self.date_range else [])]

    def condition(self, name: str) -> Column:
        if name == "date":
            lo, hi = self.date_range
            return F.col("date").between(F.lit(lo), F.lit(hi))
        return F.col(name).isin(list(self.values[name])) & F.col(name).isNotNull()

    def all_of(self, names: Sequence[str]) -> Column:
        cond = F.lit(True)
        for name in names:
            cond = cond & self.condition(name)
        return cond


def _attributes(columns: Sequence[str]) -> tuple[list[str], list[str]]:
    columns = list(dict.fromkeys(columns))  # grouped and sliced alike: once is enough
    sku = [c for c in columns if c in SKU_COLUMNS]
    retailer = [c for c in columns if c in RETAILER_COLUMNS and c not in SKU_COLUMNS]
    return sku, retailer


def evaluate(star: Star, measures: Sequence[str], by: Sequence[str] = (),
             slicers: Slicers | None = None, as_of: dt.date | None = None,
             facts: DataFrame | None = None,
             grouping_sets: Sequence[Sequence[str]] | None = None) -> DataFrame:
    """One row per group of ``by`` among facts passing every slicer, with one
    column per measure.

    ``by`` may name fact columns, dimension attributes or derived columns
    already present on ``facts`` (a caller may pass prepared facts, e.g.
    with a ``month`` column).  With ``grouping_sets`` the groups are those
    sets of ``by`` (subtotals and a grand total in one pass) and a
    ``grouping_id`` column tells rolled-up NULLs from NULL values.
    """
    slicers = slicers or Slicers()
    ctx = Context(as_of)
    chosen = [get(m) for m in measures]
    local = [m for m in chosen if not m.global_only]
    if facts is None:
        sku_attrs, retailer_attrs = _attributes([*by, *slicers.values])
        facts = star.facts(sku_attrs, retailer_attrs)

    names = slicers.names()
    shared = [s for s in names if all(s not in m.overrides for m in local)]
    rest = [s for s in names if s not in shared]
    scoped = facts.where(slicers.all_of(shared))
    aggs = [m.build(slicers.all_of([s for s in rest if s not in m.overrides]), ctx).alias(m.name)
            for m in local]
    passing = count_where(slicers.all_of(rest)).alias("_passing")
    if grouping_sets is None:
        grouped = scoped.groupBy(*by).agg(*aggs, passing)
        keys = list(by)
    else:
        grouped = scoped.groupingSets([list(s) for s in grouping_sets], *by).agg(
            *aggs, passing, F.grouping_id().cast("int").alias("grouping_id"))
        keys = [*by, "grouping_id"]
    result = grouped.where(F.col("_passing") > 0).drop("_passing")

    globals_ = [m for m in chosen if m.global_only]
    if globals_:
        overall = star.facts().agg(*[m.build(F.lit(True), ctx).alias(m.name) for m in globals_])
        result = result.crossJoin(F.broadcast(overall))
    return result.select(*keys, *[m.name for m in chosen])


def period_comparison(star: Star, months_back: int, by: Sequence[str] = (),
                      period: str = "month", current_null_as_zero: bool = False) -> DataFrame:
    """Revenue per group and calendar period against the same group's revenue
    ``months_back`` months earlier, with the growth in percent.

    The earlier period is the whole calendar period shifted back, joined by
    key (never ``lag`` over the rows present), so a gap in the data does not
    shift the comparison.  Growth is 0 when the earlier revenue is 0 or NULL;
    with ``current_null_as_zero`` a NULL current revenue counts as 0.
    Columns: ``by``, ``period``, ``revenue``, ``previous_revenue``,
    ``growth_pct``.
    """
    sku_attrs, retailer_attrs = _attributes(by)
    facts = star.facts(sku_attrs, retailer_attrs).withColumn(
        "period", F.trunc("date", period).cast("date"))
    per = facts.groupBy(*by, "period").agg(F.sum("revenue").cast("decimal(28,4)").alias("revenue"))
    earlier = per.select(*[F.col(c).alias(f"_p_{c}") for c in by],
                         F.add_months("period", months_back).alias("_p_period"),
                         F.col("revenue").alias("previous_revenue"))
    cond = [per["period"] == earlier["_p_period"],
            *[per[c].eqNullSafe(earlier[f"_p_{c}"]) for c in by]]
    joined = per.join(earlier, cond, "left")
    current = F.coalesce(F.col("revenue"), F.lit(0)) if current_null_as_zero else F.col("revenue")
    growth = F.when(F.coalesce(F.col("previous_revenue"), F.lit(0)) == 0, F.lit(0.0)).otherwise(
        (current - F.col("previous_revenue")).cast("double")
        / F.col("previous_revenue").cast("double") * 100)
    return joined.select(*by, "period", "revenue", "previous_revenue", growth.alias("growth_pct"))
