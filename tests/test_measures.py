"""Measure evaluation on hand-made facts (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

from builders import D, demand_row, frames, retailer_row, sku_row
from palletline.operators.measures import Slicers, evaluate, period_comparison
from palletline.plans.star import Star
from palletline.sources.tables import StagedFeeds


def _star(spark, demand):
    skus, rets, dem = frames(
        spark, skus=[sku_row("A", "Carton", category="Snacks"), sku_row("B", "Single", category="Dairy")],
        retailers=[retailer_row("R1", region="South"), retailer_row("R2", region="West")],
        demand=demand)
    return Star.from_feeds(StagedFeeds(skus, rets, dem))


def test_gap_month_compares_with_the_empty_calendar_month(spark):
    star = _star(spark, [demand_row(D(2024, 1, 5), "A", "Carton", "R1", revenue="10.0000"),
                         demand_row(D(2024, 3, 5), "A", "Carton", "R1", revenue="30.0000"),
                         demand_row(D(2024, 4, 5), "A", "Carton", "R1", revenue="45.0000")])
    rows = {r["period"]: r for r in period_comparison(star, 1, by=["category"]).collect()}
    assert rows[D(2024, 3, 1)]["previous_revenue"] is None
    assert rows[D(2024, 3, 1)]["growth_pct"] == 0.0
    assert rows[D(2024, 4, 1)]["growth_pct"] == 50.0


def test_promoted_revenue_overrides_the_promotion_slicer_and_stock_ignores_all(spark):
    star = _star(spark, [
        demand_row(D(2024, 1, 5), "A", "Carton", "R1", revenue="10.0000", promo=False, stock=5),
        demand_row(D(2024, 1, 6), "A", "Carton", "R1", revenue="7.0000", promo=True, stock=9),
        demand_row(D(2024, 1, 7), "B", "Single", "R2", revenue="3.0000", promo=False, stock=1),
        demand_row(D(2024, 1, 8), "A", "Carton", "R1", revenue="2.0000", promo=None, stock=None)])
    slicers = Slicers(values={"us_region": ["South"], "promotion_flag": [False]},
                      date_range=(dt.date(2024, 1, 1), dt.date(2024, 1, 31)))
    rows = evaluate(star, ["total_revenue", "promo_revenue", "max_stock_level", "min_stock_level"],
                    by=["category"], slicers=slicers).collect()
    assert len(rows) == 1
    row = rows[0]
    assert row["category"] == "Snacks"
    assert float(row["total_revenue"]) == 10.0     # a NULL flag does not pass the slicer
    assert float(row["promo_revenue"]) == 7.0      # the promotion slicer is overridden
    assert (row["max_stock_level"], row["min_stock_level"]) == (9, 1)


def test_grand_total_and_quality_score(spark):
    star = _star(spark, [
        demand_row(D(2024, 1, 5), "A", "Carton", "R1", units=-2, stock=0),
        demand_row(D(2024, 1, 6), "B", "Single", "R2", units=4, stock=3)])
    row = evaluate(star, ["transaction_count", "negative_units_count", "zero_stock_count",
                          "data_quality_score", "fulfillment_rate"]).collect()[0]
    assert (row["transaction_count"], row["negative_units_count"], row["zero_stock_count"]) == (2, 1, 1)
    assert row["data_quality_score"] == 0.0
    assert row["fulfillment_rate"] == 50.0         # delivering what was sold scores 50
