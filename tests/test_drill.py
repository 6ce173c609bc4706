"""Drill levels against the facts themselves, and the search for a decline's cause."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections import defaultdict

from pyspark.sql import functions as F

from builders import demand_row, frames, retailer_row, sku_row
from conftest import source_dir
from palletline.operators.drill import decline_cells, drill_levels, monthly_summary, revenue_decline_tree
from palletline.plans.star import Star
from palletline.sources.sinks import write_table
from palletline.sources.tables import StagedFeeds

D = dt.date


def test_levels_equal_the_facts(spark, scratch_dir):
    star = Star.read(spark, source_dir("odd"))
    got = drill_levels(write_table(monthly_summary(star), os.path.join(scratch_dir, uuid.uuid4().hex))).collect()
    groups = defaultdict(list)
    for f in star.facts(["category"], ["us_region"]).collect():
        d = f["date"]
        periods = {"month": d.replace(day=1), "quarter": D(d.year, (d.month - 1) // 3 * 3 + 1, 1), "year": D(d.year, 1, 1),
                   "total": None}
        for level, start in periods.items():
            for rolled in range(4):
                groups[level, start, None if rolled & 2 else f["category"], None if rolled & 1 else f["us_region"],
                       rolled].append(f)
    assert len(got) == len(groups)
    for r in got:
        facts = groups[r["level"], r["period_start"], r["category"], r["us_region"], r["grouping_id"]]
        distinct = [len({f[c] for f in facts}) for c in ("sku_key", "retailer_key", "date")]
        assert [r["fact_count"], r["unique_skus"], r["unique_retailers"], r["unique_days"]] == [len(facts), *distinct]
        revenue = [float(f["revenue"]) for f in facts if f["revenue"] is not None]
        for q, value in ((0.5, r["median_revenue"]), (0.9, r["p90_revenue"])):
            if not revenue:
                assert value is None
                continue
            assert value in revenue
            assert sum(v < value for v in revenue) <= (q + 0.01) * len(revenue)
            assert sum(v <= value for v in revenue) >= (q - 0.01) * len(revenue)


def test_the_tree_finds_a_planted_cause(spark):
    """Made-up sales: only one retailer's promoted dairy sales collapse."""
    skus = [sku_row(f"S{k}", "Carton", category=c, brand=None if k % 2 else "B") for k, c in enumerate(["Dairy", "Snacks"] * 3)]
    retailers = [retailer_row(f"R{k}", region=r) for k, r in enumerate(["South", "West", "South"])]
    demand = [demand_row(D(2024, month, 5), f"S{s}", "Carton", f"R{r}", promo=promo,
                         revenue="1.0000" if (month, s % 2, r, promo) == (12, 0, 1, True) else "100.0000")
              for month in (11, 12) for s in range(6) for r in range(3) for promo in (True, False)]
    star = Star.from_feeds(StagedFeeds(*frames(spark, skus, retailers, demand)))
    month = lambda m: F.month("date") == m
    rows = revenue_decline_tree(decline_cells(star, month(11), month(12))).collect()
    path = {r["level"]: (r["dimension"], r["member"]) for r in rows if r["followed"]}
    assert {("category", "Dairy"), ("promotion_flag", "true")} <= set(path.values())
    assert ("us_region", "West") in path.values() or ("retailer_id", "R1") in path.values()
    for level in path:
        parts = [r for r in rows if r["level"] == level]
        assert len({r["dimension"] for r in parts}) == 1 and sum(r["followed"] for r in parts) == 1
        parent = [r for r in rows if r["level"] == level - 1 and r["followed"]]
        for column in ("revenue_before", "revenue_after"):
            assert not parent or sum(r[column] for r in parts) == parent[0][column]


def test_no_tree_without_revenue_on_both_sides(spark):
    star = Star.from_feeds(StagedFeeds(*frames(spark, [sku_row("A", "Carton")], [retailer_row("R")],
                                               [demand_row(D(2024, 11, 5), "A", "Carton", "R")])))
    assert revenue_decline_tree(decline_cells(star, F.month("date") == 11, F.month("date") == 12)).collect() == []
