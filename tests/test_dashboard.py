"""The dashboard refresh: every dataset equals its report on the sliced facts."""

from __future__ import annotations

import os
import uuid
from collections import Counter

from builders import D, demand_row, frames, retailer_row, sku_row
from conftest import source_dir
from palletline.jobs.dashboard import DATASETS, PAGES
from palletline.plans.dashboard import SlicedStar, page_facts, refresh
from palletline.plans.star import Star
from palletline.sources.tables import StagedFeeds


def rows(df):
    return Counter(str([round(v, 6) if isinstance(v, float) else v for v in r]) for r in df.collect())


def test_datasets_equal_reports_on_sliced_facts(spark, scratch_dir):
    star = Star.read(spark, source_dir("odd"))
    path = os.path.join(scratch_dir, uuid.uuid4().hex)
    totals = {(r["page"], r["dataset"]): r for r in refresh(star, PAGES, DATASETS, path).collect()}
    assert set(totals) == set(DATASETS)
    for (page, name), report in DATASETS.items():
        fresh = report(SlicedStar.of(star, PAGES[page]))
        stored = spark.read.parquet(f"{path}/{page}/{name}")
        assert rows(stored) == rows(fresh), name
        revenue = [v for r in stored.collect() for c, v in r.asDict().items() if c.endswith("revenue") and v is not None]
        got = totals[page, name]
        assert (got["row_count"], got["total_revenue"]) == (stored.count(), sum(revenue) if revenue else None), name


def test_all_pages_share_one_pass_over_the_demand(spark):
    star = Star.unnumbered(spark, source_dir("sf0.001"))
    plan = page_facts(star, PAGES)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "demand_stage" in line]
    assert len(scans) == 1


def test_facts_are_stored_once_and_need_no_sorting(spark, scratch_dir):
    day = D(2024, 12, 1)
    skus, retailers, demand = frames(
        spark, [sku_row("A", "Single", category="Dairy"), sku_row("B", "Carton")],
        [retailer_row("R1"), retailer_row("R2", region="Midwest")],
        [demand_row(day, sku, pack, rid) for sku, pack in (("A", "Single"), ("B", "Carton")) for rid in ("R1", "R2", "R3")])
    path = os.path.join(scratch_dir, uuid.uuid4().hex)
    refresh(Star.from_feeds(StagedFeeds(skus, retailers, demand)), PAGES,
            {("overview", "overview_cards"): DATASETS["overview", "overview_cards"]}, path)
    stored = f"{path}/page_facts"
    assert spark.read.parquet(stored).count() == 4  # R3 is unknown
    # Folders by page would make Spark sort every task's facts before it writes them.
    assert not [name for name in os.listdir(stored) if os.path.isdir(os.path.join(stored, name))]
