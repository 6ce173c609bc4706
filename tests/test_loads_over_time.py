"""Loads that follow each other: keys last, files arrive in parts, failures are logged.
All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from builders import demand_row, frames, retailer_row, sku_row
from palletline.operators.measures import Slicers, evaluate
from palletline.operators.quality import QualityGateFailed
from palletline.operators.reports import price_vs_demand
from palletline.plans.star import Star
from palletline.sources.landing import ingest_stream, loaded_rows
from palletline.sources.tables import StagedFeeds

D = dt.date
LINE = "2025-01-01,{},Carton,RET1,South,Retail,5,5,1,11.50,40,2.34,11.72,1,2.5"


@pytest.fixture
def folder(scratch_dir):
    return os.path.join(scratch_dir, uuid.uuid4().hex)


def test_a_landing_file_in_two_parts_loads_whole_and_once(spark, folder):
    name = "landing/demand/2025-01-02/feed.csv"

    def arrive(*numbered):
        rows = [(name, n, text) for n, text in numbered]
        spark.createDataFrame(rows, "file_name string, line_no int, line string").coalesce(1).write.mode(
            "append").parquet(f"{folder}/in")
        ingest_stream(spark, f"{folder}/in", f"{folder}/out", f"{folder}/checkpoint")
        return sorted(r["line_no"] for r in loaded_rows(spark, f"{folder}/out").collect())

    assert arrive((1, "header"), (2, LINE.format("S1"))) == [2]
    assert arrive((3, LINE.format("S2")), (4, LINE.format("S3"))) == [2, 3, 4]
    assert arrive((2, LINE.format("S1")), (3, LINE.format("S2"))) == [2, 3, 4]


def test_group_and_slice_by_one_column_and_no_slope_for_constant_prices(spark):
    skus = [sku_row(f"S{i}", "Carton", category="Snacks" if i % 2 else "Dairy") for i in range(40)]
    sales = [demand_row(D(2024, 1, 1 + k), f"S{i}", "Carton", "R1", units=3 + k, price=f"{i + 1}.370000")
             for i in range(40) for k in range(6)]
    feeds = StagedFeeds(*frames(spark, skus, [retailer_row("R1")], sales))
    star = Star.from_feeds(feeds)
    got = evaluate(star, ["total_units_sold"], by=["category"], slicers=Slicers(values={"category": ["Dairy"]}))
    assert [r["category"] for r in got.collect()] == ["Dairy"]
    spread = Star(feeds.demand.repartition(7), star.dim_sku, star.dim_retailer)
    assert price_vs_demand(spread).where("elasticity is not null").count() == 0
