"""Loads that follow each other on one warehouse.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from builders import demand_row, frames, retailer_row, sku_row
from palletline.plans.successive import finished_loads
from palletline.session import input_label
from palletline.sources.tables import StagedFeeds

D = dt.date


def feeds_of(spark):
    skus = [sku_row("A", "Carton"), sku_row("B", "Carton", file_date=D(2024, 2, 1)),
            sku_row("A", "Carton", price="9.000000", file_date=D(2024, 2, 1))]
    retailers = [retailer_row("R1"), retailer_row("R2", file_date=D(2024, 3, 1))]
    demand = [demand_row(D(2024, 1, 1), "A", "Carton", "R1"), demand_row(D(2024, 1, 1), "b ", "carton", "R1"),
              demand_row(D(2024, 1, 20), "B", "Carton", "R2"), demand_row(D(2024, 2, 10), "A", "Carton", "R2"),
              demand_row(D(2024, 2, 10), "A", "Carton", "R1"), demand_row(None, "A", "Carton", "R1", file_date=D(2024, 1, 1)),
              demand_row(D(2024, 4, 1), "never", "Carton", "R1"), demand_row(D(2024, 4, 1), "A", "Carton", "R1")]
    return StagedFeeds(*frames(spark, skus, retailers, [*demand, demand[-1]]))


def test_folders_of_one_name_have_their_own_warehouse():
    assert input_label("/a/feeds") != input_label("/b/feeds")
    assert input_label("/a/feeds/") == input_label("/a/feeds")
