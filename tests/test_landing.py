"""Parsing of landing CSV lines; the lines below are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from conftest import source_dir
from palletline.jobs.landing import landing_rejects
from palletline.sources.landing import _SPLIT, good_rows, parse_lines, rejected_lines
from palletline.sources.tables import read_table

NAME = "landing/demand/2025-01-02/feed.csv"
HEADER = "﻿date,sku,pack_type,retailer_id,us_region,channel,units_sold,delivered_qty," \
         "pallets_shipped,weight_lbs_shipped,stock_available,avg_price,revenue,promotion_flag," \
         "avg_delivery_days"
GOOD = "2025-01-01,SN-1,Carton,RET1,South,Retail,5,5,1,11.50,40,2.3456785,11.7284,1,2.500"


def _parse(spark, lines):
    rows = [(NAME, 1, HEADER)] + [(NAME, i + 2, line) for i, line in enumerate(lines)]
    return parse_lines(spark.createDataFrame(rows, "file_name string, line_no int, line string"))


def test_good_line_is_typed_and_rounded_half_up(spark):
    row = good_rows(_parse(spark, [GOOD + "\r"])).collect()[0]
    assert row["date"] == dt.date(2025, 1, 1)
    assert row["avg_price"] == Decimal("2.345679")
    assert row["promotion_flag"] is True
    assert row["file_date"] == dt.date(2025, 1, 2)


def test_quoted_field_with_comma_and_empty_fields(spark):
    line = '2025-01-01,"SN-1",Carton,"RET,1",South,Retail,5,5,1,,40,,11.7284,0,'
    row = good_rows(_parse(spark, [line])).collect()[0]
    assert row["retailer_id"] == "RET,1"
    assert row["weight_lbs_shipped"] is None and row["avg_price"] is None
    assert row["avg_delivery_days"] is None and row["promotion_flag"] is False


def test_first_failure_in_column_order(spark):
    bad = {
        "2025-13-04" + GOOD[10:]: "date:bad_value",
        "2024/12/30" + GOOD[10:]: "date:bad_value",
        GOOD.replace(",5,5,1,", ",abc,5,1,"): "units_sold:bad_value",
        GOOD.replace(",5,5,1,", ',"1,200",5,1,'): "units_sold:bad_value",
        GOOD.replace(",1,2.500", ",yes,2.500"): "promotion_flag:bad_value",
        GOOD.replace("SN-1", "S" * 51): "sku:too_long",
        "2025-13-04," + "S" * 60 + GOOD[15:]: "date:bad_value",
        GOOD.rsplit(",", 3)[0]: "field_count",
        GOOD + ",extra": "field_count",
    }
    got = {r["line"]: r["reason"] for r in rejected_lines(_parse(spark, list(bad))).collect()}
    assert got == bad


def test_every_line_is_good_or_quarantined(spark):
    root = source_dir("sf0.01")
    lines = read_table(spark, root, "landing_lines")
    parsed = parse_lines(lines)
    body = lines.where("line_no > 1").count()
    assert good_rows(parsed).count() + landing_rejects(spark, root).count() == body


def test_a_filter_on_the_reason_splits_each_line_once(spark):
    for part in (good_rows, rejected_lines):
        plan = part(_parse(spark, [GOOD]))._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count(_SPLIT) == 1


def test_a_very_long_line_without_quotes_is_split_in_one_pass(spark):
    (row,) = rejected_lines(_parse(spark, ["," * 1_000_000])).collect()
    assert row["reason"] == "field_count"
