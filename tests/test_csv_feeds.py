"""Typed CSV ingest of feed files; the file contents are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from palletline.sources.csv_feeds import ingest_auxiliary, ingest_demand, ingest_skus

SKU_HEADER = ("sku,brand,segment,category,pack_type,avg_price,avg_delivery_days,units_per_pack,"
              "packs_per_pallet,units_per_pallet,weight_lbs_per_pallet,requires_refrigeration,"
              "shelf_life_days")


def _write(folder: str, name: str, lines: list[str]) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as out:
        out.write("\n".join(lines) + "\n")
    return path


def test_sku_extract_is_typed_and_dated_from_its_path(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "skus", "2024-03-31")
    _write(folder, "dim_skus.csv", [
        SKU_HEADER,
        "SN-1,Norvale,Core,Snacks,Carton,5.2312345678901234,3.0456,12,40,480,500,1,90",
        "SN-2,Norvale,Core,Snacks,Single,abc,3,1,40,40,500,0,90",
        "SN-3,Norvale,Core,Snacks,Single,5.1,3,1,40,40,500,maybe,90",
        "SN-4,Norvale,Core,Snacks,Single,5.1,3,1,40",
    ])
    good, rejected = ingest_skus(spark, folder)
    row = good.collect()[0]
    assert row["sku"] == "SN-1" and row["avg_price"] == Decimal("5.231235")
    assert row["avg_delivery_days"] == Decimal("3.046") and row["requires_refrigeration"] is True
    assert row["file_date"] == dt.date(2024, 3, 31)
    reasons = sorted(r["reason"] for r in rejected.collect())
    assert reasons == ["avg_price:bad_value", "field_count", "requires_refrigeration:bad_value"]


def test_demand_file_keeps_empty_fields_as_null(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "demand")
    _write(folder, "day.csv", [
        "date,sku,pack_type,retailer_id,us_region,channel,units_sold,delivered_qty,pallets_shipped,"
        "weight_lbs_shipped,stock_available,avg_price,revenue,promotion_flag,avg_delivery_days",
        '2024-12-31,SN-1,Carton,"RET,1",South,Retail,-3,,1,11.50,,2.5,7.5000,0,1.5',
        "2024-12-32,SN-1,Carton,RET1,South,Retail,3,3,1,11.50,4,2.5,7.5000,0,1.5",
    ])
    good, rejected = ingest_demand(spark, folder, file_date=dt.date(2025, 1, 1))
    row = good.collect()[0]
    assert row["retailer_id"] == "RET,1" and row["units_sold"] == -3
    assert row["delivered_qty"] is None and row["stock_available"] is None
    assert [r["reason"] for r in rejected.collect()] == ["date:bad_value"]


def test_region_map_state_list_becomes_an_array(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "regions")
    _write(folder, "region_map.csv", [
        "fmcg_region,us_region,us_states,anchor_city,anchor_state",
        'ZN-Lakes,Midwest,"IL, IN,,OH ",Lakeport,IL',
    ])
    good, _ = ingest_auxiliary(spark, "region_map", folder)
    assert good.collect()[0]["us_states"] == ["IL", "IN", "OH"]


def test_new_files_are_loaded_once_across_restarts(spark, scratch_dir):
    from palletline.sources.csv_feeds import ingest_new_files

    header = ("date,sku,pack_type,retailer_id,us_region,channel,units_sold,delivered_qty,"
              "pallets_shipped,weight_lbs_shipped,stock_available,avg_price,revenue,"
              "promotion_flag,avg_delivery_days")
    line = "2024-12-31,SN-1,Carton,RET1,South,Retail,3,3,1,11.50,4,2.5,7.5000,0,1.5"
    run = os.path.join(scratch_dir, "csv-stream")
    landing = os.path.join(run, "landing")
    _write(os.path.join(landing, "2025-01-01"), "a.csv", [header, line, line.replace(",3,3,", ",x,3,")])
    ingest_new_files(spark, landing, os.path.join(run, "out"), os.path.join(run, "ckpt"))
    _write(os.path.join(landing, "2025-01-02"), "b.csv", [header, line, line])
    ingest_new_files(spark, landing, os.path.join(run, "out"), os.path.join(run, "ckpt"))
    ingest_new_files(spark, landing, os.path.join(run, "out"), os.path.join(run, "ckpt"))
    loaded = spark.read.parquet(os.path.join(run, "out", "loaded"))
    assert loaded.count() == 3
    assert sorted(r["file_date"] for r in loaded.select("file_date").collect()) == [
        dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 2)]
    rejected = spark.read.parquet(os.path.join(run, "out", "rejected"))
    assert [r["reason"] for r in rejected.collect()] == ["units_sold:bad_value"]


def test_retailer_files_replace_staging_and_quarantine_long_text(spark, scratch_dir):
    from palletline.jobs.landing import load_retailer_files

    header = ("retailer_id,customer_id,customer_name,us_region,channel,n_stores,contract_start_date,"
              "annual_revenue_potential,account_status")
    # The path holds an earlier date as well; the last one is the extract's.
    folder = os.path.join(scratch_dir, "retailers-2020-01-01")
    _write(os.path.join(folder, "2024-06-30"), "retailers.csv", [
        header,
        'R1,C1,"Marks ""M"", two\nlines", South ,Retail,3,2020-02-29,10.005,Active',
        f"{'x' * 50},,,,,,,,",
        f"{'x' * 51},C1,Name,South,Retail,3,2020-02-29,10,Active",
        f"R4,C1,{'n' * 301},South,Retail,3,2020-02-29,10,Active",
        "R5,C1,Name,South,Retail,3,2021-02-29,10,Active",
    ])
    out = os.path.join(scratch_dir, "retailer-staging")
    for _ in range(2):  # a second load of the same files changes nothing
        loaded = load_retailer_files(spark, folder, out).orderBy("retailer_id").collect()
        assert [r["retailer_id"] for r in loaded] == ["R1", "x" * 50]
        assert loaded[0]["customer_name"] == 'Marks "M", two\nlines' and loaded[0]["us_region"] == " South "
        assert loaded[0]["annual_revenue_potential"] == Decimal("10.01")
        assert loaded[1]["customer_name"] is None and loaded[1]["file_date"] == dt.date(2024, 6, 30)
        rejected = spark.read.parquet(f"{out}/retailer_rejects").collect()
        assert sorted(r["reason"] for r in rejected) == [
            "contract_start_date:bad_value", "customer_name:too_long", "retailer_id:too_long"]
        assert {r["file_date"] for r in rejected} == {dt.date(2024, 6, 30)}
