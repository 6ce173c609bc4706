"""Type-1 dimension loads on hand-made extracts."""

from __future__ import annotations

import datetime as dt

from builders import D, frames, retailer_row, sku_row
from palletline.operators.dimensions import (
    SKU_SPEC,
    accepted_states,
    build_dim_retailer,
    build_dim_sku,
    merge_dimension,
    normalize_sku_stage,
    replay_extracts,
    sku_rejects,
)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_one_sku_in_two_pack_types_gives_two_rows(spark):
    skus, _, _ = frames(spark, skus=[sku_row("SN-1", "Carton"), sku_row("SN-1", "Single")])
    dim = build_dim_sku(skus)
    assert _rows(dim, "sku_key", "sku", "pack_type") == [(1, "SN-1", "Carton"), (2, "SN-1", "Single")]


def test_key_spellings_resolve_alike(spark):
    skus, _, _ = frames(spark, skus=[sku_row(" sn-1 ", " carton "), sku_row("SN-1", "CARTON"),
                                     sku_row("sn-2", "Multi-pack"), sku_row("SN-3", "multi pack")])
    dim = build_dim_sku(skus)
    assert _rows(dim, "sku", "pack_type") == [("SN-1", "Carton"), ("SN-2", "Multipack"),
                                             ("SN-3", "Multipack")]


def test_second_extract_changes_nulls_adds_and_keeps(spark):
    first = [sku_row("A", "Carton", "1.000000"), sku_row("B", "Carton", "2.000000"),
             sku_row("C", "Carton", "3.000000")]
    later = D(2024, 4, 1)
    second = [sku_row("A", "Carton", "1.500000", later), sku_row("B", "Carton", None, later),
              sku_row("D", "Carton", "4.000000", later)]
    skus, _, _ = frames(spark, skus=first + second)
    dim = {r["sku"]: r for r in build_dim_sku(skus).collect()}
    assert [dim[k]["sku_key"] for k in "ABCD"] == [1, 2, 3, 4]
    assert str(dim["A"]["avg_price"]) == "1.500000"
    assert dim["B"]["avg_price"] is None          # a NULL overwrites
    assert str(dim["C"]["avg_price"]) == "3.000000"
    assert dim["C"]["load_date"] == dt.datetime(2024, 1, 1, 2, 0)   # absent: untouched
    assert dim["A"]["load_date"] == dt.datetime(2024, 4, 1, 2, 0)


def test_merge_into_existing_dimension_equals_full_replay(spark):
    first = [sku_row("A", "Carton"), sku_row("B", "Single")]
    second = [sku_row("B", "Single", "9.000000", D(2024, 2, 1)),
              sku_row("AA", "Carton", file_date=D(2024, 2, 1))]
    skus1, _, _ = frames(spark, skus=first)
    skus_all, _, _ = frames(spark, skus=first + second)
    skus2, _, _ = frames(spark, skus=second)
    target = build_dim_sku(skus1)
    batch = replay_extracts(accepted_states(normalize_sku_stage(skus2), SKU_SPEC), SKU_SPEC)
    merged = merge_dimension(target, batch, SKU_SPEC)
    cols = ["sku_key", "sku", "pack_type", "avg_price", "load_date"]
    assert _rows(merged, *cols) == _rows(build_dim_sku(skus_all), *cols)


def test_conflicting_rows_in_one_extract_are_rejected_and_repeats_count_once(spark):
    rows = [sku_row("A", "Carton", "1.000000"), sku_row("A", "Carton", "1.000000"),
            sku_row("B", "Carton", "1.000000"), sku_row("B", "Carton", "2.000000"),
            sku_row(None, "Carton"), sku_row("  ", "Carton"), sku_row("X" * 51, "Carton"),
            sku_row("C", "Crate")]
    skus, _, _ = frames(spark, skus=rows)
    assert _rows(build_dim_sku(skus), "sku") == [("A",)]
    reasons = sorted(r["reject_reason"] for r in sku_rejects(skus).collect())
    assert reasons == ["conflicting_rows", "conflicting_rows", "missing_sku", "missing_sku",
                       "sku_too_long", "unknown_pack_type"]


def test_retailer_labels_are_cleaned(spark):
    _, rets, _ = frames(spark, retailers=[
        retailer_row("r1", region="MIDWEST", channel="e-commerce", status="active "),
        retailer_row("R2 ", region="south ", channel="Ecommerce", status="Closed")])
    got = _rows(build_dim_retailer(rets), "retailer_id", "us_region", "channel", "account_status")
    assert got == [("R1", "Midwest", "E-commerce", "Active"), ("R2", "South", "E-commerce", "Closed")]
