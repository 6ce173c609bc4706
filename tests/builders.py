"""Small hand-made feed rows for edge-case tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from palletline.schemas import DEMAND_STAGE_DDL, RETAILER_STAGE_DDL, SKU_STAGE_DDL, struct_of

D = dt.date


def sku_row(sku, pack, price="5.000000", file_date=D(2024, 1, 1), brand="Brand", category="Snacks",
            shelf=30):
    return (sku, brand, "Seg", category, pack, None if price is None else Decimal(price),
            Decimal("3.000"), 6, 40, 240, 500, False, shelf, file_date)


def retailer_row(rid, name="Store", region="South", channel="Retail", status="Active",
                 file_date=D(2024, 1, 1), stores=10):
    return (rid, "C" + (rid or "x"), name, region, channel, stores, D(2020, 1, 1),
            Decimal("1000.00"), status, file_date)


def demand_row(date, sku, pack, rid, units=10, revenue="50.0000", price="5.000000", stock=100,
               promo=False, delivered=None, days="2.000", file_date=None):
    return (date, sku, pack, rid, "South", "Retail", units,
            units if delivered is None else delivered, 1, Decimal("25.00"), stock,
            None if price is None else Decimal(price),
            None if revenue is None else Decimal(revenue), promo,
            None if days is None else Decimal(days), file_date or date)


def frames(spark, skus=(), retailers=(), demand=()):
    return (spark.createDataFrame(list(skus), struct_of(SKU_STAGE_DDL)),
            spark.createDataFrame(list(retailers), struct_of(RETAILER_STAGE_DDL)),
            spark.createDataFrame(list(demand), struct_of(DEMAND_STAGE_DDL)))
