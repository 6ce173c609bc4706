"""Approximate measures stay within their stated error of the exact answer."""

from __future__ import annotations

import numpy as np

from conftest import source_dir
from palletline.jobs import measures as M
from palletline.plans.star import Star

ROOT = source_dir("sf0.01")


def test_approx_distinct_retailers_within_five_percent(spark):
    approx = {r["month"]: r for r in M.approx_distinct_retailers_by_month(spark, ROOT).collect()}
    facts = Star.read(spark, ROOT).facts().toPandas()
    facts["month"] = facts["date"].map(lambda d: d.replace(day=1))
    for month, g in facts.groupby("month"):
        exact = g["retailer_key"].nunique()
        assert abs(approx[month]["approx_retailers"] - exact) <= 0.05 * exact
        assert approx[month]["transaction_count"] == len(g)


def _rank_ok(values: np.ndarray, answer: float, q: float, eps: float) -> bool:
    n = len(values)
    below = int((values < answer).sum())
    at_or_below = int((values <= answer).sum())
    return below <= q * n + eps * n and at_or_below >= q * n - eps * n


def test_approx_quantiles_within_rank_error(spark):
    got = {r["category"]: r for r in M.approx_revenue_quantiles_by_category(spark, ROOT).collect()}
    facts = Star.read(spark, ROOT).facts(sku_attrs=["category"]).toPandas()
    facts = facts[facts.revenue.notna()]
    for cat, g in facts.groupby("category", dropna=False):
        key = None if isinstance(cat, float) else cat
        values = g["revenue"].astype(float).to_numpy()
        assert got[key]["n_rows"] == len(values)
        assert _rank_ok(values, got[key]["approx_median"], 0.5, 0.01)
        assert _rank_ok(values, got[key]["approx_p90"], 0.9, 0.01)


def test_approx_p90_within_rank_error(spark):
    answer = M.revenue_p90_approx(spark, ROOT).first()["approx_p90"]
    values = Star.read(spark, ROOT).facts().toPandas()["revenue"].dropna().astype(float).to_numpy()
    assert _rank_ok(values, answer, 0.9, 0.001)
