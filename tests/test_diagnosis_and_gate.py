"""Models checked on made-up data with a known answer; the gate on edge cases."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import D, frames, demand_row, retailer_row, sku_row
from palletline.operators.diagnosis import (
    DRIVER_ATTRIBUTES,
    driver_coefficients,
    fit_driver_model,
    isolation_scores,
)
from palletline.operators.quality import QualityGateFailed, quality_gate
from palletline.jobs.quality import enforce_gate
from palletline.plans.star import Star
from palletline.sources.tables import StagedFeeds


def test_isolation_forest_ranks_injected_outlier_highest():
    rng = np.random.default_rng(7)
    x = rng.normal(100, 5, size=(500, 3))
    x[123] = [400, 20, 300]
    scores = isolation_scores(x, seed=1)
    assert int(np.argmax(scores)) == 123
    assert scores[123] > 0.6 > float(np.median(scores))


def test_driver_model_finds_the_planted_driver_and_beats_base_rate(spark):
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(4000):
        promo = bool(rng.random() < 0.5)
        region = str(rng.choice(["South", "West"]))
        high = rng.random() < (0.8 if promo else 0.2)
        rows.append(("Snacks", "Carton", region, "Retail", str(promo).lower(),
                     1.0 if high else 0.0, 1.0))
    schema = ", ".join(f"{a} string" for a in DRIVER_ATTRIBUTES) + ", label double, weight double"
    df = spark.createDataFrame(rows, schema)
    train, test = df.randomSplit([0.7, 0.3], seed=5)
    model = fit_driver_model(train)
    coefs = {(a, v): c for a, v, c, _ in driver_coefficients(model, train)}
    assert coefs[("promotion_flag", "true")] > coefs[("promotion_flag", "false")] + 1.0
    predicted = model.transform(test.fillna("(null)", subset=DRIVER_ATTRIBUTES))
    accuracy = predicted.where(F.col("prediction") == F.col("label")).count() / predicted.count()
    assert accuracy > 0.7   # the base rate of either class is about 0.5


def test_gate_fails_on_empty_facts_and_warns_on_negative_units(spark):
    skus, rets, demand = frames(
        spark, skus=[sku_row("A", "Carton")], retailers=[retailer_row("R1")],
        demand=[demand_row(D(2024, 1, 1), "A", "Carton", "R1", units=-3)])
    star = Star.from_feeds(StagedFeeds(skus, rets, demand))
    gate = {r["check_name"]: r["status"] for r in
            quality_gate(star.dim_sku, star.dim_retailer, star.facts()).collect()}
    assert gate["negative_units"] == "warn" and gate["fact_rows"] == "pass"
    empty = star.facts().where(F.lit(False))
    failing = quality_gate(star.dim_sku, star.dim_retailer, empty)
    assert {r["check_name"] for r in failing.where("status = 'fail'").collect()} == {"fact_rows"}
    with pytest.raises(QualityGateFailed):
        enforce_gate(failing)
