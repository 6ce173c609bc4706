"""Model-based revenue diagnosis: isolation-forest outliers and sales drivers.

Both models train on aggregates, not raw facts.  The isolation forest runs
once per region over that region's daily series (one row per day, a group
bounded by the calendar) inside ``applyInPandas``.  The driver model is a
Spark ML logistic regression fitted on attribute combinations weighted by
their high- and low-sales fact counts, which gives the same maximum
likelihood fit as the raw facts at a tiny fraction of the rows.
"""

from __future__ import annotations

import math
import sys
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palletline.operators.gold import HIGH_SALES_UNITS
from palletline.plans.star import Star
from palletline.session import checkpoint_root

N_TREES = 100
SUBSAMPLE = 256
OUTLIER_SCORE = 0.6
EULER_GAMMA = 0.5772156649015329


def _avg_path(n: int) -> float:
    """Average path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER_GAMMA) - 2.0 * (n - 1) / n


def _path_lengths(x: np.ndarray, sample: np.ndarray, rng: np.random.Generator,
                  depth: int, limit: int, idx: np.ndarray, out: np.ndarray) -> None:
    """Grow one isolation tree on ``sample`` and add each point's path length
    (rows ``idx`` of ``x``) to ``out``."""
    n = len(sample)
    if depth >= limit or n <= 1:
        out[idx] += depth + _avg_path(n)
        return
    spans = sample.max(axis=0) - sample.min(axis=0)
    features = np.flatnonzero(spans > 0)
    if len(features) == 0:
        out[idx] += depth + _avg_path(n)
        return
    q = rng.choice(features)
    split = rng.uniform(sample[:, q].min(), sample[:, q].max())
    left_s = sample[:, q] < split
    left_x = x[idx, q] < split
    _path_lengths(x, sample[left_s], rng, depth + 1, limit, idx[left_x], out)
    _path_lengths(x, sample[~left_s], rng, depth + 1, limit, idx[~left_x], out)


def isolation_scores(x: np.ndarray, seed: int, trees: int = N_TREES,
                     subsample: int = SUBSAMPLE) -> np.ndarray:
    """Anomaly score 2^(−E[h(x)] / c(ψ)) of every row: near 1 is anomalous,
    0.5 or below is ordinary."""
    n = len(x)
    if n == 0:
        return np.zeros(0)
    rng = np.random.default_rng(seed)
    psi = min(subsample, n)
    limit = math.ceil(math.log2(max(psi, 2)))
    total = np.zeros(n)
    for _ in range(trees):
        sample = x[rng.choice(n, psi, replace=False)]
        _path_lengths(x, sample, rng, 0, limit, np.arange(n), total)
    c = _avg_path(psi) or 1.0
    return np.power(2.0, -(total / trees) / c)


ISOLATION_SCHEMA = ("us_region string, date date, revenue double, units long, fact_count long, "
                    "anomaly_score double, is_outlier boolean")


def _score_series(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("date").reset_index(drop=True)
    features = pdf[["revenue", "units", "fact_count"]].astype("float64").fillna(0.0).to_numpy()
    region = pdf["us_region"].iloc[0] if len(pdf) else None
    seed = zlib.crc32(str(region).encode("utf-8"))
    scores = isolation_scores(features, seed)
    return pdf.assign(anomaly_score=scores, is_outlier=scores > OUTLIER_SCORE)


def isolation_anomalies(star: Star) -> DataFrame:
    """Isolation-forest score of every (region, day) from its revenue, units
    and fact count, fitted separately on each region's series."""
    daily = star.facts(retailer_attrs=["us_region"]).groupBy("us_region", "date").agg(
        F.sum("revenue").cast("double").alias("revenue"),
        F.sum("units_sold").cast("long").alias("units"),
        F.count(F.lit(1)).cast("long").alias("fact_count"))
    # Ship the scoring code with the task rather than requiring the package
    # to be installed on every executor.
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return daily.groupBy("us_region").applyInPandas(_score_series, ISOLATION_SCHEMA)


DRIVER_ATTRIBUTES = ["category", "pack_type", "us_region", "channel", "promotion_flag"]
DRIVER_SCHEMA = "attribute string, value string, coefficient double, odds_ratio double"


def driver_training_rows(star: Star, threshold: int = HIGH_SALES_UNITS) -> DataFrame:
    """Attribute combinations with their high- and low-sales fact counts as
    weighted label rows (label 1 weighted by high count, label 0 by the rest)."""
    facts = star.facts(sku_attrs=["category", "pack_type"],
                       retailer_attrs=["us_region", "channel"]).where(
        F.col("units_sold").isNotNull()).withColumn(
        "promotion_flag", F.when(F.col("promotion_flag").isNotNull(),
                                 F.col("promotion_flag").cast("string")))
    combos = facts.groupBy(*DRIVER_ATTRIBUTES).agg(
        F.count_if(F.col("units_sold") >= threshold).alias("_high"),
        F.count(F.lit(1)).alias("_n"))
    high = combos.select(*DRIVER_ATTRIBUTES, F.lit(1.0).alias("label"),
                         F.col("_high").cast("double").alias("weight"))
    low = combos.select(*DRIVER_ATTRIBUTES, F.lit(0.0).alias("label"),
                        (F.col("_n") - F.col("_high")).cast("double").alias("weight"))
    return high.unionByName(low).where(F.col("weight") > 0)


def fit_driver_model(rows: DataFrame, reg_param: float = 0.01):
    """Fit one-hot logistic regression on weighted rows; returns the pipeline model."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    filled = rows.fillna("(null)", subset=DRIVER_ATTRIBUTES)
    indexers = [StringIndexer(inputCol=a, outputCol=f"{a}_idx", handleInvalid="keep",
                              stringOrderType="alphabetAsc") for a in DRIVER_ATTRIBUTES]
    encoder = OneHotEncoder(inputCols=[f"{a}_idx" for a in DRIVER_ATTRIBUTES],
                            outputCols=[f"{a}_vec" for a in DRIVER_ATTRIBUTES], dropLast=False,
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{a}_vec" for a in DRIVER_ATTRIBUTES],
                                outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                            regParam=reg_param, elasticNetParam=0.0, maxIter=100)
    return Pipeline(stages=[*indexers, encoder, assembler, lr]).fit(filled)


def driver_coefficients(model, rows: DataFrame) -> list[tuple[str, str | None, float, float]]:
    """(attribute, value, coefficient, odds ratio) for every attribute value,
    named from the assembled feature vector's metadata."""
    features = model.transform(rows.fillna("(null)", subset=DRIVER_ATTRIBUTES).limit(0))
    meta = features.schema["features"].metadata["ml_attr"]["attrs"]
    slots = sorted((a["idx"], a["name"]) for group in meta.values() for a in group)
    coefs = model.stages[-1].coefficients.toArray()
    out = []
    for idx, name in slots:
        attr = next(a for a in DRIVER_ATTRIBUTES if name.startswith(f"{a}_vec_"))
        label = name[len(f"{attr}_vec_"):]
        if label in ("__unknown", "invalidValues"):
            continue
        value = None if label == "(null)" else label
        coef = float(coefs[idx])
        out.append((attr, value, coef, math.exp(coef)))
    return out


def high_sales_drivers(star: Star, threshold: int = HIGH_SALES_UNITS) -> DataFrame:
    """Which attribute values raise the odds of a high-sales fact: the fitted
    coefficient and odds ratio of each value."""
    spark = star.demand.sparkSession
    checkpoint_root(spark)
    # The fit makes many passes; cut the lineage so each pass reads the small
    # weighted table instead of re-resolving the facts.
    rows = driver_training_rows(star, threshold).checkpoint(eager=True)
    model = fit_driver_model(rows)
    return rows.sparkSession.createDataFrame(driver_coefficients(model, rows), DRIVER_SCHEMA)
