"""Distributed numbering and ranking agree with a brute-force ranking."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from palletline.operators.numbering import rank_desc, sequence_number


def test_sequence_number_is_dense_and_ordered(spark):
    keys = [f"k{i:04d}" for i in random.Random(1).sample(range(5000), 700)]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = sequence_number(df, [F.col("k")], "n", start=11, partitions=7).toPandas()
    expected = {k: i + 11 for i, k in enumerate(sorted(keys))}
    assert dict(zip(got.k, got.n)) == expected


def test_rank_desc_matches_min_rank_with_ties_and_nulls(spark):
    rng = random.Random(2)
    values = [rng.choice([None, 0, 0, 0, 1, 2, 3, 5, 5, 8]) for _ in range(400)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = rank_desc(df, "v", "r", partitions=5).toPandas().set_index("id")["r"]
    s = pd.Series(values, dtype="float64")
    ranks = s.rank(method="min", ascending=False, na_option="bottom").astype(int)
    assert got.sort_index().tolist() == ranks.tolist()


def test_rank_desc_within_groups_matches_brute_force(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["hot"] * 8 + ["a", "b", None]), rng.choice([None, 1, 2, 2, 3, 7]))
            for i in range(600)]
    df = spark.createDataFrame(rows, "id int, g string, v int")
    got = rank_desc(df, "v", "r", by=["g"], partitions=9).toPandas().set_index("id")["r"]
    pdf = pd.DataFrame(rows, columns=["id", "g", "v"]).set_index("id")
    pdf["g"] = pdf["g"].fillna("<null>")
    expected = pdf.groupby("g")["v"].rank(method="min", ascending=False, na_option="bottom")
    assert got.sort_index().tolist() == expected.astype(int).sort_index().tolist()


def test_exact_quantile_matches_interpolated_percentile(spark):
    from palletline.operators.numbering import exact_quantile

    rng = np.random.default_rng(9)
    # Heavy ties: a third of the rows hold one value.
    values = np.concatenate([rng.normal(50, 20, 2000).round(2), np.full(1000, 42.0)])
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double")
    for q in (0.1, 0.5, 0.9):
        for accuracy in (100, 100_000):
            got = exact_quantile(df, "v", q, accuracy).first()["quantile"]
            assert abs(got - float(np.quantile(values, q))) < 1e-9


def test_exact_quantile_of_very_few_values(spark):
    from palletline.operators.numbering import exact_quantile

    for values in ([], [3.0], [1.0, 2.0], [5.0, 1.0, 9.0], [float(i * i) for i in range(12)]):
        df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double")
        got = exact_quantile(df, "v", 0.9).first()["quantile"]
        assert got == (pytest.approx(float(np.quantile(values, 0.9))) if values else None)


def test_small_inputs_take_the_one_task_path_with_the_same_answer(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "b", None]), rng.choice([None, 1, 2, 2, 9])) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, g string, v int")
    small = rank_desc(df, "v", "r", by=["g"]).toPandas().sort_values("id")["r"].tolist()
    wide = rank_desc(df, "v", "r", by=["g"], partitions=4).toPandas().sort_values("id")["r"].tolist()
    assert small == wide
    keys = spark.createDataFrame([(f"k{i:03d}",) for i in rng.sample(range(900), 200)], "k string")
    one = sequence_number(keys, [F.col("k")], "n").toPandas().sort_values("k")["n"].tolist()
    assert one == list(range(1, 201))
