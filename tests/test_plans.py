"""Plan checks: filters reach the scan, no Python in the hot path, pruned reads."""

from __future__ import annotations

import pytest

from conftest import source_dir
from palletline.jobs import measures as M
from palletline.jobs import reports as R

ROOT = source_dir("sf0.01")


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_date_window_reaches_the_fact_scan(spark, capsys):
    plan = _plan(R.category_trends(spark, ROOT), capsys)
    assert "GreaterThanOrEqual(date,2024-11-15)" in plan


@pytest.mark.parametrize("job", [R.sales_summary_by_sku, R.regional_performance,
                                 M.sales_measures_by_category_month, M.sliced_category_measures])
def test_no_python_evaluation_in_report_plans(spark, capsys, job):
    plan = _plan(job(spark, ROOT), capsys)
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_fact_scan_reads_only_needed_columns(spark, capsys):
    plan = _plan(R.pallets_trend(spark, ROOT), capsys)
    demand_scans = [line for line in plan.splitlines()
                    if "ReadSchema" in line and "pallets_shipped" in line]
    assert demand_scans
    for line in demand_scans:
        assert "revenue" not in line and "stock_available" not in line


def test_results_do_not_depend_on_partition_count(spark):
    from frames import assert_frames_match
    from palletline.jobs import measures as M2

    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((R.top_skus(spark, ROOT).toPandas(),
                            M2.sku_revenue_rank(spark, ROOT).toPandas(),
                            M2.revenue_p90_exact(spark, ROOT).toPandas()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for a, b in zip(*results):
        assert_frames_match(a, b)
