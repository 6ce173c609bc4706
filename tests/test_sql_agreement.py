"""Every job that states its result in SQL must agree with that SQL.

The SQL is run by DuckDB over the raw tables; the job by Spark.  Both run
on the small scale folder and on the folder of odd rows (NULLs, repeats and
repeated keys).
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import pytest

import palletline.jobs as jobs_pkg
from conftest import source_dir
from frames import assert_frames_match, duck_connection
from palletline.schemas import TABLE_DDL


def _pairs():
    for info in pkgutil.iter_modules(jobs_pkg.__path__):
        module = importlib.import_module(f"palletline.jobs.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__:
                continue
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if isinstance(sql, str):
                yield name, fn, sql


PAIRS = sorted(_pairs(), key=lambda p: p[0])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql(spark, scale, name, job, sql):
    root = source_dir(scale)
    actual = job(spark, root).toPandas()
    con = duck_connection(root, list(TABLE_DDL))
    expected = con.execute(sql).df()
    assert_frames_match(actual, expected)
