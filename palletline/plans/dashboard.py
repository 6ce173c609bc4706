"""Refreshing many dashboard datasets from one pass over the facts.

Every page of a dashboard has its own slicers.  The facts are resolved and stored
once, marked with the pages whose slicers they pass, and all datasets of a page read
the facts marked for it.  The stored table has no partition columns, as Spark would
sort all facts by page to write those.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palletline.operators.facts import fact_columns
from palletline.operators.measures import RETAILER_COLUMNS, SKU_COLUMNS, Slicers
from palletline.plans.star import Star

SKU_ATTRIBUTES = ["sku", "pack_type", "category", "brand", "segment", "shelf_life_days"]
RETAILER_ATTRIBUTES = ["us_region", "channel", "account_status"]
# Datasets written side by side; each is a small job of its own.
WRITERS = 4


def _passing(slicers: Slicers):
    return slicers.all_of(slicers.names())


@dataclass(frozen=True)
class SlicedStar(Star):
    """A star whose facts pass some slicers; every report runs on it unchanged."""

    slicers: Slicers = Slicers()

    @classmethod
    def of(cls, star: Star, slicers: Slicers) -> SlicedStar:
        return cls(star.demand, star.dim_sku, star.dim_retailer, slicers)

    def facts(self, sku_attrs: Sequence[str] = (), retailer_attrs: Sequence[str] = ()) -> DataFrame:
        tested = [c for c in self.slicers.values if c not in (*sku_attrs, *retailer_attrs)]
        rows = super().facts([*sku_attrs, *[c for c in tested if c in SKU_COLUMNS]],
                             [*retailer_attrs, *[c for c in tested if c in RETAILER_COLUMNS and c not in SKU_COLUMNS]])
        return rows.where(_passing(self.slicers)).select(*fact_columns(), *sku_attrs, *retailer_attrs)

    def retailers(self) -> DataFrame:
        """The retailers that pass the slicers on retailer columns."""
        tested = [c for c in self.slicers.values if c in RETAILER_COLUMNS]
        return self.dim_retailer.where(self.slicers.all_of(tested))


@dataclass(frozen=True)
class PageStar(SlicedStar):
    """The stored facts of one page, which hold all attributes that reports ask for."""

    rows: DataFrame | None = None

    def facts(self, sku_attrs: Sequence[str] = (), retailer_attrs: Sequence[str] = ()) -> DataFrame:
        return self.rows.select(*fact_columns(), *sku_attrs, *retailer_attrs)


def _on(page: str) -> str:
    return f"on_{page}"


def page_facts(star: Star, pages: Mapping[str, Slicers]) -> DataFrame:
    """Every fact that passes the slicers of some page, once, with a column ``on_<page>``
    for each page: true where the fact passes its slicers."""
    passed = {_on(page): _passing(slicers) for page, slicers in pages.items()}
    return star.facts(SKU_ATTRIBUTES, RETAILER_ATTRIBUTES).withColumns(passed).where(
        reduce(or_, [F.col(c) for c in passed]))


def refresh(star: Star, pages: Mapping[str, Slicers], datasets: Mapping[tuple[str, str], Callable[[PageStar], DataFrame]],
            path: str) -> DataFrame:
    """Write every dataset as a table of its own, ``<path>/<page>/<dataset>``, replacing
    the refresh before; returns rows and revenue of each.

    ``datasets`` maps (page, dataset) to a report on that page's star."""
    spark, stored = star.demand.sparkSession, f"{path}/page_facts"
    tagged = page_facts(star, pages)
    tagged.write.mode("overwrite").parquet(stored)
    rows = spark.read.schema(tagged.schema).parquet(stored)

    def written(item) -> DataFrame:
        (page, name), report = item
        data = report(PageStar(star.demand, star.dim_sku, star.dim_retailer, pages[page],
                               rows.where(F.col(_on(page)))))
        data.write.mode("overwrite").parquet(f"{path}/{page}/{name}")
        data = spark.read.schema(data.schema).parquet(f"{path}/{page}/{name}")
        revenue = [F.sum(c) for c in data.columns if c.endswith("revenue")]
        total = sum((F.coalesce(r, F.lit(0)) for r in revenue), F.lit(0))
        known = F.coalesce(*revenue).isNotNull() if revenue else F.lit(False)
        return data.agg(F.count("*").alias("row_count"), F.when(known, total).cast("decimal(28,4)").alias("total_revenue")
                        ).select(F.lit(page).alias("page"), F.lit(name).alias("dataset"), "row_count", "total_revenue")

    with ThreadPoolExecutor(WRITERS) as pool:
        totals = list(pool.map(written, datasets.items()))
    result = totals[0]
    for one in totals[1:]:
        result = result.unionByName(one)
    return result
