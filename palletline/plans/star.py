"""The star schema the measures and reports read.

``Star`` bundles the staged demand with both dimensions.  Analytics ask it
for facts carrying just the dimension attributes they group or filter on;
the key resolution and the attribute lookup are one join per dimension, and
Catalyst prunes every column the request does not use down to the scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palletline.functions.arith import ntz

from palletline.operators.dimensions import build_dim_retailer, build_dim_sku, current_products, current_retailers
from palletline.operators.facts import (
    RETAILER_PREFIX,
    SKU_PREFIX,
    fact_columns,
    is_fact,
    rejected_lines,
    resolve_demand,
    with_fact_keys,
)
from palletline.sources.tables import StagedFeeds

# Load time stamped on every fact of a nightly build.
DEFAULT_FACT_LOAD_TS = dt.datetime(2025, 4, 1, 2, 0)


def ts_literal(value: dt.datetime) -> Column:
    return ntz(value)


@dataclass(frozen=True)
class Star:
    demand: DataFrame
    dim_sku: DataFrame
    dim_retailer: DataFrame

    @classmethod
    def from_feeds(cls, feeds: StagedFeeds) -> Star:
        """Build both dimensions from every staged extract and pair them with
        the staged demand."""
        return cls(feeds.demand, build_dim_sku(feeds.sku), build_dim_retailer(feeds.retailer))

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> Star:
        return cls.from_feeds(StagedFeeds.read(spark, root))

    @classmethod
    def unnumbered(cls, spark: SparkSession, root: str) -> Star:
        """The same star with natural keys in place of surrogate ones."""
        feeds = StagedFeeds.read(spark, root)
        return cls(feeds.demand, current_products(feeds.sku), current_retailers(feeds.retailer))

    def resolved(self, sku_attrs: Sequence[str] = (), retailer_attrs: Sequence[str] = ()
                 ) -> DataFrame:
        return resolve_demand(self.demand, self.dim_sku, self.dim_retailer, sku_attrs,
                              retailer_attrs)

    def facts(self, sku_attrs: Sequence[str] = (), retailer_attrs: Sequence[str] = ()
              ) -> DataFrame:
        """Loaded facts (date, keys, the nine values) plus requested attributes.

        Attributes keep their dimension names; the staged spellings of
        ``sku``, ``pack_type``, ``us_region`` and ``channel`` are not carried.
        """
        rows = self.resolved(sku_attrs, retailer_attrs).where(is_fact())
        extra = [F.col(SKU_PREFIX + a).alias(a) for a in sku_attrs]
        extra += [F.col(RETAILER_PREFIX + a).alias(a) for a in retailer_attrs]
        return rows.select(*fact_columns(), *extra)

    def fact_table(self, load_ts: dt.datetime = DEFAULT_FACT_LOAD_TS,
                   key_offset: Column | int = 0) -> DataFrame:
        """The fact table as written: ``fact_key``, the columns and ``load_date``."""
        return with_fact_keys(self.facts(), ts_literal(load_ts), key_offset)

    def rejects(self) -> DataFrame:
        return rejected_lines(self.resolved())
