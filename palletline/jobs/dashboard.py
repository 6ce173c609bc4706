"""The nightly refresh of all dashboard pages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from palletline.jobs.reports import REPORT_AS_OF, REPORT_NOW
from palletline.operators import quality as Q
from palletline.operators import reports as R
from palletline.operators.measures import Slicers
from palletline.plans.dashboard import refresh
from palletline.plans.star import Star
from palletline.session import job_root
from palletline.sources.tables import StagedFeeds

PAGES = {
    "overview": Slicers({"us_region": ["South", "West"], "channel": ["Retail", "Discount"]},
                        (dt.date(2024, 7, 1), dt.date(2024, 12, 31))),
    "products": Slicers({"category": ["Dairy", "Frozen"], "pack_type": ["Single"], "promotion_flag": [False]}),
    "regions": Slicers({"us_region": ["South", "West"], "channel": ["Retail", "Discount"], "account_status": ["Active"]}),
    "supply_chain": Slicers({"us_region": ["Midwest"]}, (dt.date(2024, 1, 1), dt.date(2024, 12, 31))),
    "quality": Slicers(),
}

DATASETS = {
    ("overview", "overview_cards"): R.overview_cards,
    ("overview", "revenue_trend_30d"): lambda star: R.revenue_trend(star, REPORT_AS_OF),
    ("overview", "top_skus"): R.top_skus,
    ("overview", "revenue_by_channel"): R.revenue_by_channel,
    ("products", "sku_revenue_matrix"): R.sku_revenue_matrix,
    ("products", "units_vs_revenue"): R.units_vs_revenue,
    ("products", "top_performers"): R.top_performers,
    ("products", "price_vs_demand"): R.price_vs_demand,
    ("products", "shelf_life_impact"): R.shelf_life_impact,
    ("products", "promotion_effectiveness"): R.promotion_effectiveness,
    ("regions", "revenue_by_region"): R.revenue_by_region,
    ("regions", "regional_trends_60d"): lambda star: R.regional_trends(star, REPORT_AS_OF),
    ("regions", "channel_distribution"): R.channel_distribution,
    ("regions", "stores_vs_revenue"): R.stores_vs_revenue,
    ("regions", "top_retailers"): R.top_retailers,
    ("regions", "account_status_mix"): lambda star: R.account_status_mix(star.retailers()),
    ("supply_chain", "supply_chain_cards"): R.supply_chain_cards,
    ("supply_chain", "pallets_trend"): R.pallets_trend,
    ("supply_chain", "delivery_histogram"): R.delivery_histogram,
    ("supply_chain", "stock_by_category"): R.stock_by_category,
    ("quality", "quality_cards"): lambda star: R.quality_cards(star, REPORT_NOW),
    ("quality", "warehouse_row_counts"): lambda star: Q.row_counts(
        {"dw.dim_sku": star.dim_sku, "dw.dim_retailer": star.dim_retailer, "dw.fact_sku_demand_daily": star.facts()},
        "object_name", "rows"),
}


def refresh_dashboard_pages(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the dataset behind every visual under its page's slicers; returns
    control totals per dataset."""
    feeds = StagedFeeds.read(spark, root)
    staged = {"sku_stage": feeds.sku, "retailer_stage": feeds.retailer, "demand_stage": feeds.demand}
    completeness = {("quality", "column_completeness"): lambda star: Q.column_completeness(staged)}
    return refresh(Star.from_feeds(feeds), PAGES, DATASETS | completeness, job_root(spark, root, "dashboard"))
