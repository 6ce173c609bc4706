"""palletline: a consumer-goods demand warehouse and KPI engine on Spark.

The library turns raw product, retailer and daily-demand feeds into a star
schema (two type-1 dimensions with stable surrogate keys and a month
partitioned fact table), checks its quality, and answers the measures,
report datasets, gold aggregates and load-history analytics a sales and
supply-chain dashboard needs.  Everything is expressed as DataFrame
operations so Catalyst plans it and executors run it.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
