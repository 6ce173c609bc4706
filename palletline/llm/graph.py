"""Connected components of a link table, by repeated grouping and joining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palletline.llm.tables import saved


def _with_smallest(pairs: DataFrame) -> DataFrame:
    """Add the smallest partner ``low`` of each ``u`` (or ``u`` itself).  The
    minimum is a partial aggregate, and a much-linked ``u`` meets one row in
    the join, so its links can be split over tasks."""
    low = pairs.groupBy("u").agg(F.min("v").alias("low"))
    return pairs.join(low, "u").withColumn("low", F.least("u", "low"))


def components(links: DataFrame) -> DataFrame:
    """Components of the undirected links (``u``, ``v``).

    Returns (``node``, ``root``) for every node that has a link, where ``root``
    is the smallest node of its component.  Each pass first hangs every larger
    neighbour of a node on the node's smallest neighbour, then does the same
    for smaller neighbours; links shrink to one star per component after a
    number of passes logarithmic in the component's size.
    """
    links = links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    links = saved(links.distinct(), "links")
    seen = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = (_with_smallest(both).where("v > u")
                  .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        hung = _with_smallest(larger)
        smaller = (hung.select(F.explode(F.array(F.struct("u", F.col("low").alias("v")),
                                                 F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e"))
                   .select("e.*").where("u <> v").distinct())
        links = saved(smaller, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    stars = links.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return stars.union(links.select(F.col("v"), F.col("v")).distinct())
