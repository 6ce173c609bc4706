"""Removal of lines that a site repeats on many of its pages.

A line is boilerplate where the pages of one site that carry it are more than a
given share of all pages of that site.  Shares sum to the mean number of lines
a page has, so a site can have only about (lines per page / ratio) such lines,
however large it is: its list fits in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palletline.llm.tables import saved

RATIO = 0.1
# On a site of a few pages every line has a large share; a line must also
# stand on this many pages.
MIN_PAGES = 5


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def drop_site_boilerplate(pages: DataFrame, site_col: str = "source", text_col: str = "text",
                          ratio: float = RATIO, min_pages: int = MIN_PAGES,
                          counts: bool = False) -> DataFrame:
    """The same rows, their text without the site's boilerplate lines.

    Lines are compared without surrounding spaces; blank lines stay.  A page
    made of boilerplate alone is a copy, not a page with a template, and is
    left whole.  Null texts stay null, and pages without a site count as one
    site.  With ``counts``, ``n_lines`` and ``n_dropped`` follow the columns.
    """
    site, text = F.xxhash64(F.col(site_col)), F.col(text_col)
    lines = F.split(text, "\n")
    known = pages.where(text.isNotNull()).select(
        site.alias("site"), F.array_distinct(F.transform(
            F.filter(lines, lambda x: F.trim(x) != ""), _line_hash)).alias("lines"))
    totals = known.groupBy("site").agg(F.count("*").alias("pages"))
    carrying = (known.select("site", F.explode("lines").alias("line"))
                .groupBy("site", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages))
    boilerplate = saved(carrying.join(totals, "site").where(F.col("n") > ratio * F.col("pages"))
                        .groupBy("site").agg(F.collect_set("line").alias("_boilerplate"))
                        .withColumnRenamed("site", "_site"), "boilerplate")

    marked = pages.withColumn("_site", site).join(boilerplate, "_site", "left")
    fresh = F.filter(lines, lambda x: (F.trim(x) == "") | ~F.array_contains("_boilerplate", _line_hash(x)))
    marked = marked.withColumn("_fresh", F.when(F.col("_boilerplate").isNotNull(), fresh))
    whole = F.col("_fresh").isNull() | ~F.exists("_fresh", lambda x: F.trim(x) != "")
    columns = [F.when(whole, text).otherwise(F.array_join("_fresh", "\n")).alias(c)
               if c == text_col else F.col(f"`{c}`") for c in pages.columns]
    if counts:
        columns += [F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
                    F.when(whole, 0).otherwise(F.size(lines) - F.size("_fresh")).alias("n_dropped")]
    return marked.select(columns)
