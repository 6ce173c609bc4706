"""Global numbering, ranks and exact quantiles without funnelling rows through one task.

A window with an ``orderBy`` but no ``partitionBy`` sorts every row in a
single task.  The numbering operators instead range-partition the rows by
the order, number each range in parallel, and add the row counts of all
earlier ranges.  Only one row per range crosses to a single task, and it is
broadcast back.

Range boundaries come from sampling, and two executions of the same range
exchange may sample differently.  The range-partitioned rows, tagged with
their range, are therefore written once as a table in the shared checkpoint
folder, and both the per-range counts and the numbering read that table.
Writing also cuts the lineage, so a lost executor repeats only reads.
These operators are meant for dimension-sized inputs; exact quantiles over
fact-sized columns use ``exact_quantile``, which never orders the whole
column.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palletline.session import checkpoint_root

_PART = "_range_part"
_OFFSET = "_range_offset"


def _ranged(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    split = (df.repartitionByRange(partitions, *order) if partitions
             else df.repartitionByRange(*order))
    path = f"{checkpoint_root(df.sparkSession)}/range-splits/{uuid.uuid4().hex}"
    split.withColumn(_PART, F.spark_partition_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _offsets(ranged: DataFrame, weight: Column | None = None) -> DataFrame:
    """Per range: the total weight of all earlier ranges (one row per range)."""
    w = F.count(F.lit(1)) if weight is None else F.sum(weight)
    per_range = ranged.groupBy(_PART).agg(w.cast("bigint").alias("_w"))
    running = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    return per_range.select(_PART, F.coalesce(F.sum("_w").over(running), F.lit(0)).alias(_OFFSET))


def sequence_number(df: DataFrame, order: list[Column], name: str, start: int | Column = 1,
                    partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order`` (ascending).

    The order must be total (unique) for the numbers to be reproducible;
    every caller orders by a key.
    """
    keys = [f"_order{i}" for i in range(len(order))]
    start_col = start if isinstance(start, Column) else F.lit(start)
    columns = df.columns
    packed = df.select(F.struct(*[F.col(c) for c in columns]).alias("_row"),
                       start_col.alias("_start"), *[o.alias(k) for o, k in zip(order, keys)])
    ranged = _ranged(packed, [F.col(k) for k in keys], partitions)
    offsets = _offsets(ranged)
    within = Window.partitionBy(_PART).orderBy(*[F.col(k) for k in keys])
    numbered = (ranged.withColumn("_rn", F.row_number().over(within))
                .join(F.broadcast(offsets), _PART))
    return numbered.select(
        *[F.col(f"_row.{c}").alias(c) for c in columns],
        (F.col("_start") - 1 + F.col(_OFFSET) + F.col("_rn")).cast("bigint").alias(name))


def rank_desc(df: DataFrame, value: str, name: str, by: list[str] | tuple = (),
              partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1 + number of rows (of the same ``by`` group) with a
    strictly greater ``value``.

    Ties share a rank and the next rank skips, like SQL ``rank()``.  Values
    are first collapsed to (group, value, count), so a value held by many
    rows is one row in the ordering step.  The collapsed rows are
    range-partitioned by (group, value), so even a group holding most rows
    is spread over many ranges; a group's offset in each range is the
    running count of that group in earlier ranges (one small row per range
    and group), and ranks are joined back to the rows.
    """
    by = list(by)
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    order = [*[F.col(c).asc() for c in by], F.col(value).desc_nulls_last()]
    ranged = _ranged(counts, order, partitions)
    per_range = ranged.groupBy(_PART, *by).agg(F.sum("_n").alias("_w"))
    earlier = Window.partitionBy(*[F.col(c) for c in by]).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_range.select(_PART, *by, F.coalesce(F.sum("_w").over(earlier), F.lit(0))
                               .alias(_OFFSET))
    within = (Window.partitionBy(_PART, *by).orderBy(F.col(value).desc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    keyed = ranged.withColumn("_before", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    joined = keyed.join(offsets, [_PART, *by] if not by else
                        [keyed[_PART] == offsets[_PART],
                         *[keyed[c].eqNullSafe(offsets[c]) for c in by]])
    ranks = joined.select(*[keyed[c].alias(c) for c in by], keyed[value].alias(value),
                          (F.col(_OFFSET) + F.col("_before") + 1).cast("int").alias(name))
    cond = [df[value].eqNullSafe(ranks[value]), *[df[c].eqNullSafe(ranks[c]) for c in by]]
    out = df.join(ranks, cond, "left")
    for c in [*by, value]:
        out = out.drop(ranks[c])
    return out


def exact_quantile(df: DataFrame, value: str, q: float, accuracy: int = 100_000) -> DataFrame:
    """One row ``quantile``: the interpolated ``q`` quantile of the non-NULL
    ``value``s (positions ``q × (n − 1)``), NULL when there are none.

    Selection inside an approximate bracket: an approximate quantile summary
    (relative rank error 1/``accuracy``) gives values ``lo``/``hi`` around the
    two wanted positions; one aggregate counts the values below ``lo`` and finds
    the neighbours just outside the bracket, which matter when there are so few
    values that the bracket is a single one; and only the distinct values inside
    ``[lo, hi]``, with their counts, are ordered, range by range.  A value held
    by a huge number of rows is one row there.
    """
    values = df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("_v"))
    margin = 3.0 / accuracy
    bounds = values.agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", [max(q - margin, 0.0), min(q + margin, 1.0)], accuracy)
        .alias("_b")).select("_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))
    v, lo, hi = F.col("_v"), F.col("_lo"), F.col("_hi")
    tagged = values.crossJoin(F.broadcast(bounds))
    outside = tagged.agg(F.count_if(v < lo).alias("_below"), F.max("_n").alias("_n"),
                         F.max(F.when(v < lo, v)).alias("_before"),
                         F.min(F.when(v > hi, v)).alias("_after"))
    inside = _ranged(tagged.where(v.between(lo, hi)).groupBy("_v").agg(F.count(F.lit(1)).alias("_c")),
                     [v.asc()], None)
    within = Window.partitionBy(_PART).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    h = F.lit(q) * (F.col("_n") - 1)
    k = F.floor(h).cast("bigint")
    located = (inside.withColumn("_upto", F.sum("_c").over(within))
               .join(F.broadcast(_offsets(inside, F.col("_c"))), _PART)
               .crossJoin(F.broadcast(outside))
               .withColumn("_end", F.col("_below") + F.col(_OFFSET) + F.col("_upto")))

    def value_at(p):
        """The value at 0-based position ``p``: the one whose run of positions
        holds it, else the neighbour on that side of the bracket."""
        here = (p >= F.col("_end") - F.col("_c")) & (p < F.col("_end"))
        return F.coalesce(F.min(F.when(here, v)),
                          F.min(F.when(p < F.col("_below"), F.col("_before")).otherwise(F.col("_after"))))

    picked = located.agg(value_at(k).alias("_a"), value_at(k + 1).alias("_b"), F.max(h - k).alias("_frac"))
    result = F.when(F.col("_b").isNull() | (F.col("_frac") == 0), F.col("_a")).otherwise(
        F.col("_a") + F.col("_frac") * (F.col("_b") - F.col("_a")))
    return picked.select(result.alias("quantile"))
