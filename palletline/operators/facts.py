"""Resolving staged demand lines to surrogate keys.

Every staged line is normalized (keys trimmed and upper-cased, pack types
matched loosely) and left-joined to the natural keys of both dimensions.  A
line with a date and both keys resolved is a fact; every other line is a
reject that names the side that failed.  Both outputs come from the same
resolved frame, so facts plus rejects always equal the staged lines.

The dimension joins carry any attributes a report needs in the same pass,
so no second join against a dimension is planned.  Neither side is
broadcast by hand: the dimensions are aggregates of their extracts, Spark
broadcasts them when their estimated or (adaptively) measured size is under
the broadcast threshold, and otherwise runs a shuffle join whose skewed
partitions adaptive execution splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palletline.functions.normalize import norm_key, norm_pack_type
from palletline.schemas import FACT_VALUES, column_names, DEMAND_STAGE_DDL

DEMAND_STAGE_COLUMNS = column_names(DEMAND_STAGE_DDL)


SKU_PREFIX = "_s_"
RETAILER_PREFIX = "_r_"


def _sku_key(sku: Column, pack: Column) -> Column:
    return F.struct(sku.alias("sku"), pack.alias("pack_type"))


def _retailer_key(retailer_id: Column) -> Column:
    return F.struct(retailer_id.alias("retailer_id"))


def _sku_side(dim_sku: DataFrame, attrs: Sequence[str]) -> DataFrame:
    return dim_sku.select(_sku_key(F.col("sku"), F.col("pack_type")).alias("_k_sku"), "sku_key",
                          *[F.col(a).alias(SKU_PREFIX + a) for a in attrs])


def _retailer_side(dim_retailer: DataFrame, attrs: Sequence[str]) -> DataFrame:
    return dim_retailer.select(_retailer_key(F.col("retailer_id")).alias("_k_ret"), "retailer_key",
                               *[F.col(a).alias(RETAILER_PREFIX + a) for a in attrs])


def resolve_demand(demand: DataFrame, dim_sku: DataFrame, dim_retailer: DataFrame,
                   sku_attrs: Sequence[str] = (), retailer_attrs: Sequence[str] = ()) -> DataFrame:
    """Staged lines with ``sku_key`` and ``retailer_key`` (NULL when a side
    does not resolve) plus the requested dimension attributes.

    Dimension attributes come out prefixed (``_s_category``,
    ``_r_us_region``) so they never clash with the staged columns of the
    same name.
    """
    # Keys travel as structs: a struct is never NULL, so the optimizer adds
    # no "key is not null" filter that would normalize every line twice.
    # Dimension keys never hold NULLs, so a NULL inside a struct matches nothing.
    keyed = demand.select(
        "*", _sku_key(norm_key("sku"), norm_pack_type("pack_type")).alias("_k_sku"),
        _retailer_key(norm_key("retailer_id")).alias("_k_ret"))
    joined = (keyed.join(_sku_side(dim_sku, sku_attrs), ["_k_sku"], "left")
              .join(_retailer_side(dim_retailer, retailer_attrs), ["_k_ret"], "left"))
    return joined.drop("_k_sku", "_k_ret")


def is_fact() -> Column:
    """A staged line is a fact when it has a date and both keys resolved."""
    return (F.col("date").isNotNull() & F.col("sku_key").isNotNull()
            & F.col("retailer_key").isNotNull())


def reject_reason() -> Column:
    """Why a staged line is not loaded; NULL for a loaded line."""
    sku_ok = F.col("sku_key").isNotNull()
    ret_ok = F.col("retailer_key").isNotNull()
    return (F.when(F.col("date").isNull(), F.lit("missing_date"))
            .when(~sku_ok & ~ret_ok, F.lit("missing_both"))
            .when(~sku_ok, F.lit("missing_sku"))
            .when(~ret_ok, F.lit("missing_retailer")))


def fact_columns(extra: Sequence[str] = ()) -> list[str]:
    return ["date", "sku_key", "retailer_key", *FACT_VALUES, *extra]


def rejected_lines(resolved: DataFrame) -> DataFrame:
    """Staged lines the fact load drops, unchanged, with ``reason``."""
    return (resolved.where(~is_fact())
            .select(*DEMAND_STAGE_COLUMNS, reject_reason().alias("reason")))


def with_fact_keys(facts: DataFrame, load_ts: Column, key_offset: Column | int = 0,
                   extra: Sequence[str] = ()) -> DataFrame:
    """Add ``fact_key`` and ``load_date`` to resolved facts; ``extra`` columns stay.

    ``fact_key`` comes from ``monotonically_increasing_id`` on the resolved
    rows: unique, assigned without a shuffle, and shifted by ``key_offset``
    so a later batch never collides with keys already in the table.
    """
    offset = key_offset if isinstance(key_offset, Column) else F.lit(key_offset)
    return facts.select(
        (F.monotonically_increasing_id() + offset).cast("bigint").alias("fact_key"),
        "date", "sku_key", "retailer_key", *FACT_VALUES,
        load_ts.cast("timestamp_ntz").alias("load_date"), *extra)
