"""Type-1 dimension merges with stable surrogate keys.

A dimension load takes one or more staged extracts.  Each extract is one
load at 02:00 of its ``file_date``.  Replaying extracts one after another is
equivalent to a set computation, which is how it runs here:

1. normalize keys and reject rows whose key is unusable;
2. within each extract, collapse identical rows and reject keys that were
   sent with differing rows (``min(struct) == max(struct)`` per key, a
   partial aggregate, so no key's rows ever meet in one task);
3. per key, the accepted row of the latest extract wins (``max_by``), the
   earliest accepted extract is its first load;
4. merge with the existing dimension: matched keys keep their surrogate key
   and take every attribute (NULLs included) and the new load time, unknown
   keys are numbered after the current maximum, nothing is deleted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palletline.functions.normalize import (
    clean_channel,
    clean_region,
    clean_status,
    norm_key,
    norm_pack_type,
)
from palletline.operators.numbering import sequence_number
from palletline.schemas import RETAILER_ATTRIBUTES, SKU_ATTRIBUTES

LOAD_HOUR = 2


@dataclass(frozen=True)
class DimensionSpec:
    """How one dimension is keyed and what it carries."""

    surrogate: str
    natural: tuple[str, ...]
    attributes: tuple[str, ...]


SKU_SPEC = DimensionSpec("sku_key", ("sku", "pack_type"), tuple(SKU_ATTRIBUTES))
RETAILER_SPEC = DimensionSpec("retailer_key", ("retailer_id",), tuple(RETAILER_ATTRIBUTES))


def load_time(file_date: Column) -> Column:
    """02:00 on the extract's date, the time its load runs."""
    return (file_date.cast("timestamp_ntz") + F.make_interval(hours=F.lit(LOAD_HOUR))).cast(
        "timestamp_ntz")


def normalize_sku_stage(stage: DataFrame) -> DataFrame:
    """Staged product rows with normalized keys and a reject reason (NULL if usable).

    Keeps the raw key spellings as ``raw_sku`` and ``raw_pack_type``.
    """
    k_sku = norm_key("sku")
    reason = (F.when(k_sku.isNull(), F.lit("missing_sku"))
              .when(F.length(k_sku) > 50, F.lit("sku_too_long"))
              .when(norm_pack_type("pack_type").isNull(), F.lit("unknown_pack_type")))
    return stage.select(
        F.col("sku").alias("raw_sku"), F.col("pack_type").alias("raw_pack_type"),
        k_sku.alias("sku"), norm_pack_type("pack_type").alias("pack_type"),
        *SKU_ATTRIBUTES, "file_date", reason.alias("reject_reason"))


def normalize_retailer_stage(stage: DataFrame) -> DataFrame:
    """Staged retailer rows with a normalized key, cleaned region, channel and
    status labels, and a reject reason (NULL if usable)."""
    k_id = norm_key("retailer_id")
    reason = (F.when(k_id.isNull(), F.lit("missing_retailer_id"))
              .when(F.length(k_id) > 50, F.lit("retailer_id_too_long"))
              .when(F.length("customer_name") > 300, F.lit("customer_name_too_long")))
    return stage.select(
        F.col("retailer_id").alias("raw_retailer_id"), k_id.alias("retailer_id"),
        "customer_id", "customer_name",
        clean_region("us_region").alias("us_region"), clean_channel("channel").alias("channel"),
        "n_stores", "contract_start_date", "annual_revenue_potential",
        clean_status("account_status").alias("account_status"),
        "file_date", reason.alias("reject_reason"))


def _attrs(spec: DimensionSpec) -> Column:
    return F.struct(*[F.col(a) for a in spec.attributes])


def extract_states(normalized: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One row per (file_date, key) among usable rows: the key's attributes in
    that extract and whether the extract sent it consistently."""
    keys = ["file_date", *spec.natural]
    attrs = _attrs(spec)
    grouped = (normalized.where(F.col("reject_reason").isNull())
               .groupBy(*keys)
               .agg(F.min(attrs).alias("_lo"), F.max(attrs).alias("_hi")))
    return grouped.select(*keys, F.col("_lo").alias("attrs"),
                          F.col("_lo").eqNullSafe(F.col("_hi")).alias("consistent"))


def accepted_states(normalized: DataFrame, spec: DimensionSpec) -> DataFrame:
    return extract_states(normalized, spec).where("consistent").drop("consistent")


def rejected_rows(normalized: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Staged rows a load refuses, each with its reason: an unusable key, or
    a key sent with differing rows in one extract."""
    bad_key = normalized.where(F.col("reject_reason").isNotNull())
    conflicts = (extract_states(normalized, spec).where(~F.col("consistent"))
                 .select("file_date", *spec.natural))
    conflicting = (normalized.where(F.col("reject_reason").isNull())
                   .join(conflicts, ["file_date", *spec.natural], "left_semi")
                   .withColumn("reject_reason", F.lit("conflicting_rows")))
    return bad_key.unionByName(conflicting)


def replay_extracts(states: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Fold accepted extract states in file_date order: per key, the latest
    state, its load time and the time the key was first loaded."""
    folded = states.groupBy(*spec.natural).agg(
        F.max_by("attrs", "file_date").alias("attrs"),
        F.max("file_date").alias("_last"),
        F.min("file_date").alias("_first"))
    return folded.select(
        *spec.natural, *[F.col("attrs")[a].alias(a) for a in spec.attributes],
        load_time(F.col("_last")).alias("load_date"),
        load_time(F.col("_first")).alias("first_load"))


def merge_dimension(target: DataFrame | None, batch: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Type-1 merge of a folded batch into an existing dimension.

    ``batch`` has the natural key, attributes, ``load_date`` and
    ``first_load``.  Existing keys never change; new keys continue from the
    current maximum in order of first load time, then natural key.  A stored row
    only gives way to a later load, so an extract that arrives late adds the keys
    that are missing and leaves newer values alone.
    """
    cols = [spec.surrogate, *spec.natural, *spec.attributes, "load_date"]
    if target is None:
        numbered = sequence_number(batch, [F.col("first_load"), *[F.col(k) for k in spec.natural]],
                                   spec.surrogate)
        return numbered.select(*cols)

    t = target.select(*cols)
    newer = F.coalesce(F.col("b.load_date") > F.col("t.load_date"), F.lit(False))
    matched_or_old = (
        t.alias("t").join(batch.alias("b"), list(spec.natural), "left")
        .select(
            F.col(f"t.{spec.surrogate}"),
            *[F.col(k) for k in spec.natural],
            # a newer row replaces every attribute, NULLs included
            *[F.when(newer, F.col(f"b.{a}")).otherwise(F.col(f"t.{a}")).alias(a) for a in spec.attributes],
            F.when(newer, F.col("b.load_date")).otherwise(F.col("t.load_date")).alias("load_date")))
    new_rows = batch.join(t.select(*spec.natural), list(spec.natural), "left_anti")
    start = t.agg(F.coalesce(F.max(spec.surrogate), F.lit(0)).alias("_max"))
    numbered = sequence_number(
        new_rows.crossJoin(F.broadcast(start)),
        [F.col("first_load"), *[F.col(k) for k in spec.natural]],
        spec.surrogate, start=F.col("_max") + 1)
    return matched_or_old.unionByName(numbered.select(*cols))


def version_history(states: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Every accepted state of a key with the days on which it held: from its
    extract's date (``valid_from``) to the day before the key's next state
    (``valid_to``, NULL for the current one)."""
    later = Window.partitionBy(*spec.natural).orderBy("file_date")
    return states.select(*spec.natural, "attrs", F.col("file_date").alias("valid_from"),
                         F.date_sub(F.lead("file_date").over(later), 1).alias("valid_to"))


def states_on(days: Sequence[dt.date], states: DataFrame, target: DataFrame | None, keys: DataFrame,
              spec: DimensionSpec) -> DataFrame:
    """The dimension as it stood on each of some days (column ``day``), from the
    stored dimension before those days and the states accepted since.  ``keys``
    gives the surrogate key of every natural key."""
    if target is not None:
        # A stored row stands after older states of its key, and instead of a repeated one.
        stored = target.select(F.col("load_date").cast("date").alias("file_date"), *spec.natural,
                               _attrs(spec).alias("attrs"))
        states = states.join(stored.select("file_date", *spec.natural), ["file_date", *spec.natural],
                             "left_anti").unionByName(stored)
    held = version_history(states, spec).withColumn("day", F.explode(F.array(*[F.lit(day) for day in days]))).where(
        (F.col("day") >= F.col("valid_from")) & (F.col("day") <= F.coalesce("valid_to", "day")))
    return held.join(keys.select(spec.surrogate, *spec.natural), list(spec.natural)).select(
        "day", spec.surrogate, *spec.natural, *[F.col("attrs")[a].alias(a) for a in spec.attributes],
        load_time(F.col("valid_from")).alias("load_date"))


def with_natural_key(batch: DataFrame, spec: DimensionSpec) -> DataFrame:
    return batch.select(F.struct(*spec.natural).alias(spec.surrogate), *spec.natural, *spec.attributes, "load_date")


def detect_changes(target: DataFrame, batch_states: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Label each key of an accepted batch ``new``, ``changed`` or
    ``unchanged`` against ``target`` (NULL equals NULL, NULL differs from any
    value)."""
    current = target.select(*spec.natural, _attrs(spec).alias("_target"))
    joined = batch_states.join(current, list(spec.natural), "left")
    change = (F.when(F.col("_target").isNull(), "new")
              .when(F.col("attrs").eqNullSafe(F.col("_target")), "unchanged")
              .otherwise("changed"))
    return joined.select(*spec.natural, change.alias("change_type"))


def dedupe_source(df: DataFrame, key: list[str], latest: str, tiebreak: list[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``latest`` (a date),
    ties going to the first row by ``tiebreak`` columns ascending, NULLs last.

    Expressed as ``min_by`` over a sort-key struct, a partial aggregate, so
    a key sent many times never gathers its rows in one task.
    """
    age = F.datediff(F.lit("1970-01-01").cast("date"), F.col(latest))
    sort_key = F.struct(F.coalesce(age, F.lit(2 ** 31 - 1)).alias("_age"),
                        *[F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")).alias(c)
                          for c in tiebreak])
    row = F.struct(*[F.col(c) for c in df.columns if c not in key])
    best = df.groupBy(*key).agg(F.min_by(row, sort_key).alias("_row"))
    return best.select(*key, "_row.*").select(*df.columns)


def build_dim_sku(sku_stage: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """The product dimension after loading every extract of ``sku_stage``."""
    states = accepted_states(normalize_sku_stage(sku_stage), SKU_SPEC)
    return merge_dimension(target, replay_extracts(states, SKU_SPEC), SKU_SPEC)


def current_products(sku_stage: DataFrame) -> DataFrame:
    """The same rows keyed by their natural key, for reports that show no key:
    nothing is numbered, so the plan stays lazy and needs no extra job."""
    states = accepted_states(normalize_sku_stage(sku_stage), SKU_SPEC)
    return with_natural_key(replay_extracts(states, SKU_SPEC), SKU_SPEC)


def build_dim_retailer(retailer_stage: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """The retailer dimension after loading every extract of ``retailer_stage``."""
    states = accepted_states(normalize_retailer_stage(retailer_stage), RETAILER_SPEC)
    return merge_dimension(target, replay_extracts(states, RETAILER_SPEC), RETAILER_SPEC)


def current_retailers(retailer_stage: DataFrame) -> DataFrame:
    """The same rows keyed by their natural key, for reports that show no key:
    nothing is numbered, so the plan stays lazy and needs no extra job."""
    states = accepted_states(normalize_retailer_stage(retailer_stage), RETAILER_SPEC)
    return with_natural_key(replay_extracts(states, RETAILER_SPEC), RETAILER_SPEC)


def sku_rejects(sku_stage: DataFrame) -> DataFrame:
    return rejected_rows(normalize_sku_stage(sku_stage), SKU_SPEC)


def retailer_rejects(retailer_stage: DataFrame) -> DataFrame:
    return rejected_rows(normalize_retailer_stage(retailer_stage), RETAILER_SPEC)
