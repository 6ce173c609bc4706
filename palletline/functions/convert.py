"""Exact conversion of text fields to declared column types.

Each conversion yields the typed value and a failure flag, both as JVM-side
expressions.  An empty field is NULL and never a failure; anything else
that does not convert exactly (an impossible date, ``abc`` or ``1,200`` as a
number, ``yes`` as a flag, a decimal that overflows its precision) fails.
Decimals are rounded half-up to the column's scale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def convert(field: Column, data_type: T.DataType) -> tuple[Column, Column]:
    """(typed value, failed) for one text field."""
    empty = field.isNull() | (field == "")
    if isinstance(data_type, T.DateType):
        value = F.when(field.rlike(DATE_PATTERN), F.try_to_date(field, "yyyy-MM-dd"))
    elif isinstance(data_type, (T.IntegerType, T.LongType)):
        value = F.when(field.rlike(INT_PATTERN), field.try_cast(data_type))
    elif isinstance(data_type, T.DecimalType):
        wide = f"decimal(38,{data_type.scale})"
        value = F.when(field.rlike(DECIMAL_PATTERN), field.try_cast(wide).try_cast(data_type))
    elif isinstance(data_type, T.DoubleType):
        value = F.when(field.rlike(DOUBLE_PATTERN), field.try_cast(data_type))
    elif isinstance(data_type, T.BooleanType):
        value = F.when(field == "1", F.lit(True)).when(field == "0", F.lit(False))
    else:
        value = field
    value = F.when(~empty, value)
    return value, ~empty & value.isNull()


def convert_fields(raw: list[Column], fields: list[T.StructField], limits: dict[str, int]
                   ) -> tuple[list[Column], Column]:
    """Typed values of text fields, named as declared, and the first failure in
    column order: a bad value, or text longer than its limit as it was sent."""
    values, reasons = [], []
    for text, field in zip(raw, fields):
        value, failed = convert(text, field.dataType)
        values.append(value.alias(field.name))
        reasons.append(F.when(failed, F.lit(f"{field.name}:bad_value")))
        if field.name in limits:
            reasons.append(F.when(F.length(text) > limits[field.name], F.lit(f"{field.name}:too_long")))
    return values, F.coalesce(*reasons)
