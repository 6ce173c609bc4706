"""Column expressions that clean keys and labels before they are matched.

The source systems compare text without regard to case or trailing spaces;
Spark compares exactly.  Keys are therefore normalized before every join so
that ``' sn-0000001 '`` and ``'SN-0000001'`` resolve alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical spellings, in the order the product and retailer feeds define them.
PACK_TYPES = ["Carton", "Multipack", "Single"]
US_REGIONS = ["Midwest", "Northeast", "South", "West"]
CHANNELS = ["Retail", "Discount", "E-commerce", "Wholesale", "Convenience"]
ACCOUNT_STATUSES = ["Active", "Inactive"]

WHITESPACE = " \t\n\r\f\u000b"


def strip_ws(col: Column | str) -> Column:
    """Remove white space from both ends."""
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def norm_key(col: Column | str) -> Column:
    """Natural-key form: trimmed, upper-cased, NULL when nothing is left."""
    return F.nullif(F.upper(strip_ws(col)), F.lit(""))


def _fold(col: Column | str) -> Column:
    """Lower-case text with all white space and hyphens removed, for loose matching."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.translate(c, WHITESPACE + "-", ""))


def _canonical_case(folded: Column, values: list[str]) -> Column:
    """The canonical spelling whose folded form equals ``folded``, else NULL.

    A literal map lookup evaluates ``folded`` once per row."""
    pairs = []
    for v in values:
        pairs += [F.lit(v.lower().replace(" ", "").replace("-", "")), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), folded)


def norm_pack_type(col: Column | str) -> Column:
    """Carton, Multipack or Single when the text matches one ignoring case,
    spaces and hyphens; NULL otherwise."""
    return _canonical_case(_fold(col), PACK_TYPES)


def clean_label(col: Column | str, canonical: list[str]) -> Column:
    """Trimmed text, replaced by its canonical spelling when it matches one
    ignoring case, spaces and hyphens."""
    trimmed = strip_ws(col)
    return F.coalesce(_canonical_case(_fold(trimmed), canonical), trimmed)


def clean_region(col: Column | str) -> Column:
    return clean_label(col, US_REGIONS)


def clean_channel(col: Column | str) -> Column:
    return clean_label(col, CHANNELS)


def clean_status(col: Column | str) -> Column:
    return clean_label(col, ACCOUNT_STATUSES)
