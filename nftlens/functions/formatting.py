"""Display formats and exact decimal scaling of balances and amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_amount(c) -> Column:
    """A double as text with comma thousands separators and two decimals,
    halves to even (Java's DecimalFormat default); null stays null."""
    return F.format_number(_col(c), 2)


def scale_units_float32(c, decimals: int) -> Column:
    """A number rounded to the nearest 32-bit float, then divided by
    10^decimals in double precision (the structured tables' scaling)."""
    return _col(c).try_cast("float").cast("double") / F.lit(10.0 ** decimals)


def token_map_get(m, key: str) -> Column:
    """Value of a literal, case-sensitive key of a map; a miss gives null."""
    return F.try_element_at(_col(m), F.lit(key))


def snapshot_label(d) -> Column:
    """A run date rendered as the ``MM-dd-yy`` folder label used by the
    original snapshots."""
    return F.date_format(_col(d), "MM-dd-yy")


def format_units_float32(c, decimals: int) -> Column:
    """A number rounded to the nearest 32-bit float, then divided by
    10^decimals in double precision and formatted with two decimals."""
    return format_amount(scale_units_float32(c, decimals))


def format_units_float32_text(c, decimals: int) -> Column:
    """As ``format_units_float32`` for base-unit text; unreadable text gives
    null."""
    text = _col(c)
    return F.when(text.rlike(r"^\s*[0-9]+\s*$"), format_units_float32(F.trim(text), decimals))


def exact_units(c, decimals) -> Column:
    """Integer base-unit text to an exact decimal(38,18) coin amount.

    The text is read with an ``E-<decimals>`` suffix, so no binary rounding
    takes place; more than 20 integer digits, or non-digit text, gives null.
    """
    text = _col(c)
    d = decimals.cast("string") if isinstance(decimals, Column) else F.lit(str(decimals))
    scaled = F.concat(text, F.lit("E-"), d).try_cast("decimal(38,18)")
    return F.when(text.rlike(r"^[0-9]+$"), scaled)
