"""Scalar column functions.

Every function returns a ``Column`` made of built-in expressions, so it stays
inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ntz() -> Column:
    """Zone-less Unix epoch.

    Casting a string to TIMESTAMP_NTZ does not consult the session time zone,
    so everything derived from it is zone independent.
    """
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


# Package statuses in their canonical spelling, in lifecycle order.
CANONICAL_STATUSES = (
    "Created",
    "Picking",
    "Invoiced",
    "Shipped",
    "Delivered",
    "Cancelled",
    "UnDelivered",
    "Returned",
)

MONEY_TYPE = "decimal(18,2)"
SUM_MONEY_TYPE = "decimal(38,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch_ms(c: Column | str) -> Column:
    """Epoch milliseconds as a zone-less UTC wall-clock timestamp; 0 gives 1970-01-01."""
    return F.timestamp_add("MILLISECOND", _col(c), epoch_ntz())


def to_day(c: Column | str) -> Column:
    """Calendar date of a zone-less timestamp."""
    return _col(c).cast("date")


def money(c: Column | str) -> Column:
    """A monetary amount as an exact two-decimal number (half-up rounding of a third decimal)."""
    return _col(c).cast(MONEY_TYPE)


def hours_between_ms(later_ms: Column | str, earlier_ms: Column | str) -> Column:
    """Difference of two epoch-millisecond values in hours, as a double."""
    return (_col(later_ms) - _col(earlier_ms)).cast("double") / F.lit(3_600_000.0)


def clean_status(c: Column | str) -> Column:
    """Trim and match a package status case-insensitively to its canonical spelling.

    Unknown or null statuses give null.
    """
    pairs = []
    for status in CANONICAL_STATUSES:
        pairs += [F.lit(status.lower()), F.lit(status)]
    lookup = F.create_map(*pairs)
    return F.try_element_at(lookup, F.lower(F.trim(_col(c))))


def normalize_email(c: Column | str) -> Column:
    """E-mail trimmed and lower-cased; null when null or empty."""
    e = F.lower(F.trim(_col(c)))
    return F.when(e != F.lit(""), e)


def normalize_phone(c: Column | str, digits: int = 10) -> Column:
    """The last ``digits`` digits of a phone number after removing non-digits.

    Null when fewer than ``digits`` digits remain.
    """
    d = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(F.length(d) >= digits, F.substring(d, -digits, digits))
