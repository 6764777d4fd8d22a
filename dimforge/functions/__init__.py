"""Column expressions shared by every job. All are built-in Spark expressions (no UDFs)."""

from dimforge.functions.columns import (
    CANONICAL_STATUSES,
    epoch_ntz,
    clean_status,
    from_epoch_ms,
    hours_between_ms,
    money,
    normalize_email,
    normalize_phone,
    to_day,
)

__all__ = [
    "CANONICAL_STATUSES",
    "epoch_ntz",
    "clean_status",
    "from_epoch_ms",
    "hours_between_ms",
    "money",
    "normalize_email",
    "normalize_phone",
    "to_day",
]
