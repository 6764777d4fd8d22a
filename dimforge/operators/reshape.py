"""Reshaping nested documents: projection by path, unnesting lists and unpivoting sibling structs.

All are single ``select`` plans over built-in generators, so they never shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unnest(df: DataFrame, array: str, alias: str, carry: Sequence[str] = ()) -> DataFrame:
    """One row per element of ``array`` with the ``carry`` columns; an empty or null list gives no row."""
    return df.select(*[F.col(c) for c in carry], F.explode(array).alias(alias))


def unpivot_structs(
    df: DataFrame, structs: Sequence[str], tag: str, value: str, carry: Sequence[str] = ()
) -> DataFrame:
    """One row per sibling struct column, tagged with the column's name (structs share one type)."""
    tagged = F.array(*[F.struct(F.lit(s).alias(tag), F.col(s).alias(value)) for s in structs])
    return df.select(*[F.col(c) for c in carry], F.inline(tagged))


def last_child(array: str, field: str) -> Column:
    """A field of an array's last element; null for an empty or null array."""
    return F.try_element_at(F.col(array), F.lit(-1)).getField(field)
