"""Table sinks: replace, append by position, and materialise a result for several consumers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def conform_by_position(df: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Rename and cast ``df``'s columns, in order, to a target's (name, type) list, as INSERT ... SELECT does."""
    if len(df.columns) != len(columns):
        raise ValueError(f"expected {len(columns)} columns, got {len(df.columns)}")
    return df.select(*[F.col(f"`{src}`").cast(t).alias(n) for src, (n, t) in zip(df.columns, columns)])


def append_table(df: DataFrame, path: str, columns: Sequence[tuple[str, str]]) -> None:
    """Append rows to a table folder, matching columns by position and casting to the table's types."""
    conform_by_position(df, columns).write.mode("append").parquet(path)


def materialize(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Compute a result once for several consumers; call ``unpersist()`` when they are done."""
    return df.persist(level)
