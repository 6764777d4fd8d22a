"""Container checks for landed documents.

Staging flattens ``lines``, ``packageHistories`` and the two addresses; a null
container there (or a null element inside a list) cannot be staged and must be
rejected before any table is written. Explicit null scalars are accepted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTAINER_PATHS = (
    "lines",
    "packageHistories",
    "invoiceAddress",
    "shipmentAddress",
    "lines[]",
    "packageHistories[]",
)


def violation_paths() -> Column:
    """Array of the violated container paths of a document row (empty when valid)."""
    lines, history = F.col("lines"), F.col("packageHistories")
    checks = [
        F.when(lines.isNull(), F.lit("lines")),
        F.when(history.isNull(), F.lit("packageHistories")),
        F.when(F.col("invoiceAddress").isNull(), F.lit("invoiceAddress")),
        F.when(F.col("shipmentAddress").isNull(), F.lit("shipmentAddress")),
        F.when(F.exists(lines, lambda x: x.isNull()), F.lit("lines[]")),
        F.when(F.exists(history, lambda x: x.isNull()), F.lit("packageHistories[]")),
    ]
    return F.filter(F.array(*checks), lambda p: p.isNotNull())


def with_violations(docs: DataFrame, name: str = "violations") -> DataFrame:
    return docs.withColumn(name, violation_paths())


def valid_documents(docs: DataFrame) -> DataFrame:
    """Documents that staging can load: no null container and no null list element."""
    return docs.where(F.size(violation_paths()) == 0)


def container_violations(docs: DataFrame) -> DataFrame:
    """One row per (batch_id, id, lastModifiedDate, path) with the count of rows violating it."""
    return (
        docs.select(
            "batch_id",
            "id",
            "lastModifiedDate",
            F.explode(violation_paths()).alias("path"),
        )
        .groupBy("batch_id", "id", "lastModifiedDate", "path")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
