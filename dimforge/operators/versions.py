"""Choosing versions of re-sent order documents.

An order is re-sent as it changes, possibly out of order and with exact
repeats. These operators pick one row per order by a declared ordering; they
are window ``row_number() == 1`` plans, which Spark turns into a partial
top-1 before the shuffle, so only one row per order and task crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """The first row of each key by ``order_by``."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def current_versions(docs: DataFrame) -> DataFrame:
    """Each order's current version: greatest ``lastModifiedDate``, then greatest ``batch_id``.

    Exact repeats are one version; later receipt breaks any remaining tie.
    """
    return latest_per_key(
        docs,
        ["id"],
        [
            F.col("lastModifiedDate").desc(),
            F.col("batch_id").desc(),
            F.col("received_at").desc(),
        ],
    )
