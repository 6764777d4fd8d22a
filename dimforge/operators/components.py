"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.sources.tables import checkpoint_dir


def _relink(pairs: DataFrame) -> DataFrame:
    """``pairs`` with the smallest of each ``node``'s neighbours and itself as ``least``."""
    least = pairs.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    return pairs.join(least, "node")


def _mark(links: DataFrame) -> tuple[int, int | None]:
    """Tells two sets of links apart."""
    row = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
    return row[0], row[1]


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for every linked node.

    ``links`` has ``src`` and ``dst`` of one orderable type, in any direction;
    repeats, loops and nulls do no harm. Large-star and small-star steps
    alternate until nothing changes: links turn towards the smallest known
    neighbour, so a chain shortens by a constant factor each round instead of
    by one link, and no neighbour list is ever gathered. Each round's links
    are checkpointed.
    """
    checkpoint_dir(links.sparkSession)
    links = (
        links.where("src is not null and dst is not null and src != dst")
        .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("other"))
        .distinct().checkpoint()
    )
    before, now = None, _mark(links)
    while before != now:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _relink(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        small = _relink(large)
        links = (
            small.select(F.col("other").alias("node"), F.col("least").alias("other"))
            .unionByName(small.select("node", F.col("least").alias("other")))
            .where("node != other").distinct().checkpoint()
        )
        before, now = now, _mark(links)
    return links.select("node", F.col("other").alias("component")).unionByName(
        links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    )
