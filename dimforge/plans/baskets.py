"""Products bought together, counted level by level (Apriori) over current order versions.

An item set can only be frequent if all its items are, so each level keeps
only the items of frequent sets from the level below before forming larger
sets inside an order. The sets formed per order are bounded by the order's
own distinct products, and the counts are shuffle aggregations with map-side
combining.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators.versions import current_versions
from dimforge.sources import tables


def order_products(docs: DataFrame) -> DataFrame:
    """Distinct (order id, product code) of current versions, null codes left out."""
    cur = current_versions(docs)
    return (
        cur.select("id", F.explode("lines.productCode").alias("item"))
        .where(F.col("item").isNotNull())
        .distinct()
    )


def _frequent_items(baskets: DataFrame, min_orders: int) -> DataFrame:
    return baskets.groupBy("item").agg(F.count(F.lit(1)).alias("orders")).where(
        F.col("orders") >= min_orders
    )


def _pairs(baskets: DataFrame) -> DataFrame:
    a = baskets.select("id", F.col("item").alias("a"))
    b = baskets.select("id", F.col("item").alias("b"))
    return a.join(b, "id").where(F.col("a") < F.col("b"))


def product_pair_counts(docs: DataFrame, min_orders: int = 3) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_orders`` orders."""
    baskets = order_products(docs)
    frequent = _frequent_items(baskets, min_orders).select("item")
    kept = baskets.join(frequent, "item", "left_semi")
    pairs = _pairs(kept).groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders"))
    return pairs.where(F.col("orders") >= min_orders).select(
        F.col("a").alias("product_a"), F.col("b").alias("product_b"), "orders"
    )


def frequent_product_sets(
    docs: DataFrame, floor_count: int = 5, fraction: float = 0.0005, max_size: int = 3
) -> DataFrame:
    """All sets of 1 to ``max_size`` (at most 3) products found in at least the minimum number of orders.

    The minimum is max(``floor_count``, ceil(``fraction`` * N)) for N current orders,
    orders without products included in N.
    """
    n_orders = current_versions(docs).count()
    min_orders = max(floor_count, math.ceil(fraction * n_orders))
    baskets = order_products(docs)

    singles = _frequent_items(baskets, min_orders)
    out = singles.select(F.array("item").alias("items"), "orders")
    if max_size >= 2:
        kept = baskets.join(singles.select("item"), "item", "left_semi")
        pair_counts = _pairs(kept).groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders"))
        frequent_pairs = pair_counts.where(F.col("orders") >= min_orders)
        out = out.unionByName(frequent_pairs.select(F.array("a", "b").alias("items"), "orders"))
        if max_size >= 3:
            pair_items = frequent_pairs.select(F.explode(F.array("a", "b")).alias("item")).distinct()
            kept3 = kept.join(pair_items, "item", "left_semi")
            c = kept3.select("id", F.col("item").alias("c"))
            triples = _pairs(kept3).join(c, "id").where(F.col("b") < F.col("c"))
            # Every 2-subset of a frequent triple is a frequent pair.
            fp = frequent_pairs.select("a", "b")
            triples = (
                triples.join(fp, ["a", "b"], "left_semi")
                .join(fp.select(F.col("a"), F.col("b").alias("c")), ["a", "c"], "left_semi")
                .join(fp.select(F.col("a").alias("b"), F.col("b").alias("c")), ["b", "c"], "left_semi")
            )
            triple_counts = triples.groupBy("a", "b", "c").agg(F.count(F.lit(1)).alias("orders"))
            out = out.unionByName(
                triple_counts.where(F.col("orders") >= min_orders).select(
                    F.array("a", "b", "c").alias("items"), "orders"
                )
            )
    return out.select(
        "items",
        F.size("items").cast("int").alias("size"),
        F.col("orders").cast("bigint").alias("orders"),
        (F.col("orders") / F.lit(float(n_orders))).alias("support"),
    )


def product_pair_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_pair_counts(tables.order_docs(spark, tables_dir))


def frequent_product_sets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequent_product_sets(tables.order_docs(spark, tables_dir))
