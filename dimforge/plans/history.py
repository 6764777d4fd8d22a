"""Type-2 histories and change events derived from the document versions.

Histories follow a key through its ordered versions and open a new row when
tracked attributes change. The ordering work is split into monthly buckets of
the ordering time (see ``operators.sequences``), so a customer or product that
holds a large share of all rows never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions import from_epoch_ms, money
from dimforge.operators.sequences import join_as_of, type2_periods, with_neighbor
from dimforge.operators.versions import current_versions
from dimforge.sources import tables

MONTH_MS = 30 * 86_400_000


def month_bucket(ms_col: str) -> Column:
    """A split column that rises with an epoch-millisecond ordering column."""
    return F.floor(F.col(ms_col) / F.lit(MONTH_MS))


def order_status_history_scd2(docs: DataFrame) -> DataFrame:
    """One row per period in which an order's status held.

    As in the other histories here, only exact repeats count once. Different
    rows of one version all take part, in the order of the tracked values.
    """
    versions = docs.select("id", "lastModifiedDate", "batch_id", "status").distinct()
    periods = type2_periods(
        versions,
        ["id"],
        ["lastModifiedDate", "batch_id", "status"],
        ["status"],
        "lastModifiedDate",
        month_bucket("lastModifiedDate"),
    )
    return periods.select(
        "id",
        "status",
        from_epoch_ms("lastModifiedDate").alias("valid_from"),
        F.col("valid_to").alias("_to_ms"),
        "is_current",
    ).select("id", "status", "valid_from", from_epoch_ms("_to_ms").alias("valid_to"), "is_current")


PRODUCT_ATTRIBUTES = ["sku", "barcode", "productSize", "productColor", "productOrigin", "price"]


def product_scd2_history(docs: DataFrame) -> DataFrame:
    """A type-2 product dimension: a new row whenever a product's catalog attributes change."""
    lines = docs.select(
        "id", "lastModifiedDate", "batch_id", F.explode("lines").alias("l")
    ).where(F.col("l.productCode").isNotNull())
    rows = lines.select(
        F.col("l.productCode").alias("productCode"),
        "lastModifiedDate",
        "batch_id",
        F.col("id").alias("order_id"),
        F.col("l.id").alias("line_id"),
        F.col("l.sku").alias("sku"),
        F.col("l.barcode").alias("barcode"),
        F.col("l.productSize").alias("productSize"),
        F.col("l.productColor").alias("productColor"),
        F.col("l.productOrigin").alias("productOrigin"),
        money("l.price").alias("price"),
    ).distinct()
    periods = type2_periods(
        rows,
        ["productCode"],
        ["lastModifiedDate", "batch_id", "order_id", "line_id", *PRODUCT_ATTRIBUTES],
        PRODUCT_ATTRIBUTES,
        "lastModifiedDate",
        month_bucket("lastModifiedDate"),
    )
    return periods.select(
        "productCode",
        *PRODUCT_ATTRIBUTES,
        from_epoch_ms("lastModifiedDate").alias("valid_from"),
        from_epoch_ms("valid_to").alias("valid_to"),
        "is_current",
    )


def product_version_at_order(docs: DataFrame) -> DataFrame:
    """Every line of current orders with the product version in force when the order was placed.

    The version's columns are null where the product was not known yet.
    """
    lines = current_versions(docs).select("id", "orderDate", F.explode("lines").alias("l")).select(
        F.col("id").alias("order_id"),
        F.col("l.id").alias("line_id"),
        F.col("l.productCode").alias("productCode"),
        from_epoch_ms("orderDate").alias("ordered_at"),
        money("l.price").alias("line_price"),
    )
    # A version replaced at the moment it began was never in force.
    lasting = product_scd2_history(docs).where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    found = join_as_of(lines, lasting, "productCode", "ordered_at", "valid_from", PRODUCT_ATTRIBUTES)
    return found.select(
        "order_id",
        "line_id",
        "productCode",
        "ordered_at",
        F.col("line_price").alias("price"),
        F.col("valid_from_as_of").alias("version_from"),
        *[F.col(f"{c}_as_of").alias("list_price" if c == "price" else c) for c in PRODUCT_ATTRIBUTES],
    )


CUSTOMER_ATTRIBUTES = ["first_name", "last_name", "email", "phone", "tc_identity_number", "tax_number"]


def customer_scd2_history(docs: DataFrame) -> DataFrame:
    """A type-2 customer dimension: a new row whenever a customer's contact data changes."""
    rows = docs.select(
        "customerId",
        "lastModifiedDate",
        "batch_id",
        "id",
        F.col("customerFirstName").alias("first_name"),
        F.col("customerLastName").alias("last_name"),
        F.col("customerEmail").alias("email"),
        F.col("invoiceAddress.phone").alias("phone"),
        F.col("tcIdentityNumber").alias("tc_identity_number"),
        F.col("taxNumber").alias("tax_number"),
    ).distinct()
    periods = type2_periods(
        rows,
        ["customerId"],
        ["lastModifiedDate", "batch_id", "id", *CUSTOMER_ATTRIBUTES],
        CUSTOMER_ATTRIBUTES,
        "lastModifiedDate",
        month_bucket("lastModifiedDate"),
    )
    return periods.select(
        "customerId",
        *CUSTOMER_ATTRIBUTES,
        from_epoch_ms("lastModifiedDate").alias("valid_from"),
        from_epoch_ms("valid_to").alias("valid_to"),
        "is_current",
    )


def price_change_events(docs: DataFrame) -> DataFrame:
    """Every change of a product's unit price between consecutive lines of current orders."""
    lines = current_versions(docs).select("id", "orderDate", F.explode("lines").alias("l"))
    rows = lines.where(F.col("l.productCode").isNotNull() & F.col("l.price").isNotNull()).select(
        F.col("l.productCode").alias("productCode"),
        "orderDate",
        F.col("id").alias("order_id"),
        F.col("l.id").alias("line_id"),
        money("l.price").alias("price"),
    )
    with_prev = with_neighbor(
        rows, ["productCode"], ["orderDate", "order_id", "line_id"], ["price"], month_bucket("orderDate")
    )
    changed = with_prev.where(F.col("prev_price").isNotNull() & (F.col("prev_price") != F.col("price")))
    old, new = F.col("prev_price"), F.col("price")
    return changed.select(
        "productCode",
        from_epoch_ms("orderDate").alias("changed_at"),
        "order_id",
        old.alias("old_price"),
        new.alias("new_price"),
        F.when(old != 0, ((new - old) / old * 100).cast("double")).alias("pct_change"),
    )


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.order_docs(spark, tables_dir)


def order_status_history_scd2_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_status_history_scd2(_docs(spark, tables_dir))


def product_scd2_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_scd2_history(_docs(spark, tables_dir))


def product_version_at_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_version_at_order(_docs(spark, tables_dir))


def customer_scd2_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_scd2_history(_docs(spark, tables_dir))


def price_change_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_change_events(_docs(spark, tables_dir))
