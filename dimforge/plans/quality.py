"""Data-quality checks on landed order documents.

Each check names a defect that would distort the warehouse loads: repeated
documents double the fact, out-of-order versions let an older version win an
upsert, lines without details never reach the fact, and so on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from dimforge.functions import from_epoch_ms, money
from dimforge.sources import tables

VERSION = ["batch_id", "id", "lastModifiedDate"]


def duplicate_documents(docs: DataFrame) -> DataFrame:
    """Groups of two or more landed rows equal in every column, nested values included."""
    return (
        docs.groupBy(*docs.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(*VERSION, "copies")
    )


def out_of_order_documents(docs: DataFrame) -> DataFrame:
    """Versions landing in a later batch than a newer version of the same order."""
    versions = docs.select(*VERSION).distinct()
    earlier = (
        Window.partitionBy("id")
        .orderBy("batch_id")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    seen = versions.withColumn("newer_seen", F.max("lastModifiedDate").over(earlier))
    return seen.where(F.col("newer_seen") > F.col("lastModifiedDate")).select(
        *VERSION, "newer_seen", (F.col("newer_seen") - F.col("lastModifiedDate")).alias("behind_ms")
    )


def orders_without_lines(docs: DataFrame) -> DataFrame:
    """Document versions whose lines are null or empty."""
    state = F.when(F.col("lines").isNull(), F.lit("null")).when(F.size("lines") == 0, F.lit("empty"))
    return (
        docs.withColumn("state", state)
        .where(F.col("state").isNotNull())
        .groupBy(*VERSION, "state")
        .agg(F.min("status").alias("status"), F.count(F.lit(1)).alias("copies"))
    )


def lines_without_details(docs: DataFrame) -> DataFrame:
    """Order lines with no discount detail, which never reach the order line fact."""
    lines = docs.select(
        "id", "lastModifiedDate", "batch_id", F.explode("lines").alias("line")
    ).where(
        F.col("line.discountDetails").isNull() | (F.size("line.discountDetails") == 0)
    )
    newest = F.max_by(
        F.struct(F.col("line.productCode").alias("p"), F.col("line.quantity").alias("q")),
        F.struct("lastModifiedDate", "batch_id"),
    )
    return lines.groupBy(
        F.col("id").alias("order_id"), F.col("line.id").alias("line_id")
    ).agg(newest.alias("_n"), F.count(F.lit(1)).alias("occurrences")).select(
        "order_id",
        "line_id",
        F.col("_n.p").alias("productCode"),
        F.col("_n.q").alias("quantity"),
        "occurrences",
    )


def order_total_mismatch(docs: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Versions whose header total disagrees with the sum of line amounts net of the header discount."""
    line_sum = F.aggregate(
        F.col("lines"),
        F.lit(0).cast("decimal(38,2)"),
        lambda acc, x: acc + F.coalesce(money(x.getField("amount")), F.lit(0)),
    ).cast("decimal(38,2)")
    rows = docs.where(F.col("lines").isNotNull()).select(
        "id",
        "lastModifiedDate",
        money("totalPrice").alias("total_price"),
        line_sum.alias("line_sum"),
        money("totalDiscount").alias("total_discount"),
    )
    diff = (F.col("total_price") - (F.col("line_sum") - F.col("total_discount"))).cast("decimal(38,2)")
    return (
        rows.withColumn("diff", diff)
        .where(
            F.col("total_price").isNull()
            | F.col("total_discount").isNull()
            | (F.abs("diff") > F.lit(tolerance).cast("decimal(38,2)"))
        )
        .distinct()
    )


def orphan_package_events(events: DataFrame, docs: DataFrame) -> DataFrame:
    """Carrier events naming an order that no landed document has (each event once)."""
    unique = events.dropDuplicates(["event_id"])
    ids = docs.select(F.col("id").alias("order_id")).distinct()
    return unique.join(ids, "order_id", "left_anti").select(
        "event_id", "order_id", "status", "created_ms", "channel"
    )


def column_null_profile(docs: DataFrame) -> DataFrame:
    """Per batch and top-level column: rows, nulls, empty strings and zero integers.

    One aggregation computes every count; the result is unpivoted afterwards.
    """
    profiled = [f for f in docs.schema.fields if f.name not in ("batch_id", "received_at")]
    aggs: list[Column] = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(profiled):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"n{i}"))
        if isinstance(f.dataType, StringType):
            aggs.append(F.count(F.when(c == F.lit(""), 1)).alias(f"e{i}"))
        if isinstance(f.dataType, LongType):
            aggs.append(F.count(F.when(c == F.lit(0), 1)).alias(f"z{i}"))
    counts = docs.groupBy("batch_id").agg(*aggs)
    entries = []
    for i, f in enumerate(profiled):
        empties = F.col(f"e{i}") if isinstance(f.dataType, StringType) else F.lit(0).cast("bigint")
        zeros = F.col(f"z{i}") if isinstance(f.dataType, LongType) else F.lit(0).cast("bigint")
        entries.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"n{i}").alias("nulls"),
                empties.alias("empties"),
                zeros.alias("zeros"),
            )
        )
    return counts.select("batch_id", "rows", F.inline(F.array(*entries))).select(
        "batch_id", "column_name", "rows", "nulls", "empties", "zeros"
    )


def product_attribute_conflicts(docs: DataFrame) -> DataFrame:
    """Product codes whose lines disagree on sku, barcode, size, color, origin or price."""
    lines = docs.select(F.explode("lines").alias("l")).where(F.col("l.productCode").isNotNull())
    attrs = {
        "skus": "sku",
        "barcodes": "barcode",
        "sizes": "productSize",
        "colors": "productColor",
        "origins": "productOrigin",
        "prices": "price",
    }
    out = lines.groupBy(F.col("l.productCode").alias("productCode")).agg(
        *[F.count_distinct(F.col(f"l.{src}")).alias(name) for name, src in attrs.items()],
        F.count(F.lit(1)).alias("lines"),
    )
    conflict = F.lit(False)
    for name in attrs:
        conflict = conflict | (F.col(name) > 1)
    return out.where(conflict)


def shared_address_ids(docs: DataFrame) -> DataFrame:
    """Orders whose invoice and shipment address carry the same address id."""
    inv, ship = F.col("invoiceAddress"), F.col("shipmentAddress")
    rows = docs.where(
        inv.isNotNull() & ship.isNotNull() & (inv.getField("id") == ship.getField("id"))
    )
    address_type = docs.schema["invoiceAddress"].dataType
    assert isinstance(address_type, StructType)
    same = F.lit(True)
    for f in address_type.fields:
        if f.name in ("id", "phone"):
            continue
        same = same & inv.getField(f.name).eqNullSafe(ship.getField(f.name))
    newest = F.max_by(
        F.struct(inv.getField("id").alias("a"), same.alias("s")),
        F.struct("lastModifiedDate", "batch_id"),
    )
    return rows.groupBy("id").agg(newest.alias("_n"), F.count(F.lit(1)).alias("documents")).select(
        "id", F.col("_n.a").alias("address_id"), F.col("_n.s").alias("same_fields"), "documents"
    )


def tracking_number_changes(docs: DataFrame) -> DataFrame:
    """Changes of an order's cargo tracking number between consecutive versions."""
    numbered = docs.where(F.col("cargoTrackingNumber").isNotNull())
    versions = numbered.select("id", "lastModifiedDate", "batch_id", "cargoTrackingNumber").distinct()
    w = Window.partitionBy("id").orderBy("lastModifiedDate", "batch_id", "cargoTrackingNumber")
    with_prev = versions.select(
        "id",
        "lastModifiedDate",
        F.col("cargoTrackingNumber").alias("new_number"),
        F.lag("cargoTrackingNumber").over(w).alias("old_number"),
    )
    return with_prev.where(
        F.col("old_number").isNotNull() & (F.col("old_number") != F.col("new_number"))
    ).select("id", "old_number", "new_number", from_epoch_ms("lastModifiedDate").alias("changed_at"))


# ---------------------------------------------------------------------------
# Jobs over a tables directory.


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.order_docs(spark, tables_dir)


def duplicate_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_documents(_docs(spark, tables_dir))


def out_of_order_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return out_of_order_documents(_docs(spark, tables_dir))


def orders_without_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders_without_lines(_docs(spark, tables_dir))


def lines_without_details_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines_without_details(_docs(spark, tables_dir))


def order_total_mismatch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_total_mismatch(_docs(spark, tables_dir))


def orphan_package_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_package_events(tables.package_events(spark, tables_dir), _docs(spark, tables_dir))


def column_null_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_null_profile(_docs(spark, tables_dir))


def product_attribute_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_attribute_conflicts(_docs(spark, tables_dir))


def shared_address_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_address_ids(_docs(spark, tables_dir))


def tracking_number_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracking_number_changes(_docs(spark, tables_dir))

