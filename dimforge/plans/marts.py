"""Wide tables for analysts, built from the finished warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.plans.audits import order_regions
from dimforge.plans.publish import TableStore
from dimforge.plans.warehouse import ADDRESSES, FACT_ORDER_LINES, ORDERS, SHIPMENTS, run_batches
from dimforge.sources import tables

ORDER_LINE_MART = "Mart.OrderLines"
FACT_COLUMNS = [
    "OrderDate", "OrderId", "OrderLineId", "MerchantId", "ProductCode", "CurrencyCode",
    "OrderLineTotalQuantity", "OrderLineTotalAmountWoVat",
]


def _of_newest(column: str) -> Column:
    """The greatest value among the rows with the greatest modification time; nulls rank lowest in a struct."""
    return F.max(F.struct("LastModifiedDate", column))[column].alias(column)


def order_line_mart(fact: DataFrame, orders: DataFrame, shipments: DataFrame, addresses: DataFrame) -> DataFrame:
    """Every fact row with its order's status, warehouse, customer, shipment and delivery region.

    Each dimension is first reduced to one row per order, so that no sale is
    multiplied. Where an order's rows differ, each column takes its greatest
    value. Facts of an order that a dimension lacks, or without an order id,
    keep nulls. All joins share one shuffle of the fact by order.
    """
    of_order = orders.groupBy("OrderId").agg(*[_of_newest(c) for c in ("OrderStatus", "WarehouseId", "CustomerId")])
    shipped = shipments.groupBy("OrderId").agg(
        *[F.max(c).alias(c) for c in ("CargoProviderName", "CargoTrackingNumber", "AgreedDeliveryDate")]
    )
    wide = fact.select(*FACT_COLUMNS)
    for dimension in (of_order, shipped, order_regions(addresses)):
        wide = wide.join(dimension, "OrderId", "left")
    added = [c for c in wide.columns if c not in FACT_COLUMNS]
    return wide.select(*FACT_COLUMNS, *added)


def publish_order_line_mart(store: TableStore) -> DataFrame:
    """Build the mart from a loaded warehouse, publish it split by month of order, and return what was written."""
    wide = order_line_mart(*[store.read(spec.name) for spec in (FACT_ORDER_LINES, ORDERS, SHIPMENTS, ADDRESSES)])
    month = F.coalesce(F.date_format("OrderDate", "yyyy-MM"), F.lit("none"))
    outcome = store.publish(ORDER_LINE_MART, wide, store.manifest(FACT_ORDER_LINES.name).last_batch_id, part=month)
    if outcome.status != "published":
        raise RuntimeError(f"{ORDER_LINE_MART} was not published: {outcome.error}")
    return store.read(ORDER_LINE_MART)


def order_line_mart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the fact and the dimensions it needs, and publish one wide table of order lines."""
    root = tables.work_dir(spark, "mart")
    specs = [FACT_ORDER_LINES, ORDERS, SHIPMENTS, ADDRESSES]
    run_batches(spark, tables.order_docs(spark, tables_dir), f"{root}/warehouse", f"{root}/stage", specs=specs)
    return publish_order_line_mart(TableStore(spark, f"{root}/warehouse"))
