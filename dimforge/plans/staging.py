"""Staging jobs: validate landed documents and write the seven staging tables per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge import schemas
from dimforge.operators.aggregation import aggregate_order_lines
from dimforge.operators.validation import container_violations
from dimforge.plans.warehouse import BATCH, write_staging
from dimforge.sources import tables

STAGE_COLUMNS = {
    "Orders": schemas.ORDERS_COLUMNS,
    "OrderLines": schemas.ORDER_LINES_COLUMNS,
    "Product": schemas.PRODUCT_COLUMNS,
    "Customers": schemas.CUSTOMERS_COLUMNS,
    "OrderPackageHistory": schemas.PACKAGE_HISTORY_COLUMNS,
    "OrderAddress": schemas.ADDRESS_COLUMNS,
    "Shipment": schemas.SHIPMENT_COLUMNS,
}


def _stage_job(spark: SparkSession, tables_dir: str, name: str, compat: bool = False) -> DataFrame:
    docs = tables.order_docs(spark, tables_dir)
    stage_root = tables.work_dir(spark, "stage")
    staged = write_staging(spark, docs, stage_root, compat=compat, names=[name])[name]
    return staged.select(BATCH, *schemas.column_names(STAGE_COLUMNS[name]))


def stage_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order header rows of every valid landed document, written per batch."""
    return _stage_job(spark, tables_dir, "Orders")


def stage_order_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per discount detail of every order line, written per batch."""
    return _stage_job(spark, tables_dir, "OrderLines")


def stage_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One product row per order line, written per batch."""
    return _stage_job(spark, tables_dir, "Product")


def stage_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One customer row per document, written per batch."""
    return _stage_job(spark, tables_dir, "Customers")


def stage_package_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per package status event, written per batch."""
    return _stage_job(spark, tables_dir, "OrderPackageHistory")


def stage_addresses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice and shipment address rows of every document, written per batch."""
    return _stage_job(spark, tables_dir, "OrderAddress")


def stage_shipments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One shipment row per document, written per batch."""
    return _stage_job(spark, tables_dir, "Shipment")


def stage_shipments_compat_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments staged with the estimated end date copied from the start date."""
    return _stage_job(spark, tables_dir, "Shipment", compat=True)


def aggregate_order_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order line fact aggregate of each batch's staged order lines."""
    return aggregate_order_lines(_stage_job(spark, tables_dir, "OrderLines"))


def validate_order_docs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null containers of landed documents, one row per document version and path."""
    return container_violations(tables.order_docs(spark, tables_dir)).select(
        BATCH, "id", "lastModifiedDate", "path", F.col("copies").cast("bigint")
    )


def stage_all_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage every landed batch into the seven tables and the quarantine; rows written per batch and table."""
    docs = tables.order_docs(spark, tables_dir)
    staged = write_staging(spark, docs, tables.work_dir(spark, "stage-all"))
    batches = docs.select(BATCH).distinct()
    counts = None
    for name, df in staged.items():
        part = df.groupBy(BATCH).agg(F.count(F.lit(1)).alias("rows_staged")).withColumn(
            "table_name", F.lit(name)
        )
        counts = part if counts is None else counts.unionByName(part)
    grid = batches.select(BATCH, F.explode(F.array(*[F.lit(n) for n in staged])).alias("table_name"))
    return grid.join(counts, [BATCH, "table_name"], "left").select(
        BATCH, "table_name", F.coalesce("rows_staged", F.lit(0)).cast("bigint").alias("rows_staged")
    )
