"""Relational databases as source and sink, through Spark's JDBC data source.

Credentials are passed in by the caller (for example from a secret store) and
never stored by this package.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """Read a table; zone-less timestamps are read as TIMESTAMP_NTZ."""
    return (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("preferTimestampNTZ", "true")
        .options(**properties)
        .load()
    )


def replace_rows_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], num_partitions: int = 8) -> None:
    """Empty an existing table and insert every row, keeping its definition.

    ``truncate`` makes Spark issue TRUNCATE instead of dropping and
    recreating the table, so column types, constraints and grants stay.
    Rows are inserted in parallel from ``num_partitions`` connections.
    """
    (
        df.coalesce(num_partitions)
        .write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true")
        .options(**properties)
        .mode("overwrite")
        .save()
    )


def export_tables(tables: dict[str, DataFrame], url: str, properties: dict[str, str], prefix: str = "") -> None:
    """Replace the rows of each external table with the given warehouse state."""
    for name, df in tables.items():
        replace_rows_jdbc(df, url, f"{prefix}{name}", properties)
