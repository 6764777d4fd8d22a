"""Sources and sinks: landed tables, the JSON order feed, JDBC databases."""

from dimforge.sources.tables import (
    checkpoint_dir,
    order_docs,
    order_json,
    package_events,
    read_table,
    table_path,
    work_dir,
)

__all__ = [
    "checkpoint_dir",
    "order_docs",
    "order_json",
    "package_events",
    "read_table",
    "table_path",
    "work_dir",
]
