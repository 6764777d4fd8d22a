"""dimforge: turn nested marketplace order documents into a dimensional warehouse on Spark.

The package is organised by role:

- ``functions``: column expressions (epoch conversion, money, text normalisation).
- ``sources``: readers for landed tables, the JSON order feed and JDBC.
- ``operators``: DataFrame transformations (staging, validation, aggregation,
  load strategies, version selection, ordered change detection).
- ``plans``: jobs and reports built from the operators, each runnable as
  ``job(spark, tables_dir)``.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
