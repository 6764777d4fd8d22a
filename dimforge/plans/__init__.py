"""Jobs and reports built from the operators; each has a ``*_job(spark, tables_dir)`` entry."""
