"""DataFrame operators: staging, validation, aggregation, load strategies, versions."""
