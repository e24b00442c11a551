"""Output sinks: Parquet tables with idempotent loads, a run log, and databases."""
