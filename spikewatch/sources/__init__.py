"""Where posts and derived tables come from and go to: Parquet tables, message logs,
the date-partitioned archive, NDJSON dumps and the relational store."""
