"""Writers: the hour-partitioned Parquet layout, append-only result tables and JDBC."""
