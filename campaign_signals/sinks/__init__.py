"""Table writers: append-only Parquet tables and catalog registration."""
