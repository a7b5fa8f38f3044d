"""Readers and writers: Parquet tables, the append-only history, JDBC."""
