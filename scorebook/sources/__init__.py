"""Readers and writers for Parquet tables, ZIP archives, individual files, CSV exports and JDBC databases."""
