"""Readers and writers for Parquet tables, landed JSON responses, CSV, the catalog and JDBC databases."""
