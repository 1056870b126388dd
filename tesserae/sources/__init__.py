"""Readers and writers: Parquet tables, CSV files, HTML tables, catalog DDL."""
