"""Readers and writers: Parquet tables, raw rate files, delimited text and JDBC databases."""
