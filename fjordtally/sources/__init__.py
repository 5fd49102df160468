"""Readers and writers for folders, Parquet tables, workbooks and CSV reports."""
