"""Batch jobs that publish tables and workbooks to a caller-specified path."""
