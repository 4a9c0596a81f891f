"""Readers and writers: Parquet tables, CSV uploads, workbooks, report sinks."""
