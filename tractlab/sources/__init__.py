"""Readers and writers: Parquet tables, CSV, workbook sheets and boundaries."""
