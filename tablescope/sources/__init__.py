"""Readers and writers: Parquet tables, CSV files and upload folders."""
