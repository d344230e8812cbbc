"""Readers and writers: archive files, Parquet tables, result CSV files and the database."""
