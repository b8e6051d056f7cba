"""Readers and writers: Parquet tables, rating CSVs, catalog JSON and stored tables."""
