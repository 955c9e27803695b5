"""Readers for ZIP archives, standalone CSV files and folders of Parquet tables."""
