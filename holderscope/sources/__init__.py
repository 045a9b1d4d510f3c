"""Readers and writers: Parquet, CSV, the classification text file and relational databases."""
