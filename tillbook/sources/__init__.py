"""Readers and writers for CSV extracts, JSON staging, Parquet tables and relational databases."""
