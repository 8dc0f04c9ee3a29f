"""Readers: the bookkeeping tables, file-system listings and input CSV files."""
