"""Readers and writers for tables, raw CSV files, LibSVM files and versioned outputs."""
