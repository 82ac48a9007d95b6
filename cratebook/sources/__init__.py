"""Readers and writers for CSV track lists, Parquet tables and stored catalogs."""
