"""Readers and writers at the edge: stored tables, landed files, Parquet marts."""
