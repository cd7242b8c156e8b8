"""Readers and writers: input tables, JSON files, versioned Parquet tables, the run trace and scratch space."""
