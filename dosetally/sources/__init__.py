"""Data sources and sinks: raw input files, Parquet tables and report files."""
