"""Parquet tables on any Hadoop-compatible file system, with writes that are safe to retry after a failure."""
