"""Batch and streaming input readers, and the Parquet tables that jobs write."""
