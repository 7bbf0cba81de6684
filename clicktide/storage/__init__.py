"""Parquet outputs that stay consistent when a job is rerun or interrupted."""
