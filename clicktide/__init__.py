"""Clickstream analytics on Spark: ingestion, batch and speed views, maintenance, reports, models."""

__version__ = "0.1.0"
