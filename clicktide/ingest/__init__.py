"""Ingestion of log lines into the master dataset, with auditing to account for every message."""
