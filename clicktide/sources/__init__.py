"""Data sources: Parquet tables, the message broker, log files, and replays of archived messages."""
