"""Visitor journey analysis using the typed log's exact event timestamps.

Records are ordered by `event_ms`, with `record_id` as the tie-breaker.
"""
