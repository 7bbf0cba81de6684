"""Column expressions: time buckets, the log line format, action counts and visitor sketches.

The most frequently used expressions are written in SQL, which takes one JVM call instead of
dozens. This matters for plans that are rebuilt for every batch.
"""
