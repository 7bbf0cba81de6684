"""Maintenance jobs for the master dataset.

These jobs never delete stored data. A job that removes rows writes a new dataset and leaves the old
one for its owner to clean up.
"""
