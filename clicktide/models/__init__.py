"""Visitor and product models. Each trains on a specified period, with no leakage from later data."""
