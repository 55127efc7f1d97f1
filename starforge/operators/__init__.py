"""Reusable relational steps over DataFrames."""
