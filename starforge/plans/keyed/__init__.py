"""Keyed session tables: one denormalised table per question, laid out by its key.

Each table keeps one row per primary key, the last write winning in
(file_name, ts) order, and is written range-partitioned on its partition key
and sorted by its clustering keys so that a key lookup reads few row groups.
"""
