"""Joins whose small side is broadcast only after its rows are counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000


def small_side(frame: DataFrame) -> DataFrame:
    """Broadcast a table of at most ``BROADCAST_ROWS`` narrow rows; leave a larger one to a shuffled join."""
    return F.broadcast(frame) if frame.count() <= BROADCAST_ROWS else frame
