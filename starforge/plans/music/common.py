"""Column rules shared by every music load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions import empty_as_null

PLAY_PAGE = "NextSong"


def plays(log: DataFrame) -> DataFrame:
    """Song plays are the log rows whose page is exactly 'NextSong'."""
    return log.where(F.col("page") == PLAY_PAGE)


def user_id_int(col: str = "userId") -> Column:
    """userId text as int; the empty string of logged-out rows counts as null."""
    return empty_as_null(F.col(col)).try_cast("int")
