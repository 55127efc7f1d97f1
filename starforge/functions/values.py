"""Casts, keys, JSON fields and row-wise choices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.text import _c


def empty_as_null(col) -> Column:
    """An empty string stands for a missing value in the logs."""
    c = _c(col)
    return F.when(c != "", c)


def to_number(col, type_name: str = "int") -> Column:
    """Text or double to a number; fractions are cut toward zero and bad text gives null.

    Text such as '33.8' is read through a double first, because a direct cast to
    int rejects it.  Use this only for measures: ids above 2**53 must not pass
    through a double.
    """
    c = _c(col)
    if type_name in ("float", "double"):
        return c.try_cast("double").cast(type_name)
    return c.try_cast("double").try_cast(type_name)


def to_int_toward_zero(col) -> Column:
    return to_number(col, "int")


def whole_number_text(col) -> Column:
    """A number written as text without a fraction ('105.0' -> '105'); text stays text."""
    c = _c(col)
    as_double = c.try_cast("double")
    return F.when(as_double.isNotNull() & (as_double == F.floor(as_double)),
                  as_double.cast("decimal(38,0)").cast("string")).otherwise(c.cast("string"))


def hash_key(session_col, time_col) -> Column:
    """Lower-case hex MD5 of the decimal session id followed by the time text.

    Null when either part is null, as with SQL concatenation.
    """
    return F.md5(F.concat(_c(session_col).cast("string"),
                          F.date_format(_c(time_col), "yyyy-MM-dd HH:mm:ss")))


def json_fields(col, ddl: str) -> Column:
    """Parse only the listed fields of a JSON document; unknown fields are ignored."""
    return F.from_json(_c(col), T.StructType.fromDDL(ddl))


def first_qualifying(candidates: Sequence[tuple[str, str, str]], default_label: str = "Unknown",
                     default_score: float = 0.0) -> Column:
    """Label and score of the first candidate whose flag is true, in the listed order.

    ``candidates`` is a list of (label, score, flag) column names.  Scores are
    never compared with each other.  Returns a struct(label, score).
    """
    choices = [F.when(F.col(flag), F.struct(F.col(label).alias("label"),
                                            F.col(score).cast("double").alias("score")))
               for label, score, flag in candidates]
    fallback = F.struct(F.lit(default_label).alias("label"), F.lit(float(default_score)).alias("score"))
    return F.coalesce(*choices, fallback)
