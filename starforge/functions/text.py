"""Text clean-up helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by strip_text: space, tab, carriage return, line feed.
WHITESPACE = " \t\r\n"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def replace_pattern(col, pattern: str, value: str) -> Column:
    """Replace the whole value by ``value`` when it fully matches ``pattern``."""
    c = _c(col)
    return F.when(c.rlike(rf"^(?:{pattern})\z"), F.lit(value)).otherwise(c)


def anchor_text(col) -> Column:
    """Text of an HTML link: what lies between the opening tag's '>' and '</a>'.

    Null when the value is not such a link (Spark's regexp_extract alone would
    give an empty string on a miss).
    """
    c = _c(col)
    pattern = r"<a\b[^>]*>(.*?)</a>"
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, 1))


def capitalize(col) -> Column:
    """First character upper case, the rest lower case (``initcap`` would change every word)."""
    c = _c(col)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def strip_text(col, chars: str = WHITESPACE) -> Column:
    """Strip surrounding spaces, tabs and line breaks (plain ``trim`` leaves tabs)."""
    return F.btrim(_c(col), F.lit(chars))


def upper_text(col) -> Column:
    return F.upper(_c(col))


def concat_text(*cols, sep: str = "", skip_nulls: bool = False) -> Column:
    """Join values; by default a null part makes the result null, like SQL ``||``."""
    parts = [_c(c) for c in cols]
    if skip_nulls:
        return F.concat_ws(sep, *parts)
    if sep:
        spaced = []
        for i, p in enumerate(parts):
            if i:
                spaced.append(F.lit(sep))
            spaced.append(p)
        parts = spaced
    return F.concat(*parts)


def full_name(first, last) -> Column:
    """'first last' with a null part read as empty, so the space always stays."""
    return F.concat(F.coalesce(_c(first), F.lit("")), F.lit(" "), F.coalesce(_c(last), F.lit("")))


def truncate_utf8(col, max_bytes: int = 256) -> Column:
    """Longest whole-character prefix that fits in ``max_bytes`` UTF-8 bytes.

    Only values longer than the limit pay for the byte walk: the number of whole
    characters inside the first ``max_bytes`` bytes equals the number of lead
    bytes (not 10xxxxxx) among the first ``max_bytes + 1`` bytes, minus one.
    """
    c = _c(col)
    head = F.substring(F.encode(c, "UTF-8"), 1, max_bytes + 1)
    byte_hex = F.regexp_extract_all(F.hex(head), F.lit(".."), 0)
    lead_bytes = F.size(F.filter(byte_hex, lambda b: ~b.rlike("^[89AB]")))
    return F.when(F.octet_length(c) <= max_bytes, c).otherwise(F.left(c, lead_bytes - 1))
