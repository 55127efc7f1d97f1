"""Scalar Column helpers.  Every helper returns a native Spark expression, so it
stays inside whole-stage code generation; none of them runs Python per row."""

from starforge.functions.text import (anchor_text, capitalize, concat_text, full_name,
                                      replace_pattern, strip_text, truncate_utf8, upper_text)
from starforge.functions.time import (CALENDAR_PARTS, calendar_parts, format_timestamp,
                                      from_day_offset, from_epoch_millis,
                                      from_epoch_whole_seconds, parse_compact_date,
                                      parse_timestamp, weekday_label)
from starforge.functions.values import (empty_as_null, first_qualifying, hash_key, json_fields,
                                        to_int_toward_zero, to_number, whole_number_text)

__all__ = [
    "anchor_text", "capitalize", "concat_text", "full_name", "replace_pattern", "strip_text",
    "truncate_utf8", "upper_text", "CALENDAR_PARTS", "calendar_parts", "format_timestamp",
    "from_day_offset", "from_epoch_millis", "from_epoch_whole_seconds", "parse_compact_date",
    "parse_timestamp", "weekday_label", "empty_as_null", "first_qualifying", "hash_key",
    "json_fields", "to_int_toward_zero", "to_number", "whole_number_text",
]
