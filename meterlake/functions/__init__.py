"""Column expressions shared by the jobs.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from meterlake.functions.numbers import DECIMAL_PATTERN, decimal_or_null, int_or_sentinel
from meterlake.functions.text import (
    csv_field,
    field,
    format_line,
    nth_field,
    split_fields,
    trim_right,
    type_slug,
)
from meterlake.functions.times import (
    TIMESTAMP_PATTERN,
    age_days,
    day_key,
    epoch_seconds,
    local_midnight,
    local_time,
    parse_utc_timestamp,
    shift_seconds,
    utc_date,
)

__all__ = [
    "DECIMAL_PATTERN", "TIMESTAMP_PATTERN", "age_days", "csv_field",
    "day_key", "decimal_or_null", "epoch_seconds", "field", "format_line",
    "int_or_sentinel", "local_midnight", "nth_field", "local_time", "parse_utc_timestamp",
    "shift_seconds", "split_fields", "trim_right", "type_slug", "utc_date",
]
