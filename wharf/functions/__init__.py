"""Column expressions shared by every job: all built-in Spark functions, no UDFs."""

from wharf.functions.casts import code_as_text, exact_decimal, whole_number
from wharf.functions.dates import (
    EPOCH,
    calendar_columns,
    epoch_days_to_date,
    month_index,
    parse_mmddyyyy,
    rounded_days,
    sunday_week,
    year_of,
)

__all__ = [
    "EPOCH",
    "calendar_columns",
    "code_as_text",
    "epoch_days_to_date",
    "exact_decimal",
    "month_index",
    "parse_mmddyyyy",
    "rounded_days",
    "sunday_week",
    "whole_number",
    "year_of",
]
