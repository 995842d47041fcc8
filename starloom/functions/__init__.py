"""Column expressions shared by the loads and the reports."""

from starloom.functions.columns import (
    EXCLUDED_DISTRIBUTOR_PATTERNS,
    contains_any,
    date_key,
    first_pattern,
    full_name,
    is_paid,
    loose_text,
    month_text,
    spaced_name_key,
    status_key,
    text_key,
)

__all__ = [
    "EXCLUDED_DISTRIBUTOR_PATTERNS",
    "contains_any",
    "date_key",
    "first_pattern",
    "full_name",
    "is_paid",
    "loose_text",
    "month_text",
    "spaced_name_key",
    "status_key",
    "text_key",
]
