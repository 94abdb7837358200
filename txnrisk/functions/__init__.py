"""Column expressions shared by every operator."""

from txnrisk.functions.calendar import (
    epoch_seconds,
    utc_date,
    utc_day_of_week,
    utc_hour,
    utc_month,
    utc_year,
)
from txnrisk.functions.parsing import (
    parse_amount_text,
    parse_date_text,
    parse_label_text,
    parse_timestamp_text,
)
from txnrisk.functions.rounding import (
    exact_decimal,
    half_up_ratio,
    round_decimal_half_up,
)

__all__ = [
    "epoch_seconds",
    "utc_date",
    "utc_day_of_week",
    "utc_hour",
    "utc_month",
    "utc_year",
    "parse_amount_text",
    "parse_date_text",
    "parse_label_text",
    "parse_timestamp_text",
    "exact_decimal",
    "half_up_ratio",
    "round_decimal_half_up",
]
