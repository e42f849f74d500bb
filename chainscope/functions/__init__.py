"""Column expressions shared by every job: calendar, units and parsing."""

from chainscope.functions.calendar import (
    agg_by_month,
    label_month_num,
    label_year,
    month_key_label,
    month_range,
    slash_label,
    utc_date,
    utc_day_of_month,
    utc_hour_start,
    utc_month,
    utc_month_key,
    utc_timestamp,
)
from chainscope.functions.parsing import (
    bind,
    parse_bool,
    parse_number,
    split_plain,
    split_quoted,
    strip_one_cr,
)
from chainscope.functions.units import (
    GWEI,
    WEI_PER_ETHER,
    exact_mean,
    exact_sum,
    to_ether,
    trunc_div,
    wide,
    wide_lit,
)

__all__ = [
    "GWEI",
    "WEI_PER_ETHER",
    "agg_by_month",
    "bind",
    "exact_mean",
    "exact_sum",
    "label_month_num",
    "label_year",
    "month_key_label",
    "month_range",
    "parse_bool",
    "parse_number",
    "slash_label",
    "split_plain",
    "split_quoted",
    "strip_one_cr",
    "to_ether",
    "trunc_div",
    "utc_date",
    "utc_day_of_month",
    "utc_hour_start",
    "utc_month",
    "utc_month_key",
    "utc_timestamp",
    "wide",
    "wide_lit",
]
