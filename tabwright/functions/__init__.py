"""Column functions: text, money, flag, file-name and time parsing."""

from tabwright.functions.text import (
    count_items,
    file_month,
    file_year,
    flag_to_int,
    list_items,
    parse_money,
    parse_number,
)
from tabwright.functions.time import (
    cyclical,
    epoch_seconds,
    parse_day_month_year_time,
    parse_iso_date,
)

__all__ = [
    "count_items",
    "cyclical",
    "epoch_seconds",
    "file_month",
    "file_year",
    "flag_to_int",
    "list_items",
    "parse_day_month_year_time",
    "parse_iso_date",
    "parse_money",
    "parse_number",
]
