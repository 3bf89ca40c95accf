"""Column expressions shared by the operators. All are built-in Spark SQL
functions, so they stay inside whole-stage code generation."""

from channelmix.functions.calendar import (
    MONTH_NAMES,
    first_of_month_text,
    month_name,
    month_number,
    month_start,
    order_date_to_date,
    us_date_text,
    workbook_date_to_date,
)
from channelmix.functions.filenames import base_name, period_month, period_year
from channelmix.functions.money import money

__all__ = [
    "MONTH_NAMES",
    "base_name",
    "first_of_month_text",
    "money",
    "month_name",
    "month_number",
    "month_start",
    "order_date_to_date",
    "period_month",
    "period_year",
    "us_date_text",
    "workbook_date_to_date",
]
