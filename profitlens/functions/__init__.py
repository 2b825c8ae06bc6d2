"""Column expressions shared by the builders and reports."""

from profitlens.functions.bands import DISCOUNT_BANDS, discount_band, discount_band_rank
from profitlens.functions.calendar import (
    date_key,
    day_name,
    day_of_week,
    month_name,
    week_of_year,
    year_of_key,
)
from profitlens.functions.ratios import (
    count_ratio,
    decimal_mean,
    line_margin,
    loss_threshold,
    margin,
    truncated_ratio,
)

__all__ = [
    "DISCOUNT_BANDS", "discount_band", "discount_band_rank", "date_key", "day_name",
    "day_of_week", "month_name", "week_of_year", "year_of_key", "count_ratio",
    "decimal_mean", "line_margin", "loss_threshold", "margin", "truncated_ratio",
]
