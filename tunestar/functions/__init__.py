"""Column expressions: price bands, genre classes, clock and calendar fields."""

from tunestar.functions.columns import (
    am_pm, exact_mean, genre_class, hour_12, iso_week, line_amount, month_name,
    price_band, time_of_day, weekday_name,
)

__all__ = ["am_pm", "exact_mean", "genre_class", "hour_12", "iso_week",
           "line_amount", "month_name", "price_band", "time_of_day", "weekday_name"]
