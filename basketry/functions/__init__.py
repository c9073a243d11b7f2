"""Column expressions shared by the jobs."""

from basketry.functions.columns import (
    batch_date,
    is_clean_line,
    is_iso_batch_date,
    line_revenue,
    order_day,
    revenue_sum,
    weekday,
)

__all__ = [
    "batch_date",
    "is_clean_line",
    "is_iso_batch_date",
    "line_revenue",
    "order_day",
    "revenue_sum",
    "weekday",
]
