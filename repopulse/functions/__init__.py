"""Scalar column expressions built only from Spark's own functions."""

from repopulse.functions.periods import (
    display_label,
    hours_between,
    month_label,
    period_label,
    spine_labels,
    week_label,
)

__all__ = ["display_label", "hours_between", "month_label", "period_label", "spine_labels", "week_label"]
