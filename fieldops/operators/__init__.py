"""Reusable DataFrame operators: calendars, interval joins, hierarchies."""

from fieldops.operators.calendar import (
    calendar_weeks, fiscal_week_days, period_days)
from fieldops.operators.hierarchy import keep_group_minimum, site_parent_rollup

__all__ = [
    "calendar_weeks",
    "fiscal_week_days", "keep_group_minimum",
     "period_days", "period_length",
    "site_parent_rollup",
]
