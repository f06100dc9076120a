"""Column expressions shared by the jobs."""

from fieldops.functions import dates, text

__all__ = ["dates", "text"]
