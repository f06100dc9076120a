"""Words, lines and values inside column expressions.

A word is a run of characters other than the space and the control
characters from tab to carriage return.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BREAK = "[ \\x09-\\x0D]+"
WORD_CHAR = "[^ \\x09-\\x0D]"


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def word_count(text: Column) -> Column:
    """How many words ``text`` has, as a long; 0 for NULL."""
    return F.size(words(text)).cast("long")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    Inside array lambdas an outer expression would be evaluated again for
    every element; a lambda variable is not.
    """
    return F.transform(F.array(value), use)[0]
