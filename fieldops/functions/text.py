"""Column expressions over free text, all built-in and JVM-side.

The source systems compare codes without regard to case and ignore trailing
spaces, and keep counts inside free text. These helpers state those rules
once so every job applies them the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Activity, status, type and hazard codes the reports select on.
WORK = "work"
COMPLETED = "completed"
LITTER = "litter"
PIP = "pip"
PEST = "pest"
RODENT_HOLES = "rodent holes"
ORDER_ENTITY = "EVNT"

# Words searched for inside text.
RODENT = "rodent"
PACKER = "packer"
OVERFLOW = "overflow"
FOOD = "food"
ICE_PHRASES = ("rat ice", "dry ice")

# A description is about rodents when it holds "rodent" anywhere, or "rat" or
# "rats" as a word set off by a space on one side and a space or the start or
# end of the text on the other (Java regex, applied to the lower-cased text).
RODENT_DESCRIPTION = r"rodent| rats? |\Arats? | rats?\z"

# The first bracketed span of a comment, as in "holes [3]".
FIRST_BRACKETS = r"\[([^\]]*)\]"

# Text that is an optional sign followed by ASCII digits, nothing else.
SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"

# The one non-numeric count an audit may record; it counts as ten.
TEN_OR_MORE = "10+"


def rtrim_spaces(c: Column) -> Column:
    """Drop trailing space characters, as the source systems' equality does."""
    return F.rtrim(c)


def equals_ignoring_case(c: Column, value: str) -> Column:
    """``c`` equals ``value`` ignoring letter case and trailing spaces.

    Leading spaces still count. NULL compares as unknown, so it never matches.
    """
    return F.lower(F.rtrim(c)) == F.lit(value.lower())


def code_key(c: Column) -> Column:
    """Join key for codes matched without regard to case or trailing spaces."""
    return F.lower(F.rtrim(c))


def contains_ci(c: Column, term: str) -> Column:
    """True when the lower-cased text contains ``term``; NULL text gives false."""
    return F.coalesce(F.lower(c).contains(term.lower()), F.lit(False))


def flag(condition: Column) -> Column:
    """0/1 integer from a condition; an unknown condition gives 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def is_rodent_description(desc: Column) -> Column:
    """Rodent work-order descriptions; NULL never matches."""
    return F.coalesce(F.lower(desc).rlike(RODENT_DESCRIPTION), F.lit(False))


def int_or_null(text: Column) -> Column:
    """Integer value of text that is, after trimming spaces, a signed number.

    Anything else -- fractions, words, empty text, numbers beyond the int
    range -- gives NULL.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(SIGNED_DIGITS), trimmed.try_cast("int"))


def bracket_count(comments: Column) -> Column:
    """Count written between the first ``[`` and the next ``]``, else 0.

    ``'holes [3]'`` gives 3, ``'[ 4 ]'`` 4 and ``'[2] near [3]'`` 2, while no
    brackets, NULL, ``'[n/a]'``, ``'[]'``, ``'[1.5]'`` and ``'[10+]'`` give 0.
    """
    inside = F.regexp_extract(comments, FIRST_BRACKETS, 1)
    return F.coalesce(int_or_null(inside), F.lit(0))


def hole_count(probhaz: Column, number: Column) -> Column:
    """Rodent holes recorded on one audit hazard row.

    Only ``rodent holes`` hazards count: their number text as an integer, or
    10 for ``'10+'``; any other text, and every other hazard, gives 0.
    """
    value = F.coalesce(
        int_or_null(number),
        F.when(number == F.lit(TEN_OR_MORE), F.lit(10)),
        F.lit(0),
    )
    return F.when(equals_ignoring_case(probhaz, RODENT_HOLES), value).otherwise(F.lit(0))


def ice_flag(text: Column) -> Column:
    """1 when a comment records a dry-ice or rat-ice application, else 0."""
    lowered = F.lower(text)
    hit = F.lit(False)
    for phrase in ICE_PHRASES:
        hit = hit | F.coalesce(lowered.contains(phrase), F.lit(False))
    return flag(hit)


def is_packer(route: Column) -> Column:
    """Packer-truck routes; a NULL route is not a packer route."""
    return contains_ci(route, PACKER)


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (NULL stays NULL)."""
    return F.regexp_replace(c, r"(?U)\A\s+|\s+\z", "")
