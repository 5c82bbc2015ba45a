"""Text comparison rules of the operational database, as Column expressions.

The source database compares text case-insensitively and ignores trailing
spaces, so ``'In progress '`` equals ``'In Progress'``.  Operators compare
through :func:`ci` instead of relying on a collation, which keeps the
comparison usable in ``LIKE`` patterns and joins.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading/trailing white space, including tabs and line breaks.
_EDGE_SPACE = r"^\s+|\s+$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ci(c: Column | str) -> Column:
    """Comparison key: lower case with trailing spaces removed."""
    return F.lower(F.rtrim(col_(c)))


def ci_eq(c: Column | str, value: str) -> Column:
    """``c = value`` ignoring case and trailing spaces (null stays null)."""
    return ci(c) == value.lower().rstrip(" ")


def ci_in(c: Column | str, values: Iterable[str]) -> Column:
    return ci(c).isin([v.lower().rstrip(" ") for v in values])


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col_(c), _EDGE_SPACE, "")


def name_key(c: Column | str) -> Column:
    """Grouping key for names: trimmed of white space and lower-cased."""
    return F.lower(strip_ws(c))


def blank_to_null(c: Column | str) -> Column:
    t = strip_ws(c)
    return F.when(t == "", F.lit(None)).otherwise(t)


# Canonical spelling of task and repair statuses.
TASK_STATUSES = ("Pending", "In Progress", "Completed")


def canonical_status(c: Column | str) -> Column:
    """Trim a status and spell the three known statuses canonically."""
    trimmed = strip_ws(c)
    expr = trimmed
    for status in reversed(TASK_STATUSES):
        expr = F.when(F.lower(trimmed) == status.lower(), F.lit(status)).otherwise(expr)
    return expr


def like_contains(c: Column | str, term: str) -> Column:
    """Case-insensitive ``LIKE '%term%'``: ``%`` and ``_`` in the term stay wildcards."""
    return F.lower(col_(c)).like(f"%{term.lower()}%")


def literal_contains(c: Column | str, term: str) -> Column:
    """Case-insensitive literal substring test; no wildcard characters."""
    return F.contains(F.lower(col_(c)), F.lit(term.lower()))
