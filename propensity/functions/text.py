"""Text keys and presence tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_upper(c: Column) -> Column:
    """Upper-case ASCII letters only; other characters are left as they are."""
    return F.translate(c, _LOWER, _UPPER)


def state_key(state: Column | str) -> Column:
    """Grouping key of a state code: surrounding spaces removed, ASCII upper-cased,
    null when nothing remains (so ' qb ' and 'QB' are one state)."""
    state = F.col(state) if isinstance(state, str) else state
    key = ascii_upper(F.trim(state))
    return F.when(key != "", key)


def has_text(c: Column | str) -> Column:
    """1 when the value holds at least one non-space character, else 0 (never null)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce((F.length(F.trim(c)) > 0).cast("int"), F.lit(0))
