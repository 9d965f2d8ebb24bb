"""Text column functions used to clean and group station fields.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode space separators (general category Zs), in code point order:
# U+0020, U+00A0, U+1680, U+2000 to U+200A, U+202F, U+205F and U+3000.
# Tabs and other control characters are not in that class and are kept.
SPACE_SEPARATORS = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)

SENTINEL_KEY = "UNKNOWN"

# Station groups by ID prefix, checked in order; the first match wins.
STATION_GROUP_RULES: tuple[tuple[str, str], ...] = (("SYS", "system"), ("JC", "jersey_city"))
DEFAULT_STATION_GROUP = "nyc"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing Unicode space separators; null stays null.

    A character-set trim, which runs without a regular expression.
    """
    return F.trim(_col(c), F.lit(SPACE_SEPARATORS))


def null_if_empty(c: str | Column) -> Column:
    """Null for an empty string, the value otherwise."""
    return F.nullif(_col(c), F.lit(""))


def clean_text(c: str | Column) -> Column:
    """Strip surrounding spaces and turn an empty result into null."""
    return null_if_empty(strip_spaces(c))


def with_sentinel(c: str | Column, value: str = SENTINEL_KEY) -> Column:
    """Replace a missing key with the sentinel member's key."""
    return F.coalesce(_col(c), F.lit(value))


def classify_prefix(
    c: str | Column,
    rules: Sequence[tuple[str, str]] = STATION_GROUP_RULES,
    default: str = DEFAULT_STATION_GROUP,
) -> Column:
    """Label by case-sensitive prefix; rules are tried in order."""
    col = _col(c)
    expr = None
    for prefix, label in rules:
        cond = col.startswith(prefix)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(default) if expr is None else expr.otherwise(default)
