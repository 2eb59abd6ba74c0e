"""Row-level expressions.

Every helper returns a ``Column`` built from Spark's built-in functions, so the
work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feature families, first matching rule wins: (family, kind, patterns).
FAMILY_RULES = (
    ("Bureau", "prefix", ("BUREAU_",)),
    ("Previous Apps", "prefix", ("PREV_",)),
    ("External Scores", "prefix", ("EXT_SOURCE",)),
    ("Payment Behavior", "contains", ("PAYMENT", "PAID", "LATE")),
)
DEFAULT_FAMILY = "Application"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double; a zero or missing divisor gives NULL, never infinity."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def payment_delay(paid: str | Column = "DAYS_ENTRY_PAYMENT", due: str | Column = "DAYS_INSTALMENT") -> Column:
    """Days between payment and due day; positive means late, NULL if either is unknown."""
    return _col(paid) - _col(due)


def late_flag(delay: Column) -> Column:
    """1 when the delay is positive, else 0; an unknown delay counts as not late."""
    return F.when(delay > 0, F.lit(1)).otherwise(F.lit(0))


def category_column_name(prefix: str, value: str) -> str:
    """Name of a per-category count column: prefix + upper-cased value, spaces as '_'."""
    return prefix + value.upper().replace(" ", "_")


def feature_family_of(name: str) -> str:
    """Family of one feature name (plain Python, for small per-feature tables)."""
    for family, kind, patterns in FAMILY_RULES:
        if kind == "prefix" and any(name.startswith(p) for p in patterns):
            return family
        if kind == "contains" and any(p in name for p in patterns):
            return family
    return DEFAULT_FAMILY


def feature_family(name: str | Column) -> Column:
    """Family of a feature-name column, by the first matching rule (case-sensitive)."""
    c = _col(name)
    expr = None
    for family, kind, patterns in FAMILY_RULES:
        if kind == "prefix":
            cond = None
            for p in patterns:
                cond = c.startswith(p) if cond is None else (cond | c.startswith(p))
        else:
            cond = None
            for p in patterns:
                cond = c.contains(p) if cond is None else (cond | c.contains(p))
        expr = F.when(cond, F.lit(family)) if expr is None else expr.when(cond, F.lit(family))
    return expr.otherwise(F.lit(DEFAULT_FAMILY))


def uniform_hash(key: str | Column, salt: str | int) -> Column:
    """A repeatable pseudo-uniform double in [0, 1) from md5('<salt>:<key>').

    Uses the first 13 hex digits (52 bits), so the value is exact in a double and
    independent of row order and partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}:"), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(float(16**13))
