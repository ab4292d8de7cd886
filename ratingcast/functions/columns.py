"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions, so the
expressions stay inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The star scale every prediction is clipped to.
SCALE_MIN = 0.0
SCALE_MAX = 5.0

# Labels of the five absolute-error buckets of the evaluation report, in bucket order 1..5.
BUCKET_LABELS = [">=0 and <1", ">=1 and <2", ">=2 and <3", ">=3 and <4", ">=4"]

# Errors are rounded to this many decimals before bucketing, so floating-point residue
# cannot push an error such as 0.9999999999999 across a bucket edge.
BUCKET_ROUNDING = 9


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_undefined(c: Column | str) -> Column:
    """True when a double is NULL or NaN."""
    c = col_(c)
    return c.isNull() | F.isnan(c)


def is_valid_rating(c: Column | str) -> Column:
    """A usable star rating: defined and inside [0, 5]."""
    c = col_(c)
    return (
        c.isNotNull() & ~F.isnan(c) & (c >= F.lit(SCALE_MIN)) & (c <= F.lit(SCALE_MAX))
    )


def clamp(
    c: Column | str,
    lo: float = SCALE_MIN,
    hi: float = SCALE_MAX,
    undefined: float | None = None,
) -> Column:
    """Clip to [lo, hi]; NULL and NaN become ``undefined`` (NULL by default).

    NULL and NaN are handled before the comparisons: ``least``/``greatest`` would turn
    NaN into ``hi``.
    """
    c = col_(c)
    return (
        F.when(is_undefined(c), F.lit(undefined).cast("double"))
        .when(c > F.lit(hi), F.lit(hi))
        .when(c < F.lit(lo), F.lit(lo))
        .otherwise(c)
    )


def error_bucket(abs_error: Column | str) -> Column:
    """Bucket 1..5 of an absolute error: [0,1), [1,2), [2,3), [3,4), [4, inf)."""
    e = F.round(col_(abs_error), BUCKET_ROUNDING)
    return (
        F.when(e < 1, F.lit(1))
        .when(e < 2, F.lit(2))
        .when(e < 3, F.lit(3))
        .when(e < 4, F.lit(4))
        .otherwise(F.lit(5))
    )


def safe_divide(num: Column | str, den: Column | str) -> Column:
    """num / den, NULL when den is 0 or NULL (ANSI mode raises on 0 / 0)."""
    return F.try_divide(col_(num), col_(den))
