"""Reusable column expressions.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.  Conventions used across the library:

* a *rate* is 100 x the share of true among the non-null values of a boolean
  outcome, NULL when there is none;
* a *side* of a nullable mask is ``when(mask, x)`` or ``when(~mask, x)``, so a
  NULL mask puts the row on neither side;
* medians are exact and interpolate between the two middle values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest epoch second a timestamp can hold (it counts microseconds in 64 bits).
_MAX_EPOCH_SECONDS = 9_223_372_036_854

# A plain decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.  'NaN', 'n/a', '' and comma
# decimals do not match.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(c: str | Column) -> Column:
    """Boolean as 1/0 with NULL kept."""
    return col(c).cast("int")


def rate(outcome: str | Column) -> Column:
    """100 x share of true among non-null values (an aggregate)."""
    return F.avg(flag(outcome)) * F.lit(100.0)


def rate_where(cond: Column, outcome: str | Column) -> Column:
    """Rate over the rows where ``cond`` is true; NULL conditions excluded."""
    return F.avg(F.when(cond, flag(outcome))) * F.lit(100.0)


def count_where(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def median_where(cond: Column, metric: str | Column) -> Column:
    """Exact median of the non-null metric values where ``cond`` is true."""
    return F.median(F.when(cond, col(metric))).cast("double")


def share(part: Column, whole: Column) -> Column:
    """part / whole as a double, NULL when whole is 0 or NULL."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def clip_low(c: str | Column, low: float) -> Column:
    """max(x, low) keeping NULL (``greatest`` would turn NULL into low)."""
    c = col(c)
    return F.when(c < low, F.lit(low)).otherwise(c)


def clip_high(c: str | Column, high: float) -> Column:
    """min(x, high) keeping NULL."""
    c = col(c)
    return F.when(c > high, F.lit(high)).otherwise(c)


def log1p_nonneg(c: str | Column) -> Column:
    """ln(1 + x) for x >= 0, NULL for NULL or negative x."""
    c = col(c)
    return F.when(c >= 0, F.log1p(c.cast("double")))


def decimal_text(c: str | Column) -> Column:
    """Parse text holding a decimal number; anything else is NULL, never NaN."""
    t = F.trim(col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def epoch_seconds(c: str | Column) -> Column:
    """Epoch seconds as a UTC instant; NULL only beyond what a timestamp can hold."""
    c = col(c)
    return F.when(F.abs(c) <= _MAX_EPOCH_SECONDS, F.timestamp_seconds(c))


def app_id_from_file(file_name: str | Column = "file_name") -> Column:
    """The integer game id before ``_reviews.jsonl`` in a landed file name."""
    digits = F.regexp_extract(col(file_name), r"(\d+)_reviews\.jsonl$", 1)
    return F.when(digits != "", digits.try_cast("bigint"))
