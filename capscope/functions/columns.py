"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_key(c: str | Column) -> Column:
    """Matching key for names: case ignored, trailing spaces ignored.

    Captured names come from case-insensitive servers whose string equality
    ignores trailing blanks, so ``'Sales '`` and ``'sales'`` are one name.
    """
    return F.lower(F.rtrim(col(c)))


def wait_key(c: str | Column) -> Column:
    """Canonical wait type: trimmed and upper-cased."""
    return F.upper(F.trim(col(c)))


def ratio_round(num: str | Column, den: str | Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, exactly.

    Both inputs are integral and ``den`` is positive.  The quotient is formed
    in integer arithmetic, ``sign(n) * floor((2|n|·10^p + d) / 2d)``, so no
    intermediate rounding can move a value across a half boundary.  The result
    is ``decimal(38, places)``; NULL when either input is NULL or ``den`` is 0.
    """
    n = col(num).cast("decimal(38,0)")
    d = col(den).cast("decimal(38,0)")
    scaled = n * F.lit(10 ** places).cast("decimal(38,0)")
    two = F.lit(2).cast("decimal(38,0)")
    a, b = two * F.abs(scaled) + d, two * d
    # a - a % b is an exact multiple of b, so this decimal division is exact
    # and, unlike integral division, cannot overflow a 64-bit result.
    q = ((a - a % b) / b).cast("decimal(38,0)")
    signed = F.when(n < 0, -q).otherwise(q)
    unit = F.lit(f"{10 ** -places:.{places}f}" if places else "1").cast(f"decimal({places + 1},{places})")
    out = (signed * unit).cast(f"decimal(38,{places})")
    return F.when(d > 0, out)


def truncated_mean(sum_col: str | Column, count_col: str | Column) -> Column:
    """Integer mean truncated toward zero, as integer AVG is on the source
    servers; NULL when no value was counted."""
    return F.when(col(count_col) > 0, F.call_function("div", col(sum_col), col(count_col)))


def minute_of(c: str | Column) -> Column:
    """Timestamp truncated to the minute, kept zoneless."""
    return F.date_trunc("minute", col(c)).cast("timestamp_ntz")


def boundaries_crossed(unit: str, start: str | Column, end: str | Column) -> Column:
    """Number of ``unit`` boundaries between two times (both ends truncated)."""
    trunc = {"MINUTE": "minute", "SECOND": "second", "HOUR": "hour"}[unit]
    s = F.date_trunc(trunc, col(start))
    e = F.date_trunc(trunc, col(end))
    return F.timestamp_diff(unit, s, e)


def epoch_micros(c: str | Column) -> Column:
    """Microseconds since the epoch of a zoneless timestamp (session zone UTC)."""
    return F.unix_micros(col(c).cast("timestamp"))


def time_bucket(ts: str | Column, minutes: int) -> Column:
    """The ``minutes``-wide time bucket holding ``ts``."""
    return F.call_function("div", epoch_micros(ts), F.lit(minutes * MICROS_PER_MINUTE))


def time_buckets(start: str | Column, end: str | Column, minutes: int) -> Column:
    """Every ``minutes``-wide time bucket touched by ``[start, end]`` (empty
    when end precedes start).  Exploding this for one side of an interval
    join, and using :func:`time_bucket` of the point on the other, turns the
    join into an equi-join on the bucket with the interval test as residual."""
    first, last = time_bucket(start, minutes), time_bucket(end, minutes)
    return F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))
