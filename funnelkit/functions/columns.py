"""Scalar column helpers used across the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_half_away(col: Column | str, digits: int) -> Column:
    """Round a double half away from zero on its binary value.

    Spark's ``round`` rounds the decimal rendering (1.005 -> 1.01) while most
    SQL engines round the stored binary value (1.005 -> 1.0).  This form,
    ``signum(x) * floor(abs(x) * 10^d + 0.5) / 10^d``, agrees with the latter;
    adding 0.0 turns a negative zero into zero.
    """
    x = _c(col).cast("double")
    scale = float(10**digits)
    return F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale) + F.lit(0.0)


def safe_divide(num: Column | str, den: Column | str) -> Column:
    """Division that yields NULL for a zero or NULL denominator (never raises under ANSI)."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def capped(col: Column | str, cap) -> Column:
    """``least(x, cap)`` that keeps NULL as NULL (Spark's ``least`` skips NULLs)."""
    x = _c(col)
    return F.when(x.isNotNull(), F.least(x, F.lit(cap)))


def money_sum(col: Column | str) -> Column:
    """Sum of a money column as decimal(28, 6), cast back to double.

    Decimal addition is associative, so the total does not depend on row or
    partition order; a plain double sum can differ in the last bits between runs.
    """
    return F.sum(_c(col).cast("decimal(28,6)")).cast("double")


def ts_micros(col: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp column (independent of the session time zone)."""
    return F.unix_micros(_c(col))


def utc_date(col: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(col)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(col: Column | str) -> Column:
    """Hour of day (0..23) of a timestamp in UTC, whatever the session time zone."""
    return F.pmod(F.floor(F.unix_micros(_c(col)) / F.lit(3_600_000_000)), F.lit(24)).cast("long")


def shard_date(col: Column | str = "event_date") -> Column:
    """Parse an export shard name ``yyyyMMdd`` into a date (raises on malformed text)."""
    return F.to_date(_c(col), "yyyyMMdd")


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from one timestamp to a later one, truncated."""
    return F.floor((ts_micros(end) - ts_micros(start)) / F.lit(1_000_000)).cast("long")
