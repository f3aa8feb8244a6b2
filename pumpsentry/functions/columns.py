"""Column expressions shared by the operators (all JVM-side, codegen-friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def nan_to_null(c) -> Column:
    """NaN becomes null; everything else (infinities, zeros, negatives) is kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def finite_or_null(c: Column) -> Column:
    """NaN and +-infinity become null (double result)."""
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(INF)), F.lit(None).cast("double")).otherwise(c)


def relative_change(x: Column, prev: Column) -> Column:
    """``x / prev - 1`` in double; null when either side is null or prev is 0.

    Infinite inputs and overflow give infinite or NaN results.
    """
    return F.try_divide(x, F.when(prev != 0, prev)) - F.lit(1.0)


def finite_change(x: Column, prev: Column) -> Column:
    """``relative_change``, null also where it is no usable number."""
    return finite_or_null(relative_change(x, prev))


def relative_change_float32(x: Column, prev: Column) -> Column:
    """``x / prev - 1`` in single precision, for single-precision inputs.

    Dividing two floats in double and rounding once to float gives the
    correctly rounded single-precision quotient; the same holds for the
    subtraction.  Infinite or NaN results are null.
    """
    xd = x.cast("double")
    pd_ = prev.cast("double")
    q = F.try_divide(xd, F.when(pd_ != 0, pd_)).cast("float")
    r = (q.cast("double") - F.lit(1.0)).cast("float")
    return F.when(F.isnan(r) | (F.abs(r) == F.lit(INF)), F.lit(None).cast("float")).otherwise(r)


def zero_to_null(c: Column) -> Column:
    """Exactly 0 (or -0) becomes null."""
    return F.when(c == 0, F.lit(None).cast("double")).otherwise(c)


# Month names for display text, January first.
_MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August",
           "September", "October", "November", "December")


def display_time(ts: Column) -> Column:
    """``August 05, 2024 at 03:00 PM`` style text of a timestamp (session zone UTC).

    Built from numeric parts so the result does not depend on the JVM locale.
    """
    month = F.element_at(F.array(*[F.lit(m) for m in _MONTHS]), F.month(ts))
    hour12 = F.when(F.hour(ts) % 12 == 0, F.lit(12)).otherwise(F.hour(ts) % 12)
    ampm = F.when(F.hour(ts) < 12, F.lit("AM")).otherwise(F.lit("PM"))
    return F.concat(
        month, F.lit(" "), F.lpad(F.dayofmonth(ts).cast("string"), 2, "0"), F.lit(", "),
        F.lpad(F.year(ts).cast("string"), 4, "0"), F.lit(" at "),
        F.lpad(hour12.cast("string"), 2, "0"), F.lit(":"),
        F.lpad(F.minute(ts).cast("string"), 2, "0"), F.lit(" "), ampm,
    )
