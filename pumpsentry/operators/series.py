"""Series-ordered scans (previous row, forward fill) that never put a whole series in one task.

A series is all candles of one ``(exchange, symbol)`` in order ``(ts, doc_id)``.
A plain window ``partitionBy(exchange, symbol)`` would sort an entire series
inside a single task, which fails when one market holds a large share of all
rows (a pair polled many times an hour during a pump).

Instead the scan is split over two levels of contiguous runs of the series
order, each level a window over a group whose size is bounded by time, not by
how many rows a market has:

1. *day*: the rows of one series and candle day.  The scan runs inside each
   day, and each day is summarised by its last (or last non-null) value.
2. *series*: the day summaries of one series, in order of time: one row per
   day.  This gives each day the value carried in from earlier days.

The carried-in value of a day is joined back to its rows.  Whole rows move
once, to the place of their day; only the summaries move after that.  The
result still lies by day, so what is grouped by ``place()`` and more columns
next needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumpsentry.sources.schemas import SERIES_KEY

_BEFORE = (Window.unboundedPreceding, -1)
_UPTO = (Window.unboundedPreceding, Window.currentRow)


def place(keys=SERIES_KEY) -> list[str]:
    """The columns by which the rows of ``previous_values`` lie: stand-ins for the keys, and the candle day."""
    return [f"_{p}{i}" for i in range(len(keys)) for p in ("k", "n")] + [f"_n{len(keys)}", "_day"]


def _key_columns(df: DataFrame, cols):
    """Never-null stand-ins for nullable key columns: ``_k<i>`` (value or a default) and ``_n<i>`` (is null).

    Partitioning, windows and joins on never-null columns keep null keys
    apart exactly as the original columns would, but no ``IS NOT NULL``
    filter can be inferred into one branch of the scan only.  Every branch
    then has the same plan below its shuffle, so the rows are read and
    shuffled once, and the join back lines up with that shuffle.
    Returns the key expressions and the expressions that restore the
    original columns.
    """
    types = dict(df.dtypes)
    keys, restore = [], []
    for i, c in enumerate(cols):
        default = F.lit("") if types[c] == "string" else F.lit(0).cast(types[c])
        keys += [F.coalesce(F.col(c), default).alias(f"_k{i}"), F.isnull(F.col(c)).alias(f"_n{i}")]
        restore.append(F.when(~F.col(f"_n{i}"), F.col(f"_k{i}")).alias(c))
    return keys, restore


def previous_values(df: DataFrame, cols, fill: bool = False, keys=SERIES_KEY, order_col: str = "doc_id") -> DataFrame:
    """Add ``_p_<c>`` (value of ``c`` on the previous row of the series) for each column.

    With ``fill=True`` each column is first forward-filled within the series
    (a null takes the nearest earlier non-null value; leading nulls stay
    null), ``c`` is replaced by its filled value, ``_p_<c>`` is the previous
    row's filled value and ``_raw_<c>`` the value as it was.

    The day summaries reuse the shuffle of the rows if ``df`` has no columns
    besides the keys, ``ts``, ``order_col`` and ``cols``.
    """
    keys = list(keys)
    key_exprs, restore = _key_columns(df, [*keys, "ts"])
    n, by_day = len(keys), place(keys)
    series_cols = by_day[:2 * n]
    others = [c for c in df.columns if c not in (*keys, "ts")]
    base = df.select(*key_exprs, *others).withColumn("_day", F.to_date(f"_k{n}"))
    w = Window.partitionBy(*by_day).orderBy(f"_k{n}", order_col)

    # Level 1: within the day.
    if fill:
        scan = [F.last(c, ignorenulls=True).over(w.rowsBetween(*frame)).alias(f"_{name}_{c}")
                for name, frame in (("f", _UPTO), ("l", _BEFORE)) for c in cols]
    else:
        scan = [F.row_number().over(w).alias("_rn"), *[F.lag(c).over(w).alias(f"_l_{c}") for c in cols]]
    local = base.select("*", F.lead(F.lit(True), 1, False).over(w).alias("_more"), *scan)
    days = local.where(~F.col("_more")).select(*by_day, *[F.col(f"_f_{c}" if fill else c).alias(f"_s_{c}") for c in cols])

    # Level 2: days of one series, in time order (null first).
    by_time = Window.partitionBy(*series_cols).orderBy(F.col(f"_n{n}").desc(), "_day")
    before = by_time.rowsBetween(*_BEFORE)
    carried = days.select(*by_day, *[(F.last(f"_s_{c}", ignorenulls=True).over(before) if fill else F.lag(f"_s_{c}").over(by_time)).alias(f"_c_{c}")
                                     for c in cols])

    restored = dict(zip([*keys, "ts"], restore))
    out_cols = []
    for c in df.columns:
        if c in restored:
            out_cols.append(restored[c])
        elif fill and c in cols:
            out_cols += [F.coalesce(F.col(f"_f_{c}"), F.col(f"_c_{c}")).alias(c), F.col(c).alias(f"_raw_{c}")]
        else:
            out_cols.append(F.col(c))
    if fill:
        prev = [F.coalesce(F.col(f"_l_{c}"), F.col(f"_c_{c}")).alias(f"_p_{c}") for c in cols]
    else:
        prev = [F.when(F.col("_rn") == 1, F.col(f"_c_{c}")).otherwise(F.col(f"_l_{c}")).alias(f"_p_{c}") for c in cols]
    return local.join(carried, by_day, "inner").select(*by_day, *out_cols, *prev)
