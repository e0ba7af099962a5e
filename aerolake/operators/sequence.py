"""Values of the next rows in time order, without one task per series.

A lag by row offset over a whole device or range puts the entire series in
one window partition; a device holding a large share of the data would then
sit in a single task. Here rows are windowed per (series, hour) only, and the
first rows of each hour are handed back to the hour before through a small
per-series table of hour heads (at most ``n`` rows per hour).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.columns import q


def next_values(rows: DataFrame, series_cols, bucket_col: str, order_cols, value_cols,
                n: int, prefix: str = "next", descending: bool = False) -> DataFrame:
    """Add ``{prefix}{k}_{c}``: column ``c`` of the k-th next row of the series
    (k = 1..n), ordered by ``order_cols``; null past the series end.

    ``bucket_col`` must be a coarsening of the first order column (for
    example its hour), so the series order runs bucket by bucket. Rows that
    are already hash-partitioned by (series, bucket) are windowed and joined
    without another exchange of the rows themselves. With ``descending`` the
    series runs backwards, so the "next" rows are the previous ones.
    """
    series_cols = list(series_cols)
    part = series_cols + [bucket_col]

    direction = " DESC" if descending else ""
    order_sql = ", ".join(f"{q(c)}{direction}" for c in order_cols)
    part_sql = ", ".join(q(c) for c in part)
    w = f"OVER (PARTITION BY {part_sql} ORDER BY {order_sql})"
    leads = [f"lead({q(c)}, {k}) {w} AS {q(f'_in{k}_{c}')}" for k in range(1, n + 1) for c in value_cols]
    staged = rows.selectExpr("*", f"row_number() {w} AS _pos", f"count(1) OVER (PARTITION BY {part_sql}) AS _cnt",
                             *leads)

    # The first n rows of every bucket, in series order; only the last head of
    # a bucket looks past the bucket's own rows.
    series_sql = ", ".join(q(c) for c in series_cols)
    hw = f"OVER (PARTITION BY {series_sql} ORDER BY {q(bucket_col)}{direction}, _pos)"
    carry = (staged.filter(F.col("_pos") <= n)
             .selectExpr(*[q(c) for c in part], "_pos", "_cnt",
                         *[f"lead({q(c)}, {j}) {hw} AS {q(f'_carry{j}_{c}')}"
                           for j in range(1, n + 1) for c in value_cols])
             .filter(F.col("_pos") == F.least(F.col("_cnt"), F.lit(n)))
             .drop("_pos", "_cnt"))

    out = staged.join(carry, part, "left")
    picks = []
    for k in range(1, n + 1):
        # beyond > 0: the k-th next row lies in a later bucket
        beyond = f"(_pos + {k} - _cnt)"
        for c in value_cols:
            cases = " ".join(f"WHEN {beyond} = {j} THEN {q(f'_carry{j}_{c}')}" for j in range(1, n + 1))
            picks.append(f"CASE WHEN {beyond} <= 0 THEN {q(f'_in{k}_{c}')} {cases} END AS {q(f'{prefix}{k}_{c}')}")
    return out.selectExpr(*[q(c) for c in rows.columns], *picks)


def previous_values(rows: DataFrame, series_cols, bucket_col: str, order_cols, value_cols,
                    n: int = 1, prefix: str = "prev") -> DataFrame:
    """Add ``{prefix}{k}_{c}``: column ``c`` of the k-th previous row of the series."""
    return next_values(rows, series_cols, bucket_col, order_cols, value_cols, n, prefix, descending=True)
