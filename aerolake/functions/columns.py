"""Column expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_HOUR = 3_600_000_000


def nan_to_null(c: Column) -> Column:
    """NaN becomes null, so averages skip it and comparisons do not see it as huge."""
    return F.nanvl(c, F.lit(None).cast("double"))


def q(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def nans_to_nulls(df: DataFrame, columns=None) -> DataFrame:
    """Replace NaN with null in every double column (or the given ones).

    Written as one ``selectExpr`` so a wide table costs one call to build."""
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    return df.selectExpr(*[f"nanvl({q(f.name)}, CAST(NULL AS DOUBLE)) AS {q(f.name)}" if f.name in targets
                           else q(f.name) for f in df.schema.fields])


def hour_of(ts: Column) -> Column:
    """The UTC hour an instant falls in."""
    return F.date_trunc("hour", ts)


def masked(value: Column, fix: Column) -> Column:
    """A position value kept only where the fix flag equals exactly 1."""
    return F.when(fix == 1, value)


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                radius_m: float = 6_371_000.0) -> Column:
    """Great-circle distance in metres on a sphere."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius_m) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def sorted_distinct(c: Column) -> Column:
    """Sorted distinct non-null values of a column, as an aggregate."""
    return F.array_sort(F.collect_set(c))


def row_fingerprint(df: DataFrame, columns=None) -> tuple[Column, Column]:
    """Two independent hashes over whole rows (null positions included).

    Exact duplicate rows share both; distinct rows collide with probability
    around 2^-96. Deduplicating on (key, fingerprint) lets a shuffle carry only
    the columns a job needs instead of every stored column.
    """
    cols = [q(c) for c in (columns or df.columns)]
    # One bit per column, as hashes skip nulls: (null, 1) and (1, null) would be alike.
    nulls = ", ".join("(" + " | ".join(f"IF({c} IS NULL, {1 << i}L, 0L)" for i, c in enumerate(cols[at:at + 60])) + ")"
                      for at in range(0, len(cols), 60))
    return (F.expr(f"xxhash64({nulls}, {', '.join(cols)})"),
            F.expr(f"hash({', '.join(cols)}, {nulls})"))
