"""Median-absolute-deviation outlier filter over each range's raw rows.

Per range and tested column: d = |x - median(x)| and MAD = median(d), both
over the range's complete rows (no null in any tested column). A row is an
outlier in a column when 0.6745 * d / MAD > threshold, or, when MAD is 0,
when d > 0. A range with at most one row passes untouched; otherwise only
complete rows that are outliers in no column are kept.

Several column groups (for example the inputs of two models) can be tested
in the same two aggregation passes: each group has its own notion of a
complete row and its own statistics, named ``_med_<group>_<column>`` and
``_mad_<group>_<column>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.columns import q
from aerolake.operators.joins import broadcast_if
from aerolake.session import checkpoints_ready

# Scale that makes the MAD of normal data comparable to a standard deviation.
MAD_SCALE = 0.6745
DEFAULT_THRESHOLD = 7.0
# Rank accuracy of the sketch behind approximate medians (relative error 1e-5).
APPROX_ACCURACY = 100_000
# The sketch that brackets a median errs by at most 1/1000 of the ranks; the bracket is twice as wide.
BRACKET_ACCURACY, BRACKET_MARGIN = 1000, 0.002


def complete_sql(cols) -> str:
    return "(" + " AND ".join(f"{q(c)} IS NOT NULL" for c in cols) + ")"


def complete(cols) -> Column:
    """True when none of ``cols`` is null."""
    return F.expr(complete_sql(cols))


def _approx_median_sql(x: str) -> str:
    # One sketch gives both middle values: a rank just above the half is the upper one when their count is even.
    both = f"percentile_approx({x}, array(0.5D, 0.500000001D), {APPROX_ACCURACY})"
    return f"(({both}[0] + {both}[1]) / 2)"


def exact_medians(rows: DataFrame, values: dict[str, str], key: str, small: bool) -> DataFrame:
    """``key`` and the exact median of each SQL expression in ``values``, under its name; null where all are null.

    A sketch of fixed size brackets the middle ranks of every group. One more
    pass counts the values: those below a bracket together, those inside it
    by value, before the shuffle. Each column of a group is then ranked on its
    own, so no task holds all distinct values of a group.
    ``small``: tables with one row per group may be broadcast.
    """
    names = list(values)
    doubles = [f"CAST({x} AS DOUBLE)" for x in values.values()]
    checkpoints_ready(rows.sparkSession)
    brackets = rows.groupBy(key).agg(*[F.expr(x) for i, d in enumerate(doubles) for x in (
        f"percentile_approx({d}, array({0.5 - BRACKET_MARGIN}, {0.5 + BRACKET_MARGIN}), {BRACKET_ACCURACY}) AS _b{i}",
        f"count({d}) AS _n{i}")]).checkpoint()
    sizes = brackets.select(key, F.posexplode(F.array(*[f"_n{i}" for i in range(len(names))])).alias("_column", "n"))
    bounds = brackets.select(key, *[F.col(f"_b{i}")[j].alias(f"_{end}{i}") for i in range(len(names)) for j, end in enumerate(("lo", "hi"))])
    # Everything below a bracket counts as the least value there is.
    up_to_bracket = ", ".join(f"CASE WHEN {d} <= _hi{i} THEN IF({d} < _lo{i}, double('-infinity'), {d}) END" for i, d in enumerate(doubles))
    counted = (rows.join(broadcast_if(bounds, small), key).select(key, F.expr(f"posexplode(array({up_to_bracket})) AS (_column, _value)"))
               .filter("_value IS NOT NULL").groupBy(key, "_column", "_value").agg(F.count(F.lit(1)).alias("_times")))
    up_to = F.sum("_times").over(Window.partitionBy(key, "_column").orderBy("_value")
                                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = (counted.withColumn("_last", up_to).join(broadcast_if(sizes, small), [key, "_column"])
              .withColumn("_before", F.col("_last") - F.col("_times")))
    middle = [F.max(F.expr(f"CASE WHEN {rank} > _before AND {rank} <= _last THEN _value END"))
              for rank in ("(n + 1) div 2", "(n + 2) div 2")]
    medians = ranked.groupBy(key, "_column").agg(((middle[0] + middle[1]) / 2).alias("_median"))
    wide = medians.groupBy(key).agg(*[F.max(F.when(F.col("_column") == i, F.col("_median"))).alias(name)
                                      for i, name in enumerate(names)])
    return brackets.select(key).join(wide, key, "left")


def mad_stats(rows: DataFrame, groups: dict, key: str = "range_id", exact: bool = True,
              small: bool = True) -> DataFrame:
    """Per ``key``: ``n_rows``, ``n_complete_<g>`` and the median and MAD of every
    column of every group ``g`` (a dict of group name to tested columns).

    Medians come first, then medians of the absolute deviations from them.
    With ``exact=False`` both come straight from sketches of fixed size. The
    medians (one row per range) are broadcast back onto the rows when
    ``small``, so the rows are never shuffled by range alone. Exact medians
    read ``rows`` several times: pass stored rows.
    """
    rows = rows.select("*", *[F.expr(complete_sql(cols)).alias(f"_complete_{g}") for g, cols in groups.items()])
    comp = {g: q(f"_complete_{g}") for g in groups}
    counts = [F.expr("count(1) AS n_rows"), *[F.expr(f"count_if({comp[g]}) AS n_complete_{g}") for g in groups]]
    tested = [(g, c) for g, cols in groups.items() for c in cols]
    values = {f"_med_{g}_{c}": f"CASE WHEN {comp[g]} THEN {q(c)} END" for g, c in tested}
    deviations = {f"_mad_{g}_{c}": f"CASE WHEN {comp[g]} THEN abs({q(c)} - {q(f'_med_{g}_{c}')}) END" for g, c in tested}

    def medians(table: DataFrame, wanted: dict[str, str]) -> DataFrame:
        if exact:
            return exact_medians(table, wanted, key, small)
        return table.groupBy(key).agg(*[F.expr(f"{_approx_median_sql(x)} AS {q(name)}") for name, x in wanted.items()])

    centres = medians(rows, values)
    if exact:
        checkpoints_ready(rows.sparkSession)
        centres = centres.checkpoint()
    spreads = medians(rows.join(broadcast_if(centres, small), key), deviations)
    return rows.groupBy(key).agg(*counts).join(centres, key).join(spreads, key)


def outlier_flag(group: str, c: str, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """True when column ``c`` of a complete row is an outlier for its range."""
    return _is_outlier(F.col(f"`{c}`"), F.col(f"_med_{group}_{c}"), F.col(f"_mad_{group}_{c}"), threshold)


def _is_outlier(x: Column, med: Column, mad: Column, threshold: float) -> Column:
    d = F.abs(x - med)
    return F.when(mad == 0, d > 0).otherwise(F.lit(MAD_SCALE) * d / mad > threshold)


def keep_flag(group: str, cols, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """The filter's verdict for a row joined to its range's statistics.

    Plain comparisons of columns, written as one SQL text: Spark compiles them, unlike functions over arrays.
    """
    def passes(c: str) -> str:
        mad, d = q(f"_mad_{group}_{c}"), f"abs({q(c)} - {q(f'_med_{group}_{c}')})"
        return f"NOT coalesce(CASE WHEN {mad} = 0 THEN {d} > 0 ELSE {MAD_SCALE}D * {d} / {mad} > {threshold}D END, false)"
    return F.expr(f"n_rows <= 1 OR ({complete_sql(cols)} AND {' AND '.join(map(passes, cols))})")


def flag_outliers(rows: DataFrame, groups: dict, key: str = "range_id",
                  threshold: float = DEFAULT_THRESHOLD, small: bool = True) -> DataFrame:
    """All rows with a boolean ``_keep_<g>`` per group: whether the filter keeps them.
    ``small``: the statistics (one row per range) may be broadcast. The rows
    are checkpointed first, as the statistics read them several times."""
    checkpoints_ready(rows.sparkSession)
    rows = rows.checkpoint()
    stats = mad_stats(rows, groups, key, small=small)
    flags = [keep_flag(g, cols, threshold).alias(f"_keep_{g}") for g, cols in groups.items()]
    joined = rows.join(broadcast_if(stats, small), key, "left")
    return joined.select(*[F.col(f"`{c}`") for c in rows.columns], *flags)
