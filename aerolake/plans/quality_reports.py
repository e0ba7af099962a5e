"""Reports on the outlier filter of filtered v4 ranges: how much each tested
column flags, and sketched medians for ranges too long for exact ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.operators.joins import broadcast_if
from aerolake.operators.quality import complete, keep_flag, mad_stats, outlier_flag
from aerolake.plans.loaders import _range_rows
from aerolake.session import checkpoints_ready
from aerolake.schemas import V4_FILTER_COLUMNS, V4_HOURLY_SPECIES
from aerolake.sources.ranges import FILTERED_V4_LOADERS, ranges_of_kind

# Share of a column's complete rows above which the column is flagged.
FLAG_SHARE = 0.05


def outlier_report(readings_v4: DataFrame, ranges: DataFrame, cols=None) -> DataFrame:
    """Per filtered range with at least two rows and per tested column: rows,
    complete rows, outliers in that column, their share, whether it is over
    5%, and the share of the range's rows the whole filter keeps."""
    cols = list(cols or V4_FILTER_COLUMNS)
    r = ranges_of_kind(ranges, FILTERED_V4_LOADERS)
    rows, small = _range_rows(readings_v4, r, V4_HOURLY_SPECIES)
    checkpoints_ready(rows.sparkSession)
    rows = rows.select("range_id", *cols).checkpoint()
    stats = mad_stats(rows, {"f": cols}, small=small)
    joined = rows.join(broadcast_if(stats, small), "range_id")
    is_complete = complete(cols)
    per_range = joined.groupBy("range_id").agg(
        F.first("n_rows").alias("n_rows"), F.count_if(is_complete).alias("n_complete"),
        F.count_if(keep_flag("f", cols)).alias("_kept"),
        *[F.count_if(is_complete & F.coalesce(outlier_flag("f", c), F.lit(False))).alias(f"_out_{c}")
          for c in cols])
    per_col = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_out_{c}").alias("n_outliers")) for c in cols])
    long_rows = per_range.filter(F.col("n_rows") >= 2).select(
        "range_id", "n_rows", "n_complete", "_kept", F.inline(per_col))
    share = F.when(F.col("n_complete") > 0, F.col("n_outliers") / F.col("n_complete"))
    return long_rows.select(
        "range_id", "column", F.col("n_rows").cast("bigint").alias("n_rows"), "n_complete",
        F.col("n_outliers").cast("bigint").alias("n_outliers"), share.alias("outlier_share"),
        F.coalesce(share > FLAG_SHARE, F.lit(False)).alias("flagged"),
        (F.col("_kept") / F.col("n_rows")).alias("kept_share"))


def approx_range_medians(readings_v4: DataFrame, ranges: DataFrame, cols=None) -> DataFrame:
    """Per filtered range with at least two complete rows and per tested column:
    the exact complete-row count and sketched median and MAD (rank error
    about 1e-5 of the rows), in fixed memory per range and column."""
    cols = list(cols or V4_FILTER_COLUMNS)
    r = ranges_of_kind(ranges, FILTERED_V4_LOADERS)
    rows, small = _range_rows(readings_v4, r, V4_HOURLY_SPECIES)
    stats = mad_stats(rows, {"f": cols}, exact=False, small=small)
    per_col = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_med_f_{c}").cast("double").alias("median"),
                                 F.col(f"_mad_f_{c}").cast("double").alias("mad")) for c in cols])
    return stats.filter(F.col("n_complete_f") >= 2).select(
        "range_id", F.col("n_complete_f").cast("bigint").alias("n"), F.inline(per_col)).select(
        "range_id", "column", "n", "median", "mad")
