"""Applying stored calibration models.

A model row holds feature names, coefficients (same length), an intercept
and whether it predicts the log of the value. Scoring is
``intercept + sum(coefficient * feature)``, exponentiated for log targets;
any missing feature gives a null prediction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions.columns import q


def distinct_models(calib_models: DataFrame) -> DataFrame:
    """One model per (model_set, device_id, species); stored copies collapse."""
    return calib_models.dropDuplicates(["model_set", "device_id", "species"])


def linear_score(features: Column, coefficients: Column, intercept: Column, feature_cols,
                 prefix: str = "") -> Column:
    """intercept + sum of coefficient x the named feature, null if any is null
    or not among ``feature_cols`` (read from columns ``prefix + name``)."""
    names = F.array(*[F.lit(c) for c in feature_cols])
    row = F.array(*[F.expr(f"CAST({q(prefix + c)} AS DOUBLE)") for c in feature_cols])

    def score(values: Column) -> Column:
        terms = F.zip_with(features, coefficients, lambda f, c: c * F.get(values, (F.array_position(names, f) - 1).cast("int")))
        return F.aggregate(terms, intercept.cast("double"), lambda acc, t: acc + t)

    # As the argument of a function, the row's values are gathered once, not once per feature.
    return F.get(F.transform(F.array(row), score), F.lit(0))


def model_weights(features: Column, coefficients: Column, feature_cols) -> Column:
    """A model's coefficients as an array with one entry per column of ``feature_cols``, null for those it doesn't
    name; null as a whole where the model can't be scored: it names another feature, or lacks a coefficient."""
    names = F.array(*[F.lit(c) for c in feature_cols])
    terms = F.arrays_zip(features.alias("name"), coefficients.alias("weight"))
    usable = F.forall(terms, lambda t: F.coalesce(F.array_contains(names, t["name"]), F.lit(False)) & t["weight"].isNotNull())
    return F.when(usable, F.transform(names, lambda c: F.aggregate(
        F.filter(terms, lambda t: t["name"] == c), F.lit(None).cast("double"),
        lambda total, t: F.coalesce(total + t["weight"], t["weight"]))))


def weighted_value(weights: str, intercept: str, log_target: str, feature_cols) -> Column:
    """:func:`model_value` from the named column of :func:`model_weights`. Weights found once per model leave
    a sum over plain columns for each row, which Spark compiles."""
    terms = [f"IF({q(weights)}[{i}] IS NULL, 0D, {q(weights)}[{i}] * {q(c)})" for i, c in enumerate(feature_cols)]
    score = F.expr(f"IF({q(weights)} IS NULL, NULL, {' + '.join([q(intercept), *terms])})")
    return F.when(F.col(log_target), F.exp(score)).otherwise(score)


def model_value(features: Column, coefficients: Column, intercept: Column, log_target: Column,
                feature_cols, prefix: str = "") -> Column:
    lin = linear_score(features, coefficients, intercept, feature_cols, prefix)
    return F.when(log_target, F.exp(lin)).otherwise(lin)


def models_for_ranges(ranges: DataFrame, models: DataFrame, set_col: str, species: str,
                      prefix: str) -> DataFrame:
    """Per range, the model named by ``set_col`` for its device and ``species``:
    columns ``{prefix}_features``, ``_coefficients``, ``_intercept``, ``_log``."""
    m = models.filter(F.col("species") == species).select(
        F.col("model_set").alias("_mset"), F.col("device_id").alias("_mdev"),
        F.col("features").alias(f"{prefix}_features"),
        F.col("coefficients").alias(f"{prefix}_coefficients"),
        F.col("intercept").alias(f"{prefix}_intercept"),
        F.col("log_target").alias(f"{prefix}_log"))
    r = ranges.select("range_id", "device_id", set_col)
    return (r.join(m, (r[set_col] == m["_mset"]) & (r["device_id"] == m["_mdev"]), "left")
             .drop("_mset", "_mdev", set_col, "device_id"))
