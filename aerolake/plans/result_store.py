"""Stored results of ranges, replaced one range at a time.

Results lie in ``{store}/results``, one folder for each range. Writing a range
again replaces what its folder held and leaves the other folders alone. Every
written range also gets a row without time, so that a range whose result has
become empty, or that no longer exists, is replaced like any other; readers
skip these rows.

``{store}/manifests`` holds what each refresh left behind, one folder for each
refresh. A manifest is written last: where a refresh breaks off, the older
manifest still holds, and the next refresh does the same ranges again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.functions.columns import sorted_distinct
from aerolake.operators.joins import bounded_broadcast
from aerolake.plans.experiments import FleetTables, concrete_results
from aerolake.schemas import RANGE_RESULT_COLUMNS, RESULT_SCHEMA
from aerolake.session import checkpoints_ready
from aerolake.sources.ranges import (CALIBRATED_V4_LOADERS, DEMO_LOADERS, FILTERED_V4_LOADERS, HOURLY_V3_LOADERS,
                                     HOURLY_V4_LOADERS, PRECOMPUTED_LOADER, PROXY_LOADER, STATION_LOADERS, STATUS_V4_LOADERS)

STORED_SCHEMA = T.StructType([*RESULT_SCHEMA.fields, T.StructField("range_id", T.LongType())])


def replace_results(store: str, rows: DataFrame, replaced: DataFrame) -> None:
    """Replace the stored result of every range in ``replaced`` (range_id) by its ``rows``, which may be none.

    Rows are dealt out by range, and large ranges again in parts, so that no range needs one task or many small files.
    """
    blank = replaced.select(F.col("range_id").cast("bigint").alias("range_id")).distinct().select(
        "range_id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in RESULT_SCHEMA.fields])
    stored = rows.select(*RANGE_RESULT_COLUMNS).unionByName(blank).hint("rebalance", "range_id")
    stored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("range_id").parquet(f"{store}/results")


def read_results(spark: SparkSession, store: str) -> DataFrame:
    """Every stored result row: range_id and the result form."""
    return (spark.read.schema(STORED_SCHEMA).parquet(f"{store}/results").filter(F.col("timestamp").isNotNull())
            .select(*RANGE_RESULT_COLUMNS))


def write_manifest(store: str, manifest: DataFrame, now) -> DataFrame:
    """Add the manifest of the refresh made at ``now`` and return it as stored."""
    spark, refresh = manifest.sparkSession, _refresh_name(manifest.sparkSession, now)
    manifest.write.parquet(f"{store}/manifests/refresh={refresh}")
    return spark.read.schema(manifest.schema).parquet(f"{store}/manifests/refresh={refresh}")


def _refresh_name(spark: SparkSession, now) -> str:
    """The moment of a refresh and a random part, so that names sort by time."""
    moment = F.date_format(F.lit(now).cast("timestamp"), "yyyyMMdd'T'HHmmssSSSSSS")
    return spark.range(1).select(F.concat_ws("-", moment, F.date_format(F.current_timestamp(), "yyyyMMdd'T'HHmmssSSSSSS"),
                                             F.substring(F.uuid(), 1, 8))).first()[0]


def read_manifest(spark: SparkSession, store: str) -> DataFrame:
    """The manifest of the latest refresh."""
    every = spark.read.parquet(f"{store}/manifests")
    latest = every.agg(F.max("refresh")).first()[0]
    return every.filter(F.col("refresh") == latest).drop("refresh")


def refresh_precomputed_results(tables: FleetTables, ranges: DataFrame, now, store: str) -> DataFrame:
    """Store the current result of every Precomputed range in place of its earlier one.

    Returns the manifest: range_id, n_rows, device_ids, species (sorted, without nulls) and updated_at, with
    n_rows 0 and empty lists for ranges without rows.
    """
    spark = ranges.sparkSession
    stored = ranges.filter(F.col("loader") == PRECOMPUTED_LOADER)
    replace_results(store, concrete_results(tables, stored), stored)
    found = read_results(spark, store).groupBy("range_id").agg(
        F.count(F.lit(1)).alias("n_rows"), sorted_distinct(F.col("device_id")).alias("device_ids"), sorted_distinct(F.col("species")).alias("species"))
    none = F.array().cast("array<string>")
    manifest = stored.select("range_id").distinct().join(found, "range_id", "left").select(
        "range_id", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), F.coalesce("device_ids", none).alias("device_ids"),
        F.coalesce("species", none).alias("species"), F.lit(now).cast("timestamp").alias("updated_at"))
    return write_manifest(store, manifest, now)


def source_rows(tables: FleetTables, ranges: DataFrame) -> DataFrame:
    """range_id and source_rows: how many rows are stored of the device or site that each range without
    Proxy reads, repeats included and bounds ignored; for status ranges, the rows of all v4 devices."""
    def count_by(table: DataFrame, key: str, loaders: tuple[str, ...]) -> DataFrame:
        return table.groupBy(F.col(key).cast("string").alias("_source")).agg(F.count(F.lit(1)).alias("source_rows")).select(
            F.explode(F.array(*map(F.lit, loaders))).alias("kind"), "_source", "source_rows")

    v4_series = HOURLY_V4_LOADERS + FILTERED_V4_LOADERS + CALIBRATED_V4_LOADERS
    v4 = tables.readings_v4.groupBy("id").agg(F.count(F.lit(1)).alias("source_rows"))
    counts = (count_by(tables.readings_v3, "id", HOURLY_V3_LOADERS + DEMO_LOADERS)
              .unionByName(v4.select(F.explode(F.array(*map(F.lit, v4_series))).alias("kind"), F.col("id").cast("string").alias("_source"), "source_rows"))
              .unionByName(v4.agg(F.sum("source_rows").alias("source_rows")).select(F.lit(STATUS_V4_LOADERS[0]).alias("kind"), F.lit("").alias("_source"), "source_rows"))
              .unionByName(count_by(tables.station_readings, "site_code", STATION_LOADERS)))
    kind = F.col("kind")
    source = F.when(kind.isin(*STATION_LOADERS), F.col("site_code")).when(kind.isin(*STATUS_V4_LOADERS), "").otherwise(F.col("device_id").cast("string"))
    return (ranges.filter(F.col("loader") != PROXY_LOADER).select("range_id", "kind", source.alias("_source"))
            .join(counts, ["kind", "_source"], "left").select("range_id", F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows")))


def refresh_changed_results(tables: FleetTables, ranges: DataFrame, manifest: DataFrame, now, store: str) -> DataFrame:
    """Compute and store anew only the ranges whose device or site has another number of rows than at the last refresh.

    ``manifest`` (range_id, source_rows, updated_at) says what the last refresh
    had read. Ranges that it lacks are new. The results of ranges that no
    longer exist are emptied; those of all others are neither read nor
    computed. Returns the new manifest: range_id, source_rows, refreshed,
    n_rows (null where not refreshed) and updated_at.
    """
    spark = ranges.sparkSession
    checkpoints_ready(spark)
    before = manifest.select("range_id", F.col("source_rows").alias("_rows"), F.col("updated_at").alias("_at"))
    judged = source_rows(tables, ranges).join(before, "range_id", "left").select(
        "*", (~F.col("source_rows").eqNullSafe(F.col("_rows"))).alias("refreshed")).checkpoint()
    changed = ranges.join(judged.filter("refreshed").select("range_id"), "range_id", "left_semi")
    gone = before.join(judged, "range_id", "left_anti").select("range_id")
    replaced = judged.filter("refreshed").select("range_id").unionByName(gone)
    if not replaced.isEmpty():
        replace_results(store, concrete_results(tables, changed), replaced)
        # A broadcast list of ranges lets the scan skip the folders of all others.
        counts = read_results(spark, store).join(bounded_broadcast(replaced), "range_id", "left_semi").groupBy("range_id").agg(
            F.count(F.lit(1)).alias("n_rows"))
    else:
        counts = judged.select("range_id", F.lit(0).cast("bigint").alias("n_rows")).limit(0)
    new = F.col("refreshed")
    return write_manifest(store, judged.join(counts, "range_id", "left").select(
        "range_id", "source_rows", "refreshed", F.when(new, F.coalesce("n_rows", F.lit(0))).alias("n_rows"),
        F.when(new, F.lit(now).cast("timestamp")).otherwise(F.col("_at")).alias("updated_at")), now)


def refresh_all_results(tables: FleetTables, ranges: DataFrame, now, store: str) -> DataFrame:
    """Compute and store the results of all ranges anew; returns the new manifest, as :func:`refresh_changed_results` does."""
    nothing = ranges.sparkSession.createDataFrame([], "range_id bigint, source_rows bigint, updated_at timestamp")
    return refresh_changed_results(tables, ranges, nothing, now, store)
