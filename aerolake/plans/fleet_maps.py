"""What single readings and whole series show over the fleet: pollution by street, the average week, and sensors that fail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.time import LONDON, local_wall_clock

# Cells of the street map per degree: about 110 m from south to north and 70 m from west to east in London.
CELLS_PER_DEGREE = 1000


def street_pollution_map(predictions: DataFrame) -> DataFrame:
    """Mean value per small grid cell and species of single predictions (device, species, value, lat, long, fix).

    Readings count first within their device and cell, then each device once,
    so that a parked box weighs no more than a passing one.
    """
    kept = predictions.filter((F.col("fix") == 1) & F.col("lat").isNotNull() & F.col("long").isNotNull() & F.col("value").isNotNull())
    cells = [F.floor(F.col(c) * CELLS_PER_DEGREE).cast("int").alias(f"cell_{c}") for c in ("lat", "long")]
    per_device = kept.groupBy(*cells, "species", "device").agg(F.count(F.lit(1)).alias("_n"), F.avg("value").alias("_mean"))
    return per_device.groupBy("cell_lat", "cell_long", "species").agg(
        F.sum("_n").alias("n_readings"), F.count(F.lit(1)).alias("n_devices"), F.avg("_mean").alias("value"))


def typical_week(results: DataFrame, zone: str = LONDON) -> DataFrame:
    """The average week of every result series: values by weekday (1: Monday) and hour on the wall clock of ``zone``."""
    local = local_wall_clock(F.col("timestamp"), zone)
    return (results.filter(F.col("value").isNotNull() & ~F.isnan("value") & ~F.col("species").eqNullSafe("device_id"))
            .groupBy("experiment_id", "device_id", "species", (F.weekday(local) + 1).alias("weekday"), F.hour(local).alias("hour"))
            .agg(F.count("value").alias("n_values"), F.avg("value").alias("mean_value"), F.stddev_samp("value").alias("sd_value")))


def particle_sensor_check(readings_v4: DataFrame) -> DataFrame:
    """The two particle sensors of every box, compared by UTC day.

    A sensor works in a reading if its PM10 is above 0. ``ratio`` and
    ``correlation`` compare readings in which both work; ``dead_sensors`` lists
    those that work in none of the day's readings.
    """
    works = [F.coalesce((F.col(c) > 0) & ~F.isnan(c), F.lit(False)) for c in ("pm110a", "pm210a")]
    both = works[0] & works[1]
    one, two = (F.when(both, F.col(c)) for c in ("pm110a", "pm210a"))
    days = readings_v4.groupBy("id", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(works[0].cast("int")).alias("working_1"), F.avg(works[1].cast("int")).alias("working_2"),
        F.count_if(both).alias("n_both"), F.try_divide(F.sum(two), F.sum(one)).alias("ratio"),
        F.try_divide(F.covar_pop(one, two), F.stddev_pop(one) * F.stddev_pop(two)).alias("_corr"),  # corr() fails on a sensor that never varies
        ((F.min(one) < F.max(one)) & (F.min(two) < F.max(two))).alias("_varies"))
    dead = F.filter(F.array(*[F.when(F.col(f"working_{i}") == 0, F.lit(i)) for i in (1, 2)]), lambda i: i.isNotNull())
    return days.select("id", "day", "n_rows", "working_1", "working_2", "n_both", "ratio",
                       F.when(F.col("_varies"), F.col("_corr")).alias("correlation"), dead.alias("dead_sensors"))
