"""Weather jobs: wide and hourly wind views of the observation star, nearby
sites, and wind and pollution roses.

Roses are grouped counts and means over binned speed and direction, left
joined from the full grid of cells so empty cells appear; the grid is a
small constant exploded per group, never a join of data with data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.columns import haversine_m
from aerolake.operators.joins import bounded_broadcast

# Compass labels of wind direction, in order; label k means 22.5 * k degrees.
COMPASS_16 = ["N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE",
              "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW"]
# Wind speeds are reported in mph and multiplied by this factor (the true
# mph-to-knots factor would be 0.868976).
SPEED_FACTOR = 1.15
WIND_SPEED_FIELD = "Wind Speed"
WIND_DIRECTION_FIELD = "Wind Direction"
DEFAULT_WIDE_FIELDS = ["Wind Direction", "Wind Speed", "Air Temperature", "Relative Humidity", "Pressure"]
# Default search centre (a point in south London) and radius.
DEFAULT_CENTRES = [(51.3763008, -0.0987762)]
DEFAULT_RADIUS_M = 40_000.0
EARTH_RADIUS_M = 6_371_000.0
ROSE_LOOKBACK_DAYS = 7


def field_column(label: str) -> str:
    return label.lower().replace(" ", "_")


def weather_wide(long_rows: DataFrame, fields=None) -> DataFrame:
    """One row per (site, time) with one text column per chosen field.
    A pivot over an explicit field list, so the columns never depend on data."""
    fields = list(fields or DEFAULT_WIDE_FIELDS)
    wide = long_rows.groupBy("site_id", "start_time").pivot("field", fields).agg(F.first("value"))
    return wide.select("site_id", "start_time", *[F.col(f"`{f}`").alias(field_column(f)) for f in fields])


def decode_wind(long_rows: DataFrame) -> DataFrame:
    """Per (site, time) with any observation: speed as a number times the
    factor, and direction in degrees from the compass label (others null)."""
    compass = F.create_map(*[x for i, lab in enumerate(COMPASS_16) for x in (F.lit(lab), F.lit(22.5 * i))])
    grouped = long_rows.groupBy("site_id", "start_time").agg(
        F.first(F.when(F.col("field") == WIND_SPEED_FIELD, F.col("value")), ignorenulls=True).alias("_s"),
        F.first(F.when(F.col("field") == WIND_DIRECTION_FIELD, F.col("value")), ignorenulls=True).alias("_d"))
    return grouped.select("site_id", F.col("start_time").alias("timestamp"),
                          (F.col("_s").try_cast("double") * F.lit(SPEED_FACTOR)).alias("wind_speed"),
                          F.try_element_at(compass, F.col("_d")).alias("wind_dir"))


def forward_fill_hourly(wind: DataFrame) -> DataFrame:
    """Every whole hour between a site's first and last row; a missing hour
    repeats the latest earlier row (``filled`` true). Each row spawns the
    hours up to the next row, so the work follows the gaps' length; a site's
    rows are hourly and few, so ordering them per site is cheap."""
    w = Window.partitionBy("site_id").orderBy("timestamp")
    one_hour = F.make_dt_interval(F.lit(0), F.lit(1))
    nxt = F.lead("timestamp").over(w)
    staged = wind.select("*", nxt.alias("_next"))
    gap_hours = F.when(F.col("_next") > F.col("timestamp") + one_hour,
                       F.sequence(F.col("timestamp") + one_hour, F.col("_next") - one_hour, one_hour)) \
        .otherwise(F.array().cast("array<timestamp>"))
    filled = staged.select("site_id", "wind_speed", "wind_dir", F.explode(gap_hours).alias("timestamp"))
    return (staged.select("site_id", "timestamp", "wind_speed", "wind_dir", F.lit(False).alias("filled"))
            .unionByName(filled.select("site_id", "timestamp", "wind_speed", "wind_dir",
                                       F.lit(True).alias("filled"))))


def weather_hourly_wind(long_rows: DataFrame) -> DataFrame:
    return forward_fill_hourly(decode_wind(long_rows))


def weather_sites_with_data(weather_sites: DataFrame, observations: DataFrame) -> DataFrame:
    """Sites with at least one observation row (a semi join)."""
    return weather_sites.join(observations.select("site_id"), "site_id", "left_semi").select(
        "site_id", "mode", "name", "latitude", "longitude")


def sites_within_radius(weather_sites: DataFrame, centres: DataFrame, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """(site, centre) pairs closer than ``radius_m`` on a sphere.

    ``centres`` has centre_latitude and centre_longitude. A latitude band
    (the radius in degrees) prunes pairs before the exact haversine test.
    """
    band = radius_m / EARTH_RADIUS_M * 180.0 / 3.141592653589793
    s = weather_sites.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "site_id", "name", "latitude", "longitude")
    c = centres.select("centre_latitude", "centre_longitude")
    cond = (F.abs(s["latitude"] - c["centre_latitude"]) <= F.lit(band + 1e-9))
    pairs = s.join(bounded_broadcast(c), cond, "inner")
    d = haversine_m(F.col("latitude"), F.col("longitude"), F.col("centre_latitude"), F.col("centre_longitude"),
                    EARTH_RADIUS_M)
    return pairs.select("site_id", "name", "centre_latitude", "centre_longitude", d.alias("distance_m")).filter(
        F.col("distance_m") < F.lit(radius_m))


def direction_bin(d: Column, sector: float) -> Column:
    """Left edge of the direction sector: directions wrap to [-h, 360 - h), h = sector / 2."""
    h = sector / 2.0
    wrapped = F.pmod(d + F.lit(h), F.lit(360.0)) - F.lit(h)
    return F.lit(-h) + F.lit(sector) * F.floor((wrapped + F.lit(h)) / F.lit(sector))


def _grid(speed_bins, dir_bins) -> Column:
    return F.inline(F.array(*[F.struct(F.lit(float(s)).alias("_sb"), F.lit(float(d)).alias("_db"))
                              for s in speed_bins for d in dir_bins]))


WIND_ROSE_SECTOR = 15.0
WIND_ROSE_SPEEDS = list(range(0, 19))


def wind_rose(hourly_wind: DataFrame) -> DataFrame:
    """Observation counts per site on 19 one-unit speed bins x 24 sectors of
    15°, from observed (not filled) rows; every cell appears."""
    rows = hourly_wind.filter(~F.col("filled"))
    s = F.col("wind_speed")
    binned = rows.filter(s.isNotNull() & (s >= 0) & (s < len(WIND_ROSE_SPEEDS)) & F.col("wind_dir").isNotNull()) \
        .select("site_id", F.floor(s).cast("double").alias("_sb"),
                direction_bin(F.col("wind_dir"), WIND_ROSE_SECTOR).alias("_db"))
    counts = binned.groupBy("site_id", "_sb", "_db").agg(F.count(F.lit(1)).alias("n"))
    dir_bins = [-WIND_ROSE_SECTOR / 2 + WIND_ROSE_SECTOR * k for k in range(24)]
    grid = rows.select("site_id").distinct().select("site_id", _grid(WIND_ROSE_SPEEDS, dir_bins))
    return grid.join(counts, ["site_id", "_sb", "_db"], "left").select(
        "site_id", F.col("_sb").alias("speed_bin"), F.col("_db").alias("dir_bin"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def join_weather_pollution(results: DataFrame, wind: DataFrame, at, site_id: int,
                           lookback_days: int = ROSE_LOOKBACK_DAYS) -> DataFrame:
    """Result rows of the week before ``at`` beside the site's wind of that hour.

    Both sides are cut to [at - lookback, at) first; the weather is then
    filled forward hourly inside the window only, up to its last row, and
    joined on the hour.
    """
    at_ts = F.lit(at).cast("timestamp")
    start = at_ts - F.make_dt_interval(F.lit(lookback_days))
    in_window = (F.col("timestamp") >= start) & (F.col("timestamp") < at_ts)
    w = forward_fill_hourly(wind.filter((F.col("site_id") == site_id) & in_window)).select(
        "timestamp", "wind_speed", "wind_dir")
    return results.filter(in_window).join(w, "timestamp")


POLLUTION_ROSE_SECTOR = 22.5
POLLUTION_ROSE_SPEEDS = [0, 4, 8, 12]
POLLUTION_ROSE_TOP = 16


def pollution_rose(joined: DataFrame) -> DataFrame:
    """Per (experiment, species) with joined rows: sample count and mean value
    in each of 4 speed bins x 16 sectors; null values count as samples."""
    keys = ["experiment_id", "species"]
    s = F.col("wind_speed")
    sb = F.lit(4.0) * F.floor(s / F.lit(4.0))
    binned = joined.filter(s.isNotNull() & (s >= 0) & (s < POLLUTION_ROSE_TOP) & F.col("wind_dir").isNotNull()) \
        .select(*keys, "value", sb.alias("_sb"), direction_bin(F.col("wind_dir"), POLLUTION_ROSE_SECTOR).alias("_db"))
    cells = binned.groupBy(*keys, "_sb", "_db").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean_value"))
    dir_bins = [-POLLUTION_ROSE_SECTOR / 2 + POLLUTION_ROSE_SECTOR * k for k in range(16)]
    grid = joined.select(*keys).distinct().select(*keys, _grid(POLLUTION_ROSE_SPEEDS, dir_bins))
    return grid.join(cells, keys + ["_sb", "_db"], "left").select(
        *keys, F.col("_sb").alias("speed_bin"), F.col("_db").alias("dir_bin"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean_value")


CALM_BAND = -1.0
CALM_SECTOR = 15.0
# Right-closed speed bands (0,5], (5,10], ... (25,30] by left edge, then above 30.
CALM_SPEED_BANDS = [0, 5, 10, 15, 20, 25, 30]


def rose_with_calm(joined: DataFrame) -> DataFrame:
    """Pollution rose as percentages with a calm band (speed 0, spread evenly
    over the 24 sectors); empty cells have percent 0 and mean 0."""
    keys = ["experiment_id", "species"]
    rows = joined.filter(F.col("wind_speed").isNotNull() & F.col("wind_dir").isNotNull())
    totals = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_total"))
    s = F.col("wind_speed")
    band = (F.when(s == 0, F.lit(CALM_BAND)).when(s > 30, F.lit(30.0))
            .when(s > 0, F.lit(5.0) * (F.ceil(s / F.lit(5.0)) - 1)))
    binned = rows.select(*keys, "value", band.alias("_band"),
                         direction_bin(F.col("wind_dir"), CALM_SECTOR).alias("_db")).filter(F.col("_band").isNotNull())
    calm = binned.filter(F.col("_band") == CALM_BAND).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_calm_n"), F.avg("value").alias("_calm_mean"))
    cells = binned.filter(F.col("_band") != CALM_BAND).groupBy(*keys, "_band", "_db").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("value").alias("_mean"))
    dir_bins = [-CALM_SECTOR / 2 + CALM_SECTOR * k for k in range(24)]
    grid = totals.select(*keys, "_total", _grid([CALM_BAND] + CALM_SPEED_BANDS, dir_bins))
    grid = grid.withColumnRenamed("_sb", "_band")
    j = grid.join(cells, keys + ["_band", "_db"], "left").join(calm, keys, "left")
    is_calm = F.col("_band") == CALM_BAND
    pct = F.when(is_calm, F.coalesce(F.col("_calm_n"), F.lit(0)) * 100.0 / F.col("_total") / 24.0) \
        .otherwise(F.coalesce(F.col("_n"), F.lit(0)) * 100.0 / F.col("_total"))
    mean = F.when(is_calm, F.when(F.coalesce(F.col("_calm_n"), F.lit(0)) > 0, F.col("_calm_mean")).otherwise(0.0)) \
        .otherwise(F.when(F.coalesce(F.col("_n"), F.lit(0)) > 0, F.col("_mean")).otherwise(0.0))
    return j.select(*keys, F.col("_band").alias("speed_band"), F.col("_db").alias("dir_bin"),
                    pct.alias("percent"), mean.alias("mean_value"))
