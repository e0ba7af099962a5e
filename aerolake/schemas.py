"""Column lists and schemas shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The six v3 channels that the hourly v3 series carry, in output order.
V3_HOURLY_SPECIES = ["temp", "humidity", "bat_v", "m_no2", "no2_w", "no2_a"]

# v4 electrode channels, in the box's order.
V4_ELECTRODES = ["afewrk1", "afeaux1", "afewrk2", "afeaux2", "afewrk3", "afeaux3",
                 "afept1k", "isbwrk", "isbaux", "mics1", "mics2"]

# The 12 channels of each v4 particle sensor, without the pm1/pm2 prefix.
PARTICLE_SUFFIXES = ["1c", "25c", "10c", "1a", "25a", "10a",
                     "par3", "par5", "par10", "par25", "tmp", "hum"]
V4_PARTICLES = [f"pm1{s}" for s in PARTICLE_SUFFIXES] + [f"pm2{s}" for s in PARTICLE_SUFFIXES]

# The 46 device columns of a v4 row, in the box's order.
V4_DEVICE_COLUMNS = (["ver", "rtys", "vol"] + V4_ELECTRODES
                     + ["time", "lat", "long", "alt", "fix", "speed", "head", "rpm"]
                     + V4_PARTICLES)
V4_INT_COLUMNS = {"ver", "rtys", "fix"}
V4_STRING_COLUMNS = {"time"}

# Every v4 column but ver, id, timestamp and time: the 44 hourly species.
V4_HOURLY_SPECIES = [c for c in V4_DEVICE_COLUMNS if c not in ("ver", "time")]

# Columns the outlier filter never tests (positions, motion, identity, supply).
OUTLIER_EXEMPT = {"time", "lat", "long", "latitude", "longitude", "fix", "speed", "alt",
                  "head", "rpm", "id", "ver", "index", "vol"}
V4_FILTER_COLUMNS = [c for c in V4_HOURLY_SPECIES if c not in OUTLIER_EXEMPT]

# Inputs of the NO2 and PM10 models of v4 boxes.
NO2_FILTER_COLUMNS = V4_ELECTRODES + ["pm1tmp", "pm2tmp", "pm1hum", "pm2hum"]
NO2_FEATURES = NO2_FILTER_COLUMNS + ["lag_afewrk3_1"]
PM10_FILTER_COLUMNS = ["pm110a", "pm210a", "pm1hum", "pm2hum"]
PM10_FEATURES = ["pm110a", "pm210a", "pm1hum", "pm2hum", "log_pm110a", "log_pm210a",
                 "lag_log_pm110a_1", "lag_log_pm110a_2", "lag_log_pm210a_1", "lag_log_pm210a_2"]

V3_COLUMNS = ["id", "timestamp", "altitude", "m_co", "m_no2", "co_a", "co_w", "pt", "gps_fix",
              "heading", "humidity", "latitude", "lonet_bat", "longitude", "no2_a", "no2_w",
              "pm1", "pm10", "pm2_5", "w_pm1", "w_pm10", "w_pm2_5", "sample_flow_rate",
              "sampling_period", "speed", "temp", "bat_v", "location_std", "date", "retries",
              "last_organicity_sync"]
V3_INT_COLUMNS = {"id", "gps_fix", "lonet_bat", "retries"}

V1_VALUE_COLUMNS = ["altitude", "co", "co_aux", "co_working", "gas_temp", "gps_fix", "heading",
                    "humidity", "latitude", "lonet_bat", "longitude", "no2", "no2_aux",
                    "no2_working", "pm1", "pm10", "pm2_5", "w_pm1", "w_pm10", "w_pm2_5",
                    "sample_flow_rate", "sampling_period", "speed", "temp", "date", "retries"]
V1_INT_COLUMNS = {"id", "gps_fix", "lonet_bat", "retries"}

RESULT_COLUMNS = ["timestamp", "latitude", "longitude", "species", "value", "device_id", "unit"]
RESULT_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("species", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("unit", T.StringType()),
])
RANGE_RESULT_COLUMNS = ["range_id"] + RESULT_COLUMNS


def v4_schema() -> T.StructType:
    fields = [T.StructField("id", T.IntegerType(), False),
              T.StructField("timestamp", T.TimestampType(), False)]
    for c in V4_DEVICE_COLUMNS:
        if c in V4_INT_COLUMNS:
            t = T.IntegerType()
        elif c in V4_STRING_COLUMNS:
            t = T.StringType()
        else:
            t = T.DoubleType()
        fields.append(T.StructField(c, t))
    return T.StructType(fields)
