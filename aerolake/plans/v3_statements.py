"""DuckDB statement of the trailing one-hour NO₂ mean, composed from the
linear calibration statement beside it; used only to test the job."""

from __future__ import annotations

from importlib import resources

_CALIBRATED = resources.files("aerolake.plans").joinpath("calibrate_linear_v3.sql").read_text(encoding="utf-8")

# Linear NO₂ of each distinct v3 row with the device's mean non-null NO₂ over (t - 1 hour, t].
ROLLING_MEAN_NO2_SQL = f"""WITH c AS (
{_CALIBRATED}
)
SELECT id, timestamp, no2,
       avg(no2) OVER (PARTITION BY id ORDER BY timestamp
                      RANGE BETWEEN INTERVAL 3599999999 MICROSECONDS PRECEDING AND CURRENT ROW) AS no2_mean_1h
FROM c"""
