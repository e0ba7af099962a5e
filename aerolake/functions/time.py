"""Wall-clock conversions between UTC instants and a named zone.

Sessions run in UTC, so a ``timestamp`` column holds UTC instants and a
``timestamp_ntz`` column holds wall-clock times.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LONDON = "Europe/London"
MICROS_PER_HOUR = 3_600_000_000


def local_wall_clock(ts: Column, zone: str = LONDON) -> Column:
    """The wall-clock time (``timestamp_ntz``) of a UTC instant in ``zone``.
    When clocks go back, two instants share one label."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts.cast("timestamp_ntz"))


def round_half_even_hour(local: Column) -> Column:
    """Nearest whole hour of a wall-clock time, exact halves to the even hour,
    in integer microseconds."""
    m = F.unix_micros(local.cast("timestamp"))
    q = F.floor(m / F.lit(MICROS_PER_HOUR))
    r = m - q * F.lit(MICROS_PER_HOUR)
    half = MICROS_PER_HOUR // 2
    up = (r > half) | ((r == half) & (F.pmod(q, F.lit(2)) == 1))
    hour = F.when(up, q + 1).otherwise(q)
    return F.timestamp_micros(hour * F.lit(MICROS_PER_HOUR)).cast("timestamp_ntz")


def wall_clock_to_instant(local_hour: Column, input_local: Column, zone: str = LONDON) -> Column:
    """The UTC instant of a whole wall-clock hour in ``zone``.

    A repeated hour (clocks going back) takes its first occurrence. A hour
    that does not exist (clocks going forward) moves to the neighbouring hour
    on the side of ``input_local``.
    """
    def to_utc(h: Column) -> Column:
        return F.to_utc_timestamp(h.cast("timestamp"), zone)

    one_hour = F.make_dt_interval(F.lit(0), F.lit(1))
    direct = to_utc(local_hour)
    exists = local_wall_clock(direct, zone) == local_hour
    neighbour = F.when(input_local < local_hour, local_hour - one_hour).otherwise(local_hour + one_hour)
    return F.when(exists, direct).otherwise(to_utc(neighbour))
