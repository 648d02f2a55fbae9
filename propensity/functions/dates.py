"""Registry date handling: '/Date(<ms>)/' values, calendar parts and bins.

All results are zone-less (TIMESTAMP_NTZ) values read in UTC, so they do not
shift with ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest millisecond value accepted; beyond it the instant is out of range
# for nanosecond timestamps and the value is treated as malformed.
MAX_EPOCH_MS = 9223372036854

# '/Date(' + ASCII digits + ')/' anywhere in the text; a sign or an offset
# inside the parentheses does not match.
DOTNET_DATE = r"/Date\(([0-9]+)\)/"


# Lenient form: an optional sign and an optional '+hhmm' / '-hhmm' offset,
# which (as in the serialiser that writes them) does not move the instant.
DOTNET_DATE_LENIENT = r"/Date\((-?[0-9]+)(?:[+-][0-9]{4})?\)/"


def dotnet_millis(raw: Column | str, lenient: bool = False) -> Column:
    """Milliseconds since the epoch held in a '/Date(<ms>)/' value, else null.

    By default only unsigned digits parse, so births before 1970 and values
    with an offset give null; ``lenient=True`` accepts both."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    digits = F.regexp_extract(raw, DOTNET_DATE_LENIENT if lenient else DOTNET_DATE, 1)
    ms = F.when(digits != "", digits).try_cast("bigint")
    return F.when(F.abs(ms) <= MAX_EPOCH_MS, ms) if lenient else F.when(ms <= MAX_EPOCH_MS, ms)


def dotnet_timestamp(raw: Column | str, lenient: bool = False) -> Column:
    """Parse '/Date(<ms>)/' into a zone-less UTC timestamp; malformed -> null."""
    ms = dotnet_millis(raw, lenient)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MILLISECOND", ms, epoch)


def calendar_parts(ts: Column | str, prefix: str = "reg_") -> dict[str, Column]:
    """Month, weekday (Monday = 0), day of month and hour of a zone-less timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return {
        f"{prefix}month": F.month(ts),
        f"{prefix}weekday": F.weekday(ts),
        f"{prefix}day": F.dayofmonth(ts),
        f"{prefix}hour": F.hour(ts),
    }


def right_closed_bins(value: Column, edges: list[float], labels: list[str]) -> Column:
    """Label of the bin (edges[i], edges[i+1]] holding ``value``; outside -> null.

    The lowest edge is excluded, matching a right-closed histogram cut.
    """
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (value > lo) & (value <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


# Periods of the registration day: hours (0,6], (6,12], (12,18], (18,24].
DAY_PERIOD_EDGES = [0, 6, 12, 18, 24]
DAY_PERIOD_LABELS = ["madrugada", "manha", "tarde", "noite"]
DAY_PERIOD_FILL = 12

# Age bands: ages (0,30], (30,40], (40,50], (50,60], (60,100].
AGE_BAND_EDGES = [0, 30, 40, 50, 60, 100]
AGE_BAND_LABELS = ["<30", "30-40", "40-50", "50-60", "60+"]
AGE_BAND_FILL = 40

REFERENCE_YEAR = 2025


def day_period(hour: Column | str) -> Column:
    """Period of the day of an hour; a missing hour counts as noon, hour 0 has none."""
    hour = F.col(hour) if isinstance(hour, str) else hour
    return right_closed_bins(F.coalesce(hour, F.lit(DAY_PERIOD_FILL)), DAY_PERIOD_EDGES, DAY_PERIOD_LABELS)


def age_years(born: Column | str, reference_year: int = REFERENCE_YEAR) -> Column:
    """Age as the reference year minus the birth year (month and day ignored)."""
    born = F.col(born) if isinstance(born, str) else born
    return (F.lit(reference_year) - F.year(born)).cast("int")


def age_band(age: Column | str) -> Column:
    """Age band; a missing age counts as 40, ages <= 0 or > 100 have none."""
    age = F.col(age) if isinstance(age, str) else age
    return right_closed_bins(F.coalesce(age, F.lit(AGE_BAND_FILL)), AGE_BAND_EDGES, AGE_BAND_LABELS)


def utc_date(ts: Column | str) -> Column:
    """Calendar date in UTC of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
