"""Calendar arithmetic as Spark column expressions.

Times in gridded files are numbers in a unit since an origin, e.g. ``days since
1800-1-1 00:00:0.0``, counted in the file's calendar.  Three calendar families are
supported:

* ``gregorian`` - ``standard``, ``gregorian`` and ``proleptic_gregorian``, all taken as
  the proleptic Gregorian calendar;
* ``365`` - ``noleap`` and ``365_day``: every year has 365 days;
* ``360`` - ``360_day``: twelve months of 30 days.

Decoding works on a day number plus microseconds of the day, so offsets far from the
origin keep microsecond precision.  All work stays in JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Calendar names of each family, as written in file metadata.
GREGORIAN_NAMES = ("standard", "gregorian", "proleptic_gregorian")
DAYS365_NAMES = ("noleap", "365_day")
DAYS360_NAMES = ("360_day",)

# Seconds per time unit, by the unit names accepted in time_units strings.
UNIT_SECONDS = {
    "seconds": 1, "second": 1, "secs": 1, "sec": 1, "s": 1,
    "minutes": 60, "minute": 60, "mins": 60, "min": 60,
    "hours": 3600, "hour": 3600, "hrs": 3600, "hr": 3600, "h": 3600,
    "days": 86400, "day": 86400, "d": 86400,
}

# Day of the year (0-based) on which each month starts in a 365-day year.
MONTH_START_365 = [0, 31, 59, 90, 120, 151, 181, 212, 243, 273, 304, 334]

US_PER_DAY = 86_400_000_000

UNITS_PATTERN = (
    r"^\s*([A-Za-z]+)\s+since\s+(-?\d+)-(\d+)-(\d+)"
    r"(?:[ T]+(\d+):(\d+)(?::(\d+(?:\.\d*)?))?)?"
)


def calendar_family(calendar: Column) -> Column:
    """``'gregorian'``, ``'365'``, ``'360'`` or NULL for an unsupported calendar."""
    cal = F.lower(F.trim(calendar))
    return (
        F.when(cal.isin(*GREGORIAN_NAMES), F.lit("gregorian"))
        .when(cal.isin(*DAYS365_NAMES), F.lit("365"))
        .when(cal.isin(*DAYS360_NAMES), F.lit("360"))
    )


def _unit_seconds(unit: Column) -> Column:
    u = F.lower(unit)
    expr = None
    for name, secs in UNIT_SECONDS.items():
        expr = (F.when(u == name, F.lit(secs)) if expr is None else expr.when(u == name, F.lit(secs)))
    return expr


def _month_start_365(month: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in MONTH_START_365]), month.cast("int"))


def day_number(family: Column, year: Column, month: Column, day: Column) -> Column:
    """Absolute day number of a calendar date.

    Gregorian dates count days since 1970-01-01; model calendars count from year 0.
    Only differences and the inverse in :func:`decode_offset` rely on it.
    """
    y = year.cast("long")
    return (
        F.when(family == "gregorian", F.unix_date(F.make_date(year, month, F.lit(1))).cast("long") + day.cast("long") - 1)
        .when(family == "365", y * 365 + _month_start_365(month) + day.cast("long") - 1)
        .when(family == "360", y * 360 + (month.cast("long") - 1) * 30 + day.cast("long") - 1)
    )


def parse_time_units(time_units: Column, calendar: Column) -> Column:
    """Parse ``'<unit> since <Y-M-D>[ <h:m:s>]'`` into a struct used by :func:`decode_offset`.

    Fields: ``family``, ``unit_seconds``, ``origin_day`` (day number) and
    ``origin_us`` (microseconds after midnight of the origin).
    """
    fam = calendar_family(calendar)

    def g(i: int) -> Column:
        return F.regexp_extract(time_units, UNITS_PATTERN, i)

    unit_s = _unit_seconds(g(1))
    year, month, day = g(2).cast("int"), g(3).cast("int"), g(4).cast("int")
    hh = F.coalesce(F.nullif(g(5), F.lit("")).cast("long"), F.lit(0))
    mm = F.coalesce(F.nullif(g(6), F.lit("")).cast("long"), F.lit(0))
    ss = F.coalesce(F.nullif(g(7), F.lit("")).cast("double"), F.lit(0.0))
    origin_us = hh * 3_600_000_000 + mm * 60_000_000 + F.round(ss * 1_000_000).cast("long")
    matched = F.regexp_extract(time_units, UNITS_PATTERN, 0) != ""
    origin_day = F.when(matched & (month.between(1, 12)) & (day.between(1, 31)), day_number(fam, year, month, day))
    return F.struct(
        fam.alias("family"),
        unit_s.cast("long").alias("unit_seconds"),
        origin_day.alias("origin_day"),
        origin_us.alias("origin_us"),
    )


def with_decoded_time(df: DataFrame, offset: str = "time_offset", units: str = "units",
                      gate: Column | None = None) -> DataFrame:
    """Add ``cal_year, cal_month, cal_day, cal_second, time`` decoded from ``offset``.

    ``units`` names the struct column of :func:`parse_time_units`.  ``time`` is the same
    instant as a ``TIMESTAMP_NTZ`` and NULL when the calendar date does not exist in the
    Gregorian calendar (30 February on a 360-day calendar) or lies outside years 1 to
    9999.  Fractions are kept to the microsecond.  Rows where ``gate`` is false get NULL.
    The work is done in a few projection stages that refer to named intermediate
    columns, which keeps the expressions (and the generated code) small.
    """
    cols = df.columns
    u = F.col(units)
    off = F.col(offset)
    per_day = F.lit(86400) / u["unit_seconds"]
    s1 = df.select("*", F.floor(off / per_day).alias("_wd"))
    rem_us = F.round((off - F.col("_wd") * per_day) * u["unit_seconds"] * F.lit(1_000_000)).cast("long")
    s2 = s1.select("*", (u["origin_us"] + rem_us).alias("_tot"))
    carry = F.floor(F.col("_tot") / F.lit(US_PER_DAY))
    s3 = s2.select("*", (F.col("_tot") - carry * F.lit(US_PER_DAY)).alias("_sod"),
                   (u["origin_day"] + F.col("_wd") + carry).alias("_dn"), u["family"].alias("_fam"))
    s4 = _stage_civil(s3)
    dn, fam = F.col("_dn"), F.col("_fam")
    y365 = F.floor(dn / 365)
    y360 = F.floor(dn / 360)
    s5 = s4.select("*", y365.alias("_y365"), (dn - y365 * 365).alias("_doy365"),
                   y360.alias("_y360"), (dn - y360 * 360).alias("_doy360"))
    m365 = F.size(F.filter(F.array(*[F.lit(v) for v in MONTH_START_365]), lambda c: c <= F.col("_doy365")))
    s6 = s5.select("*", m365.alias("_m365"))
    year = (F.when(fam == "gregorian", F.col("_gy")).when(fam == "365", F.col("_y365"))
            .when(fam == "360", F.col("_y360"))).cast("int")
    month = (F.when(fam == "gregorian", F.col("_gm")).when(fam == "365", F.col("_m365"))
             .when(fam == "360", F.floor(F.col("_doy360") / 30) + 1)).cast("int")
    day = (F.when(fam == "gregorian", F.col("_gd"))
           .when(fam == "365", F.col("_doy365") - _month_start_365(F.col("_m365")) + 1)
           .when(fam == "360", F.pmod(F.col("_doy360"), F.lit(30)) + 1)).cast("int")
    valid = off.isNotNull() & ~F.isnan(off) & dn.isNotNull()
    if gate is not None:
        valid = valid & F.coalesce(gate, F.lit(False))
    s7 = s6.select("*", F.when(valid, year).alias("_yy"), F.when(valid, month).alias("_mm"),
                   F.when(valid, day).alias("_dd"))
    yy, mm, dd = F.col("_yy"), F.col("_mm"), F.col("_dd")
    time = F.when(yy.between(1, 9999), timestamp_of(yy, mm, dd, F.col("_sod")))
    return s7.select(*cols, yy.alias("cal_year"), mm.alias("cal_month"), dd.alias("cal_day"),
                     F.when(yy.isNotNull(), F.col("_sod") / F.lit(1_000_000.0)).alias("cal_second"),
                     time.alias("time"))


def _stage_civil(df: DataFrame) -> DataFrame:
    """Proleptic Gregorian ``_gy, _gm, _gd`` of day number ``_dn``, by integer arithmetic on 400-year eras."""
    dn = F.col("_dn")
    z = dn + F.lit(719468)
    era = F.floor(z / 146097)
    a = df.select("*", era.alias("_era"), (z - era * 146097).alias("_doe"))
    doe = F.col("_doe")
    yoe = F.floor((doe - F.floor(doe / 1460) + F.floor(doe / 36524) - F.floor(doe / 146096)) / 365)
    b = a.select("*", yoe.alias("_yoe"))
    yoe = F.col("_yoe")
    doy = doe - (yoe * 365 + F.floor(yoe / 4) - F.floor(yoe / 100))
    c = b.select("*", doy.alias("_gdoy"))
    mp = F.floor((F.col("_gdoy") * 5 + 2) / 153)
    d = c.select("*", mp.alias("_mp"))
    mp = F.col("_mp")
    month = F.when(mp < 10, mp + 3).otherwise(mp - 9)
    e = d.select("*", (F.col("_gdoy") - F.floor((mp * 153 + 2) / 5) + 1).alias("_gd"), month.alias("_gm"))
    return e.select("*", (yoe + F.col("_era") * 400 + F.when(F.col("_gm") <= 2, F.lit(1)).otherwise(F.lit(0)))
                    .alias("_gy"))


def timestamp_of(year: Column, month: Column, day: Column, sod_us: Column) -> Column:
    """``TIMESTAMP_NTZ`` of a date and microseconds of day; NULL for an impossible date."""
    hh = F.floor(sod_us / F.lit(3_600_000_000))
    mi = F.floor(F.pmod(sod_us, F.lit(3_600_000_000)) / F.lit(60_000_000))
    ss = (F.pmod(sod_us, F.lit(60_000_000)).cast("decimal(12,0)") / F.lit(1_000_000)).cast("decimal(8,6)")
    return F.try_make_timestamp_ntz(year, month, day, hh, mi, ss)


def day_of_360_year(month: Column, day: Column) -> Column:
    """Day of year, 1..360, of a 360-day calendar date."""
    return (month - 1) * 30 + day
