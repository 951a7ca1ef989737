"""Date parsing and day arithmetic with explicit formats and a valid year range."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# yyyy-MM-dd or yyyy/MM/dd (one separator throughout), optionally ' HH:mm' or ' HH:mm:ss'.
DATE_TEXT_PATTERN = r"^[0-9]{4}([-/])[0-9]{2}\1[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MIN_YEAR, MAX_YEAR = 1678, 2261
MICROS_PER_DAY = 86_400_000_000


def parse_timestamp_text(c: Column, trim: bool = True) -> Column:
    """A real calendar timestamp without zone, or null.

    Accepts the formats of ``DATE_TEXT_PATTERN`` with years 1678..2261; solar
    calendar dates, day-first dates and impossible dates give null.
    """
    s = F.trim(c) if trim else c
    # The time that the text lacks: all of it after 10 characters, the seconds after 16.
    rest = F.substring(F.lit(" 00:00:00"), F.length(s) - 9, F.lit(9))
    ts = F.try_to_timestamp(F.concat(F.translate(s, "/", "-"), rest), F.lit("yyyy-MM-dd HH:mm:ss"))
    # Few texts have the length and the separator of a date; only those are worth matching and parsing.
    dated = F.length(s).isin(10, 16, 19) & F.substring(s, 5, 1).isin("-", "/")
    return F.when(dated & s.rlike(DATE_TEXT_PATTERN) & F.substring(s, 1, 4).between(str(MIN_YEAR), str(MAX_YEAR)), ts).cast("timestamp_ntz")


def parse_iso_date(c: Column) -> Column:
    """An exact ISO yyyy-MM-dd calendar date (years 1678..2261) as a date, or null."""
    ts = F.try_to_timestamp(c, F.lit("yyyy-MM-dd"))
    year = F.substring(c, 1, 4).try_cast("int")
    return F.when(c.rlike(ISO_DATE_PATTERN) & year.between(MIN_YEAR, MAX_YEAR), ts).cast("date")


def floor_days(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, elapsed time floored (-2h -> -1)."""
    micros = F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
