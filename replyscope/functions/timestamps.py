"""Parsing and rendering of the three time formats used by the thread channel."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time formats: message API time, database time and report time.
API_FORMAT = "EEE MMM dd HH:mm:ss +0000 yyyy"
DATABASE_FORMAT = "yyyy-MM-dd HH:mm:ss"
REPORT_FORMAT = "MM/dd/yyyy hh:mm:ss a"

# English day-name abbreviations that open an API time.
DAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

# Spark formats the day name but does not parse it, so the API time is parsed
# from its fifth character on, after checking the day name separately.
_API_TAIL_FORMAT = "MMM dd HH:mm:ss +0000 yyyy"
# Day zero of spreadsheet serial dates.
SERIAL_EPOCH = "1899-12-30"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """Remove leading and trailing whitespace."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_api_time(c, already_trimmed: bool = False) -> Column:
    """Parse ``EEE MMM dd HH:mm:ss +0000 yyyy`` as UTC; null if the value does not match."""
    s = _col(c) if already_trimmed else trimmed(c)
    head_ok = F.substring(s, 1, 3).isin(*DAY_NAMES) & (F.substring(s, 4, 1) == F.lit(" "))
    tail = F.substring(s, 5, 1 << 20)
    return F.when(head_ok, F.try_to_timestamp(tail, F.lit(_API_TAIL_FORMAT)))


def parse_created_at(c) -> tuple[Column, Column]:
    """Return ``(timestamp, format name)`` for the first of the API, database and report formats that matches."""
    s = trimmed(c)
    api = parse_api_time(s, already_trimmed=True)
    database = F.try_to_timestamp(s, F.lit(DATABASE_FORMAT))
    report = F.try_to_timestamp(s, F.lit(REPORT_FORMAT))
    ts = F.coalesce(api, database, report)
    name = (
        F.when(api.isNotNull(), F.lit("api"))
        .when(database.isNotNull(), F.lit("database"))
        .when(report.isNotNull(), F.lit("report"))
    )
    return ts, name


def render_report(c) -> Column:
    return F.date_format(_col(c), REPORT_FORMAT)


def render_api(c) -> Column:
    return F.date_format(_col(c), API_FORMAT)


def render_database(c) -> Column:
    return F.date_format(_col(c), DATABASE_FORMAT)


def serial_date(c) -> Column:
    """Spreadsheet serial date: whole days since 1899-12-30 plus the UTC day fraction, without sub-seconds."""
    ts = _col(c)
    days = F.datediff(F.to_date(ts), F.lit(SERIAL_EPOCH).cast("date"))
    seconds = F.pmod(F.unix_seconds(ts), F.lit(86400))
    return (days.cast("double") + seconds.cast("double") / F.lit(86400.0)).cast("double")
