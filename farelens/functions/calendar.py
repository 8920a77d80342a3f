"""Date parsing and calendar parts.

Dates arrive as ``yyyy-MM-dd`` text (or already as dates, when a CSV reader inferred them).
Text in any other form gives NULL rather than an error, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATE_FORMAT = "yyyy-MM-dd"


def parse_date(c: Column | str, df: DataFrame | None = None) -> Column:
    """``yyyy-MM-dd`` text to a date; other text gives NULL. Dates pass through unchanged."""
    name = c if isinstance(c, str) else None
    if df is not None and name is not None and isinstance(df.schema[name].dataType, T.DateType):
        return F.col(name)
    col = F.col(c) if isinstance(c, str) else c
    return F.try_to_date(col.cast("string"), DATE_FORMAT)


def weekday_name(date: Column) -> Column:
    """Full English weekday name, 'Monday' to 'Sunday'."""
    return F.date_format(date, "EEEE")


def strip_time_suffix(c: Column | str) -> Column:
    """The text before the first 'T' (the whole text when there is none)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.substring_index(col.cast("string"), "T", 1)


def epoch_day(c: Column | str) -> Column:
    """Days since 1970-01-01 of an epoch-seconds text; NULL unless the text is one integer."""
    return F.floor(epoch_seconds(c) / F.lit(86400)).try_cast("int")


def epoch_seconds(c: Column | str) -> Column:
    """An epoch-seconds text as bigint; NULL unless the whole text is one integer.

    Lists of several epochs are rejected by a substring test before any cast is tried, since
    a failing try-cast is far slower than a plain test.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~col.contains("|"), col.try_cast("bigint"))


def format_epoch_utc(c: Column | str) -> Column:
    """Epoch-seconds text to ``yyyy-MM-dd HH:mm:ss`` in UTC; NULL unless one integer.

    Computed from the integer directly, so the result does not depend on the session zone.
    """
    col = F.col(c) if isinstance(c, str) else c
    secs = epoch_seconds(col)
    day = epoch_day(col)
    rem = secs - day.cast("bigint") * 86400
    text = F.format_string(
        "%s %02d:%02d:%02d",
        F.date_from_unix_date(day).cast("string"),
        (rem / 3600).cast("int"),
        ((rem % 3600) / 60).cast("int"),
        (rem % 60).cast("int"),
    )
    return F.when(day.isNotNull(), text)


def add_calendar_parts(df: DataFrame, c: str) -> DataFrame:
    """Append year, month, ISO week, weekday number (Sunday = 1) and weekday name of ``c``."""
    d = parse_date(c, df)
    return df.withColumns({
        "year": F.year(d),
        "month": F.month(d),
        "week": F.weekofyear(d),
        "dayOfWeek": F.dayofweek(d),
        "day_of_week": weekday_name(d),
    })
