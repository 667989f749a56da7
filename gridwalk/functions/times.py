"""Time parsing and arithmetic on columns."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MICROS = 1_000_000


def parse_instant(text: Column | str) -> Column:
    """ISO-8601 text to an instant, honouring its UTC offset.

    Accepts ``2024-03-02T15:03:13.506000+00:00``, the same without fraction and
    the space-separated form of stream messages. NULL or unparsable text gives
    NULL (no exception under ANSI mode).
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.trim(col).try_cast("timestamp")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact fractional seconds ``later - earlier`` from microsecond counts."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(float(MICROS))


def truncate_to_second(ts: Column | str) -> Column:
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc("second", col)


def utc_wall_clock(ts: Column | str) -> Column:
    """The instant's UTC wall clock as a timestamp without time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.to_utc_timestamp(col, F.current_timezone()).cast("timestamp_ntz")


def utc_text(ts: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss.SSSSSS") -> Column:
    """Render an instant as text in UTC whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(F.to_utc_timestamp(col, F.current_timezone()), pattern)


def offset_seconds(text: Column | str) -> Column:
    """Signed ``HH:MM:SS`` offset text (``-04:00:00``) to seconds; else NULL."""
    col = F.trim(F.col(text) if isinstance(text, str) else text)
    pattern = r"^([+-]?)(\d{1,2}):(\d{2}):(\d{2})$"
    ok = col.rlike(pattern)
    hours = F.regexp_extract(col, pattern, 2).cast("int")
    minutes = F.regexp_extract(col, pattern, 3).cast("int")
    secs = F.regexp_extract(col, pattern, 4).cast("int")
    sign = F.when(F.regexp_extract(col, pattern, 1) == "-", -1).otherwise(1)
    valid = ok & (minutes < 60) & (secs < 60)
    return F.when(valid, sign * (hours * 3600 + minutes * 60 + secs))


def shift_seconds(ts: Column | str, seconds: Column) -> Column:
    """Add a (possibly negative, fractional) number of seconds to an instant."""
    col = F.col(ts) if isinstance(ts, str) else ts
    micros = F.round(seconds.cast("double") * MICROS).cast("long")
    return F.timestamp_micros(F.unix_micros(col) + micros)


def stamp_rows(df, column: str = "created_at", at=None):
    """Add a load-time audit column: ``at`` if given (for reproducible loads),
    else the query's current instant."""
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(column, value)
