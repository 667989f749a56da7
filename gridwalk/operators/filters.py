"""Row filters written the way the timing API writes them."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import NumericType, StringType, TimestampType

_TERM = re.compile(r"^([A-Za-z_][A-Za-z0-9_]*)(>=|<=|=|<|>)(.*)$")


def api_predicate(df: DataFrame, query: str) -> Column:
    """A conjunction such as ``session_key=9158&date>=2023-09-16T13:03:35``.

    Each ``&``-separated term compares one column with a value using ``=``,
    ``<``, ``>``, ``<=`` or ``>=``; the value is cast to the column's type
    (numbers, text, instants with or without offset)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = F.lit(True)
    for term in [t for t in query.split("&") if t]:
        m = _TERM.match(term)
        if not m or m.group(1) not in types:
            raise ValueError(f"cannot filter on {term!r}")
        name, op, raw = m.groups()
        dtype = types[name]
        if isinstance(dtype, TimestampType):
            value = F.lit(raw).try_cast("timestamp")
        elif isinstance(dtype, (NumericType, StringType)):
            value = F.lit(raw).cast(dtype)
        else:
            raise ValueError(f"cannot compare column {name!r} of type {dtype.simpleString()}")
        col = F.col(name)
        cond = cond & {"=": col == value, "<": col < value, ">": col > value,
                       "<=": col <= value, ">=": col >= value}[op]
    return cond


def filter_rows(df: DataFrame, query: str) -> DataFrame:
    """Keep the rows matching an API-style conjunction; the literal bounds let
    the predicate reach the Parquet scan."""
    return df.where(api_predicate(df, query))
