"""Key rendering and reproducible hashing."""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import TimestampType

from gridwalk.functions.times import utc_text


def key_text(df, columns: list[str]) -> Column:
    """Join key values with '|': integers in decimal, instants as
    ``yyyy-MM-dd HH:mm:ss.ffffff`` UTC, NULL as ``NULL``."""
    parts = []
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    for name in columns:
        col = F.col(name)
        text = utc_text(col) if isinstance(types[name], TimestampType) else col.cast("string")
        parts.append(F.coalesce(text, F.lit("NULL")))
    return F.concat_ws("|", *parts)


def unit_hash(seed: int, *columns: Column | str) -> Column:
    """Deterministic value in [0, 1): the first 8 hex digits of
    md5('seed|v1|v2|...') as an unsigned integer divided by 2^32.

    It depends only on the row's values, never on partitioning, so a split
    made with it is reproducible on any cluster and in SQL engines.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    text = F.concat_ws("|", F.lit(str(seed)), *[c.cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
