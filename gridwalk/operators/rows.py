"""Choosing one row per key without shuffling whole groups into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def first_by_order(df: DataFrame, keys: list[str], order: list[Column],
                   columns: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row that sorts first by ``order``.

    Implemented as an aggregate of ``min(struct(order..., row...))`` so the
    choice is combined map-side before the shuffle: a key holding a third of
    all rows is reduced to one row per input partition first instead of being
    sorted in a single task. ``order`` entries are ascending sort values; build
    "NULLs last" with :func:`nulls_last` and descending with negation.
    """
    columns = columns or [c for c in df.columns if c not in keys]
    sort_fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    row = F.struct(*sort_fields, *[F.col(c) for c in columns])
    picked = df.groupBy(*keys).agg(F.min(row).alias("_pick"))
    return picked.select(*keys, *[F.col("_pick")[c].alias(c) for c in columns])


def nulls_last(col: Column | str) -> list[Column]:
    """Sort values placing NULL after every value (ascending)."""
    c = F.col(col) if isinstance(col, str) else col
    return [c.isNull(), c]
