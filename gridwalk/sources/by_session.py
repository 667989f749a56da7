"""Tables laid out in a folder for each session, so that a load, which touches few
sessions, reads just theirs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameWriter, functions as F

# Rows of one session are dealt to this many tasks, so that a very long session
# isn't written by one.
PARTS = 4


def by_session_writer(rows: DataFrame) -> DataFrameWriter:
    """A writer that puts each session's rows in a folder of their own."""
    part = F.pmod(F.hash(*[c for c in rows.columns if c != "session_key"][:2]), F.lit(PARTS))
    return rows.repartition("session_key", part).write.partitionBy("session_key")


def is_known(column: Column) -> Column:
    """Whether a whole-number key has a value.

    It is written as a comparison, which Spark takes for a selective filter. Only
    behind such a filter does it look up at run time which folders a join needs."""
    return column >= F.lit(-2 ** 63)
