"""Text clean-up shared by the readers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def strip_space(text: Column | str) -> Column:
    """The text without white space of any kind at its ends."""
    return F.btrim(F.col(text) if isinstance(text, str) else text, F.lit(" \t\n\r\f\v"))
