"""Fixed code tables."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Tyre compound names and their numeric codes; any other text or NULL is -1.
COMPOUND_CODES = {
    "SOFT": 1,
    "MEDIUM": 2,
    "HARD": 3,
    "INTERMEDIATE": 4,
    "WET": 5,
    "TEST_UNKNOWN": 6,
    "UNKNOWN": 7,
}
UNKNOWN_COMPOUND_CODE = -1


def compound_code(compound: Column | str) -> Column:
    """Exact-text lookup of the compound code (no trimming or case folding)."""
    col = F.col(compound) if isinstance(compound, str) else compound
    expr = None
    for name, code in COMPOUND_CODES.items():
        expr = (F.when(col == name, code) if expr is None
                else expr.when(col == name, code))
    return expr.otherwise(UNKNOWN_COMPOUND_CODE).cast("int")
