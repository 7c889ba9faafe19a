"""Set operations that Spark has under no single name."""

from __future__ import annotations

from pyspark.sql import DataFrame


def subtract(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left rows with no equal row on the right, keeping the left's duplicates.

    ``[1,3,3,4,4] - [1,4]`` is ``[3,3]``: every match is removed, other
    repeats stay. NULLs compare equal, as in set semantics.
    """
    cond = [left[c].eqNullSafe(right[c]) for c in left.columns]
    return left.join(right, cond, "left_anti")
