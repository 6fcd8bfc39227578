"""Array helpers that stay inside Spark's generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ordered_pairs(values: Column) -> Column:
    """Every pair (a, b) with a before b in an array of at least two values, as struct(a, b)."""
    idx = F.sequence(F.lit(0), F.size(values) - 1)
    return F.flatten(F.transform(idx, lambda i: F.transform(
        F.slice(values, i + 2, F.greatest(F.size(values) - i - 1, F.lit(0))),
        lambda b: F.struct(F.get(values, i).alias("a"), b.alias("b")))))
