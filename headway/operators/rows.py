"""Row selection that keeps an expensive derived condition evaluated once.

Catalyst pushes a filter below the projections it depends on and substitutes
their expressions into the condition.  When the condition is derived from a
parsed JSON value, the pushed-down filter parses every value again (once per
reference, outside code generation), and the projection parses the survivors a
further time.  Emitting each kept row through a generator instead keeps the
condition in the projection that parses once: there is no filter to push.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_where(df: DataFrame, condition: Column, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, with ``columns`` (all by default)."""
    names = list(columns) if columns is not None else df.columns
    row = F.struct(*[F.col(c) for c in names])
    kept = df.select(F.explode(F.when(condition, F.array(row))).alias("_row"))
    return kept.select(*[F.col("_row")[c].alias(c) for c in names])
