"""Picking one row per key by an ordering, without collecting groups.

``max`` over a struct keeps the aggregation partial (map-side combine), so a
key that holds a third of all rows never lands in one task as a list: each
partition reduces it to one candidate before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def extreme_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                        greatest: bool = True) -> DataFrame:
    """One row per key: the row with the greatest (or least) ``order`` tuple.

    Ties on the whole tuple are broken by the remaining columns, so the result
    does not depend on partitioning.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    row = F.struct(*order, *rest)
    pick = F.max(row) if greatest else F.min(row)
    out = df.groupBy(*keys).agg(pick.alias("_row"))
    return out.select(*keys, *[F.col("_row")[c].alias(c) for c in df.columns if c not in keys])


def latest_delivery_per_case(raw: DataFrame) -> DataFrame:
    """Each non-NULL case id at its most recent delivery: greatest llegada, then
    greatest archivo, then greatest fila."""
    return extreme_row_per_key(raw.where(F.col("id_caso").isNotNull()), ["id_caso"],
                               ["llegada", "archivo", "fila"], greatest=True)


def first_delivery_per_case(raw: DataFrame) -> DataFrame:
    """Each non-NULL case id at its first delivery: least llegada, archivo, fila."""
    return extreme_row_per_key(raw.where(F.col("id_caso").isNotNull()), ["id_caso"],
                               ["llegada", "archivo", "fila"], greatest=False)
