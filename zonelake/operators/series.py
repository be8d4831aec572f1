"""Time-series operators over per-day counts.

Windows always run after aggregation to one row per (group, day), so a window
partition holds at most one row per calendar day of a group, however many
cases the group has. Gaps are filled by exploding a ``sequence`` of days per
group, which Spark generates inside each task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_gaps(counts: DataFrame, group: str, day: str, values: Sequence[str],
              step_days: int = 1) -> DataFrame:
    """Counts for every step from each group's first to its last, missing steps as 0.

    Each row yields itself and the steps up to the group's next row. The group
    key may be NULL (a group of its own).
    """
    step = F.expr(f"INTERVAL {step_days} DAYS")
    following = F.lead(day).over(Window.partitionBy(group).orderBy(day))
    rows = (counts.withColumn("_next", following)
            .withColumn("_step", F.explode(F.sequence(
                F.col(day), F.coalesce(F.date_sub("_next", step_days), F.col(day)), step))))
    return rows.select(group, F.col("_step").alias(day),
                       *[F.when(F.col("_step") == F.col(day), F.coalesce(F.col(v), F.lit(0))).otherwise(F.lit(0))
                         .alias(v) for v in values])


def running_total(col: str, group: str, order: str) -> object:
    w = (Window.partitionBy(group).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return F.sum(col).over(w)


def trailing_sum(col: str, group: str, order: str, rows: int) -> object:
    """Sum over the current row and the ``rows - 1`` before it (a dense calendar
    makes rows equal to days)."""
    w = Window.partitionBy(group).orderBy(order).rowsBetween(-(rows - 1), Window.currentRow)
    return F.sum(col).over(w)
