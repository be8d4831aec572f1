"""Running totals over large groups, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_PART = 100_000


def running_total(rows: DataFrame, group: str, value: str, order: list[str], out: str,
                  rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows before this one in its group.

    Rows stand in a fixed pseudo-random order that depends on ``order`` alone.
    A group is split by hash into parts of about ``rows_per_part`` rows; a sum per
    part gives each part its start, so a group of any size spreads over tasks.
    ``group`` must not be null. ``rows`` is read several times: pass stored rows.
    """
    parts = rows.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / rows_per_part).alias("_parts"))
    split = (rows.join(parts, group)
             .withColumn("_hash", F.xxhash64(*order))
             .withColumn("_part", F.pmod(F.xxhash64(F.lit(7), "_hash"), F.col("_parts")))
             .drop("_parts")
             .repartition(group, "_part"))  # else a join by group would keep a large one in one task
    sums = split.groupBy(group, "_part").agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(group, "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    inside = (Window.partitionBy(group, "_part").orderBy("_hash", *order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (split.withColumn(out, F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(starts, [group, "_part"])
            .withColumn(out, F.col(out) + F.col("_start"))
            .drop("_part", "_hash", "_start"))
