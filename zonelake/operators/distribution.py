"""Exact order statistics of small integer measures without collecting groups.

Recovery spans are whole days, so a group's values reduce to a histogram of
(value, count) pairs before anything is shuffled. The median and any rank are
then read off cumulative counts of that histogram; no group's raw values are
ever gathered into one task, even when one group holds a third of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def histogram(df: DataFrame, group: str, value: str) -> DataFrame:
    """(group, value, n) for non-NULL values."""
    return df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))


def exact_median(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: n, median (mean of the two middle values for even n), min, max."""
    h = histogram(df, group, value)
    w_all = Window.partitionBy(group)
    w_cum = w_all.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    h = h.withColumn("_cum", F.sum("_n").over(w_cum)).withColumn("_tot", F.sum("_n").over(w_all))
    k1 = F.floor((F.col("_tot") + 1) / 2)
    k2 = F.floor(F.col("_tot") / 2) + 1
    return h.groupBy(group).agg(
        F.max("_tot").alias("n"),
        ((F.min(F.when(F.col("_cum") >= k1, F.col(value)))
          + F.min(F.when(F.col("_cum") >= k2, F.col(value)))) / 2.0).alias("mediana"),
        F.min(value).cast("int").alias("minimo"),
        F.max(value).cast("int").alias("maximo"),
    )
