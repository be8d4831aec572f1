"""Writers of the lake: dataset overwrite, stamped snapshots and row counts.

Row counts are taken with ``DataFrame.observe`` during the write itself, so a
dataset is not scanned a second time just to be counted. The observation is
attached last, right before the write, because below a global sort range
partitioning samples its input and would count rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from zonelake.schema import SNAPSHOT_PARTITION


def overwrite_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Replace a dataset folder with Snappy Parquet; returns the rows written."""
    obs = Observation()
    writer = (df.observe(obs, F.count(F.lit(1)).alias("rows"))
              .write.mode("overwrite").option("compression", "snappy"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get.get("rows", 0))


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> int:
    """Replace only the partitions present in ``df`` (dynamic overwrite); returns rows written."""
    obs = Observation()
    (df.observe(obs, F.count(F.lit(1)).alias("rows"))
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .option("compression", "snappy")
       .partitionBy(*partition_by)
       .parquet(path))
    return int(obs.get.get("rows", 0))


def write_snapshot(df: DataFrame, root: str, stamp: str) -> int:
    """Write a full copy as ``root/date_ingesta=<stamp>/``; returns the rows written.

    Dynamic partition overwrite replaces only the folder of this stamp: older
    snapshots stay. An empty input writes no folder and reports 0.
    """
    return overwrite_partitions(df.withColumn(SNAPSHOT_PARTITION, F.lit(stamp)), root,
                                [SNAPSHOT_PARTITION])


def write_json_lines(df: DataFrame, path: str) -> int:
    """JSON Lines files, one object per row, NULL fields written as null."""
    obs = Observation()
    (df.observe(obs, F.count(F.lit(1)).alias("rows"))
       .write.mode("overwrite").option("ignoreNullFields", "false").json(path))
    return int(obs.get.get("rows", 0))
