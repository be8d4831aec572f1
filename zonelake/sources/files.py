"""Readers for the lake's folders: delivered CSV files, stamped snapshots,
summary folders that may hold stray files, and a source database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.functions.csv_text import raw_fields, strip_header
from zonelake.schema import DELIVERED_FIELDS, RAW_FIELDS, SNAPSHOT_PARTITION
from zonelake.session import stored
from zonelake.sources.csv_lines import delivery_folder_date
from zonelake.sources.tables import WidthError

# File names that an error message lists.
NAMED_FILES = 100


def header_widths(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Each text file under ``path`` with the number of fields in its first line.

    One pass over the text; only first lines leave the scan. Empty files are not listed.
    """
    lines = (spark.read.option("recursiveFileLookup", True).text(path)
             .where(F.col("_metadata.file_block_start") == 0)
             .select(F.col("_metadata.file_path").alias("archivo"), "value",
                     F.monotonically_increasing_id().alias("_order")))
    first = lines.groupBy("archivo").agg(F.min_by("value", "_order").alias("_header"))
    return first.select("archivo", F.size(raw_fields(strip_header(F.col("_header")), sep)).alias("campos"))


def read_case_csv(spark: SparkSession, path: str, sep: str = ",",
                  escape: str | None = None) -> DataFrame:
    """A folder of delivered case CSV files with headers, every field as text, named by position.

    Files carry 24 fields, or 23 under a ``date=...`` folder; that folder's value is
    the delivery date of its files. Both kinds may lie side by side. The header of
    every file is checked first: if any file has another width, nothing is read and
    the error names the files. Header labels are free-form and not used.
    """
    in_dated_folder = delivery_folder_date(F.col("archivo")).isNotNull()
    misfits = stored(header_widths(spark, path, sep).where(
        (F.col("campos") != len(DELIVERED_FIELDS)) & ~((F.col("campos") == len(RAW_FIELDS)) & in_dated_folder)))
    found = misfits.count()
    if found:
        named = [f"{r.archivo} ({r.campos})" for r in misfits.orderBy("archivo").limit(NAMED_FILES).collect()]
        raise WidthError(f"{found} files do not have {len(DELIVERED_FIELDS)} fields, or {len(RAW_FIELDS)} under a "
                         f"date= folder: {', '.join(named)}{', ...' if found > len(named) else ''}")
    reader = (spark.read.schema(", ".join(f"{name} string" for name in DELIVERED_FIELDS))
              .options(header=True, sep=sep, recursiveFileLookup=True))
    if escape is not None:
        reader = reader.option("escape", escape)
    folder_date = delivery_folder_date(F.col("_metadata.file_path"))
    return reader.csv(path).select(
        *RAW_FIELDS, F.coalesce(folder_date, DELIVERED_FIELDS[-1]).alias(DELIVERED_FIELDS[-1]))


def read_snapshot_folder(spark: SparkSession, root: str) -> DataFrame:
    """All stamped snapshots under ``root`` with ``date_ingesta`` as a text column.

    Columns that some snapshots lack are NULL there.
    """
    return spark.read.option("mergeSchema", True).parquet(root).withColumn(
        SNAPSHOT_PARTITION, F.col(SNAPSHOT_PARTITION).cast("string"))


def file_listing(spark: SparkSession, prefix: str) -> DataFrame:
    """Files under a prefix with their sizes and times; contents are not read."""
    return (spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(prefix)
            .select("path", "length", "modificationTime"))


def data_files(listing: DataFrame, suffix: str = ".parquet") -> DataFrame:
    """Keep only non-empty files with the data suffix (markers, checksums, notes dropped)."""
    return listing.where(F.col("path").endswith(suffix) & (F.col("length") > 0))


def read_data_files(spark: SparkSession, folder: str) -> DataFrame | None:
    """Read only the non-empty ``.parquet`` files of a folder that may also hold
    markers, checksums, notes and zero-byte files; None when it has no data file.

    The listing reads no file contents; only the paths of data files (one row
    per file) reach the driver to build the read.
    """
    paths = [r.path for r in data_files(file_listing(spark, folder)).select("path").collect()]
    return spark.read.parquet(*paths) if paths else None


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """A whole database table. Large tables should pass a numeric partition column
    and bounds so the read is split across executors instead of one connection."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions,
                           properties=properties)


__all__ = ["header_widths", "read_case_csv", "read_snapshot_folder", "file_listing",
           "data_files", "read_data_files", "read_jdbc_table"]
