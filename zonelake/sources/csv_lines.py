"""Delivered CSV files held as lines: header probe, width check and parsing.

``casos_csv`` keeps each physical line of a delivered file as (archivo, fila,
linea). Headers use free-form labels, so fields are named by position. A file
has 24 fields, or 23 under a ``date=...`` folder that supplies the 24th; any
other width is rejected. Everything runs as JVM-side expressions: lines are
split with a regex, and each file's header width reaches its lines through a
join keyed by file, not through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.functions.csv_text import empty_to_null, split_fields, strip_header, strip_line
from zonelake.operators.enrich import broadcast_if_small
from zonelake.schema import DELIVERED_FIELDS, RAW_FIELDS
from zonelake.sources.tables import csv_lines, raw_cases

_DATE_FOLDER = r"(?:^|/)date=([^/]*)/"


def delivery_folder_date(path) -> F.Column:
    """Value of a ``date=...`` folder in a file path, NULL when there is none."""
    d = F.regexp_extract(path, _DATE_FOLDER, 1)
    return F.when(path.rlike(_DATE_FOLDER), d)


def headers(lines: DataFrame) -> DataFrame:
    """Each file's header fields (line 1, byte-order mark and CR removed)."""
    return lines.where(F.col("fila") == 1).select(
        "archivo", split_fields(strip_header(F.col("linea"))).alias("labels"))


def header_probe(lines: DataFrame) -> DataFrame:
    """One row per file and header position: the label and the header's width."""
    h = headers(lines)
    return h.select("archivo", F.posexplode("labels").alias("pos", "label"),
                    F.size("labels").alias("n_fields")).select(
        "archivo", (F.col("pos") + 1).cast("int").alias("position"), "label",
        F.col("n_fields").cast("int"))


def run_raw_schema_probe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivered file's header labels by position, with the header width."""
    return header_probe(csv_lines(spark, tables_dir))


def file_widths(lines: DataFrame) -> DataFrame:
    """Per file: header width, whether it sits under date=..., its folder date and status."""
    h = headers(lines).select("archivo", F.size("labels").cast("int").alias("header_fields"))
    partitioned = F.col("archivo").rlike(_DATE_FOLDER)
    ok = (F.col("header_fields") == len(DELIVERED_FIELDS)) | (
        (F.col("header_fields") == len(RAW_FIELDS)) & partitioned)
    return h.select("archivo", "header_fields", partitioned.alias("partitioned"),
                    delivery_folder_date(F.col("archivo")).alias("folder_date"),
                    F.when(ok, F.lit("ok")).otherwise(F.lit("width_error")).alias("status"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header that are not empty once a trailing CR is removed."""
    text = strip_line(F.col("linea"))
    return (lines.where((F.col("fila") > 1) & (text != F.lit("")))
            .select("archivo", "fila", split_fields(text).alias("fields")))


def width_report(lines: DataFrame) -> DataFrame:
    """Per file: header width, status and counts of short and long data lines.

    Lines are first reduced to (file, width, count) so the join with the header
    widths carries one row per distinct width of a file, not one per line.
    """
    widths = (data_lines(lines).groupBy("archivo", F.size("fields").alias("w"))
              .agg(F.count(F.lit(1)).alias("n")))
    files = file_widths(lines)
    j = files.join(widths, "archivo", "left")
    return j.groupBy("archivo", "header_fields", "partitioned", "status").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce(F.sum(F.when(F.col("w") < F.col("header_fields"), F.col("n"))), F.lit(0))
        .cast("bigint").alias("short_lines"),
        F.coalesce(F.sum(F.when(F.col("w") > F.col("header_fields"), F.col("n"))), F.lit(0))
        .cast("bigint").alias("long_lines"))


def run_validate_csv_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: header width, status and short or long data lines."""
    return width_report(csv_lines(spark, tables_dir))


def name_fields(lines: DataFrame) -> DataFrame:
    """Raw case rows from split lines with their file's ``folder_date``, fields named by position.

    Empty fields are NULL; missing ones too. Under a ``date=D`` folder D is the delivery date.
    """
    cols = [empty_to_null(F.get(F.col("fields"), i)).alias(name) for i, name in enumerate(DELIVERED_FIELDS)]
    return lines.select("archivo", "fila", *cols[:-1],
                        F.coalesce("folder_date", cols[-1]).alias(DELIVERED_FIELDS[-1]))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Raw case rows from the lines of accepted files, fields named by position.

    Short lines are padded with NULLs and long ones cut to the header's width;
    a header repeated inside a file is data. Files of any other width give no rows.
    """
    accepted = file_widths(lines).where(F.col("status") == "ok").select("archivo", "folder_date")
    # One row per file: broadcast when the file count allows, so a file holding
    # a large share of all lines is never gathered into one join partition.
    return name_fields(data_lines(lines).join(broadcast_if_small(accepted), "archivo"))


def run_parse_case_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw case rows parsed from the lines of files of an accepted width."""
    return parse_lines(csv_lines(spark, tables_dir))


def union_deliveries(raw: DataFrame, parsed: DataFrame) -> DataFrame:
    """All landed rows and all rows parsed from CSV lines, columns matched by name."""
    a = raw.withColumn("origen", F.lit("raw"))
    b = parsed.withColumn("llegada", F.lit(None).cast("timestamp")).withColumn("origen", F.lit("csv"))
    return a.unionByName(b, allowMissingColumns=True)


def run_union_case_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows and rows parsed from CSV lines in one table, matched by name."""
    return union_deliveries(raw_cases(spark, tables_dir), parse_lines(csv_lines(spark, tables_dir)))
