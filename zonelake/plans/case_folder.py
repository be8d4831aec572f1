"""Loading a folder of delivered CSV files whose widths differ.

Every file is judged by its own header, so its result never depends on the other
files. A file of an unexpected width is refused whole, and a damaged line of an
accepted file is set aside. Nothing is padded or cut. Four datasets come out:

    cases      trusted rows with the file and line they come from
    set_aside  damaged lines with their file, line number and reason
    refused    refused files with the width of their header
    report     lines of each file by what became of them
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.functions.csv_text import split_fields, strip_header, strip_line
from zonelake.functions.rules import count_where
from zonelake.operators.enrich import broadcast_if_small, join_attributes, latest_snapshot
from zonelake.plans.trusted import build_trusted_with
from zonelake.session import lake_path, stored
from zonelake.sinks.writers import overwrite_parquet
from zonelake.sources.csv_lines import file_widths, name_fields
from zonelake.sources.tables import csv_lines, snapshots

log = logging.getLogger(__name__)

FOLDER_PATH = "trusted/casos_de_carpeta"

# What becomes of a line.
HEADER, LOADED, SKIPPED, REFUSED = "encabezado", "cargada", "omitida", "rechazada"
TOO_SHORT, TOO_LONG = "faltan campos", "sobran campos"


@dataclass(frozen=True)
class FolderLoad:
    cases: str
    set_aside: str
    refused: str
    report: str
    loaded_lines: int
    refused_files: int


def judge_lines(lines: DataFrame) -> DataFrame:
    """Each line of a folder's files with what becomes of it (``destino``).

    In accepted files, empty lines and repeats of the header are skipped, and lines
    with fewer or more fields than the header are set aside. ``fields`` holds the
    fields of lines to load, ``linea`` the text of the others. A file without a
    first line is refused too.
    """
    headers = (lines.where(F.col("fila") == 1)
               .select("archivo", strip_header(F.col("linea")).alias("_header")))
    files = broadcast_if_small(file_widths(lines).join(headers, "archivo"))
    text = strip_line(F.col("linea"))
    split = lines.join(files, "archivo", "left").withColumn("fields", F.when(F.col("status") == "ok", split_fields(text)))
    width = F.size("fields")
    fate = (F.when(F.coalesce(F.col("status") != "ok", F.lit(True)), REFUSED)
            .when(F.col("fila") == 1, HEADER)
            .when((text == "") | (strip_header(F.col("linea")) == F.col("_header")), SKIPPED)
            .when(width < F.col("header_fields"), TOO_SHORT)
            .when(width > F.col("header_fields"), TOO_LONG)
            .otherwise(LOADED))
    loaded = F.col("destino") == LOADED
    return split.withColumn("destino", fate).select(
        "archivo", "fila", "header_fields", "folder_date", "destino",
        F.when(loaded, F.col("fields")).alias("fields"), F.when(~loaded, F.col("linea")).alias("linea"))


def line_report(judged: DataFrame) -> DataFrame:
    """Per file: the header's width, whether it was refused, and its lines by what became of them."""
    fate = F.col("destino")
    return judged.groupBy("archivo").agg(
        F.max("header_fields").alias("campos"), F.max(fate == REFUSED).alias("rechazado"),
        F.count(F.lit(1)).alias("lineas"), count_where(fate == LOADED).alias("cargadas"),
        count_where(fate == SKIPPED).alias("omitidas"),
        count_where(fate.isin(TOO_SHORT, TOO_LONG)).alias("apartadas"))


def load_case_folder(lines: DataFrame, snaps: DataFrame, root: str) -> FolderLoad:
    """Load the files' lines into the trusted table under ``root``, overwriting its four datasets."""
    paths = [f"{root}/{name}" for name in ("casos", "apartadas", "rechazados", "informe")]
    judged = stored(judge_lines(lines))
    report = stored(line_report(judged))
    raw = name_fields(judged.where(F.col("destino") == LOADED))
    overwrite_parquet(build_trusted_with(raw, join_attributes(latest_snapshot(snaps)), ["archivo", "fila"]), paths[0])
    overwrite_parquet(judged.where(F.col("destino").isin(TOO_SHORT, TOO_LONG))
                      .select("archivo", "fila", F.col("destino").alias("motivo"), "linea"), paths[1])
    refused = overwrite_parquet(report.where("rechazado").select("archivo", "campos", "lineas"), paths[2])
    overwrite_parquet(report, paths[3])
    loaded = report.agg(F.coalesce(F.sum("cargadas"), F.lit(0))).first()[0]
    return FolderLoad(*paths, int(loaded), refused)


def run_load_case_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the delivered CSV files line by line; returns the trusted rows with their file and line."""
    done = load_case_folder(csv_lines(spark, tables_dir), snapshots(spark, tables_dir), lake_path(spark, FOLDER_PATH))
    log.info("loaded %d lines; refused %d files, listed in %s", done.loaded_lines, done.refused_files, done.refused)
    return spark.read.parquet(done.cases)
