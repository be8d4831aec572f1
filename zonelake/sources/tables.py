"""Readers for the lake's datasets stored as one Parquet dataset per table.

``tables_dir`` is a folder holding ``<name>.parquet`` for each dataset
(``casos_raw``, ``casos_csv``, ``municipios_snapshots``, ``municipios_fuente``,
``municipios_departamentos``, ``entregas_fuente``, ``objetos_lake``). Column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonelake.schema import DELIVERED_FIELDS, LANDING_COLUMNS, RAW_FIELDS


class WidthError(ValueError):
    """A delivery does not have the expected number of fields."""


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def name_by_position(df: DataFrame, names: list[str]) -> DataFrame:
    """Rename every column by position; any other width is an error."""
    if len(df.columns) != len(names):
        raise WidthError(f"expected {len(names)} fields, found {len(df.columns)}")
    return df.toDF(*names)


def raw_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed case rows: the 23 delivered fields named by position, then the
    delivery date and the landing columns."""
    df = read_table(spark, tables_dir, "casos_raw")
    extra = [DELIVERED_FIELDS[-1]] + LANDING_COLUMNS
    delivered = [c for c in df.columns if c not in extra]
    return name_by_position(df.select(*delivered, *extra), RAW_FIELDS + extra)


def snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "municipios_snapshots")


def source_municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "municipios_fuente")


def municipality_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "municipios_departamentos")


def sent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "entregas_fuente")


def csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "casos_csv")


def lake_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "objetos_lake")
