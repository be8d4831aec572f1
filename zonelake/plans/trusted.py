"""raw -> trusted: rename, type, clean and enrich case rows.

The trusted table keeps 11 of the delivered fields, typed and cleaned, plus the
municipality name and population from the dimension. No case row is dropped:
repeated deliveries stay, and each dimension row that matches a code adds one
trusted row (so a duplicated code in the source multiplies its cases).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from zonelake.functions.duckdb_rules import TRUSTED_ALL_SNAPSHOTS_CTE, TRUSTED_LATEST_CTE
from zonelake.functions.rules import code_text, department_name, lenient_date, lenient_int
from zonelake.operators.enrich import enrich_with, join_attributes, latest_snapshot_sized
from zonelake.schema import TRUSTED_COLUMNS, TRUSTED_PATH
from zonelake.session import lake_path
from zonelake.sinks.writers import overwrite_parquet
from zonelake.sources.tables import raw_cases, snapshots

# Reference SQL (DuckDB) of the trusted rows against the latest snapshot.
TRUSTED_CASES_SQL = f"WITH {TRUSTED_LATEST_CTE.strip()} SELECT * FROM trusted"
# Reference SQL (DuckDB) of the trusted rows against every snapshot.
TRUSTED_CASES_ALL_SNAPSHOTS_SQL = f"WITH {TRUSTED_ALL_SNAPSHOTS_CTE.strip()} SELECT * FROM trusted"


def clean_cases(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The 11 fact columns of the trusted table, typed and cleaned, behind the columns to ``keep``."""
    return raw.select(
        *keep,
        code_text("codigo_dane_municipio").alias("codigo_dane_municipio"),
        lenient_date("fecha_notificacion").alias("fecha_notificacion"),
        department_name("nombre_departamento").alias("nombre_departamento"),
        lenient_int("edad").alias("edad"),
        "recuperado", "estado", "sexo", "tipo_contagio",
        "fecha_diagnostico", "fecha_recuperacion", "fecha_muerte",
    )


def build_trusted(raw: DataFrame, snaps: DataFrame, snapshots_used: str = "latest") -> DataFrame:
    """Trusted rows from raw case rows and the municipality snapshots.

    ``snapshots_used="latest"`` joins against the newest snapshot only;
    ``"all"`` joins against every snapshot ever written, so a matched case
    appears once per snapshot holding its code.
    """
    if snapshots_used == "latest":
        dim, rows = latest_snapshot_sized(snaps)
    elif snapshots_used == "all":
        dim, rows = snaps, snaps.count()
    else:
        raise ValueError(f"snapshots_used must be 'latest' or 'all', not {snapshots_used!r}")
    return build_trusted_with(raw, join_attributes(dim, known_rows=rows))


def build_trusted_with(raw: DataFrame, attrs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Trusted rows against dimension attributes prepared with ``join_attributes``.

    Raw columns named in ``keep`` stay in front of them.
    """
    return enrich_with(clean_cases(raw, keep), attrs).select(*keep, *TRUSTED_COLUMNS)


def trusted_rows(spark: SparkSession, tables_dir: str, snapshots_used: str = "latest") -> DataFrame:
    """Trusted rows computed from the tables in ``tables_dir`` (not written)."""
    return build_trusted(raw_cases(spark, tables_dir), snapshots(spark, tables_dir), snapshots_used)


def write_trusted(trusted: DataFrame, path: str) -> int:
    """Overwrite the trusted table; returns the rows written."""
    return overwrite_parquet(trusted, path)


def run_build_trusted_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the trusted table against the latest snapshot, overwrite it in the
    lake and return the table as written."""
    path = lake_path(spark, TRUSTED_PATH)
    write_trusted(trusted_rows(spark, tables_dir, "latest"), path)
    return spark.read.parquet(path)


def run_build_trusted_cases_all_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trusted table built against every snapshot ever written (one row per
    matching snapshot row), overwritten beside the latest-snapshot table."""
    path = lake_path(spark, TRUSTED_PATH + "_todas_las_instantaneas")
    write_trusted(trusted_rows(spark, tables_dir, "all"), path)
    return spark.read.parquet(path)


def trusted_from_lake(spark: SparkSession, path: str | None = None) -> DataFrame:
    return spark.read.parquet(path or lake_path(spark, TRUSTED_PATH))


__all__ = ["clean_cases", "build_trusted", "trusted_rows", "write_trusted",
           "run_build_trusted_cases", "run_build_trusted_cases_all_snapshots",
           "trusted_from_lake"]
