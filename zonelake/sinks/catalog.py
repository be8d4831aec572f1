"""Registering the refined summaries as SQL tables and querying them.

The tables are external: a name and a typed schema laid over the Parquet
folders the batch writes, so nothing is copied. Registration is idempotent.
After a folder is overwritten the table is refreshed, because Spark caches the
file list of a table it has read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonelake.schema import (DEPARTMENT_SUMMARY_DDL, REFINED_DEPARTMENT_PATH,
                             REFINED_SEX_STATUS_PATH, SEX_STATUS_DDL)

DATABASE = "covid_refined"
TABLES = [
    ("resumen_departamental", DEPARTMENT_SUMMARY_DDL, REFINED_DEPARTMENT_PATH),
    ("resumen_sexo_estado", SEX_STATUS_DDL, REFINED_SEX_STATUS_PATH),
]


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_refined_tables(spark: SparkSession, lake: str, database: str = DATABASE) -> list[str]:
    """Create the database and both external tables if absent; returns their names."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote(lake + '/catalog/' + database)}")
    names = []
    for table, ddl, relative in TABLES:
        name = f"{database}.{table}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING PARQUET "
                  f"LOCATION {_quote(lake + '/' + relative)}")
        # A table registered for another lake moves to this one.
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote(lake + '/' + relative)}")
        spark.catalog.refreshTable(name)
        names.append(name)
    return names


def sql_query(spark: SparkSession, text: str, args: dict | None = None) -> DataFrame:
    """Ad-hoc SQL over the registered tables, with named parameter markers."""
    return spark.sql(text, args=args or {})


# Spark SQL: the departments with most cases and their share of all cases.
TOP_DEPARTMENTS_SPARK_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_casos_por_depto DESC, nombre_departamento ASC NULLS FIRST)
            AS INT) AS rank,
       nombre_departamento, total_casos_por_depto,
       total_casos_por_depto / SUM(total_casos_por_depto) OVER () AS share,
       edad_promedio_depto
FROM {table}
ORDER BY rank
LIMIT {limit}"""


def top_departments(spark: SparkSession, database: str = DATABASE, limit: int = 10) -> DataFrame:
    return spark.sql(TOP_DEPARTMENTS_SPARK_SQL.format(table=f"{database}.resumen_departamental",
                                                      limit=int(limit)))
