"""Publishing: SQL over the registered summaries and JSON Lines exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.functions.duckdb_rules import RECOVERY_DAYS_SQL, TRUSTED_LATEST_CTE
from zonelake.plans.refined import run_department_summary
from zonelake.plans.trusted import trusted_rows
from zonelake.session import lake_path, lake_root
from zonelake.sinks.catalog import register_refined_tables, top_departments
from zonelake.sinks.writers import write_json_lines

EXPORT_TRUSTED_PATH = "export/casos_unificado_jsonl"


def run_sql_top_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the department summary, register the refined tables and ask SQL for
    the ten departments with most cases."""
    run_department_summary(spark, tables_dir)
    register_refined_tables(spark, lake_root(spark))
    return top_departments(spark, limit=10)


# Reference SQL (DuckDB): top ten departments with their share of all cases.
SQL_TOP_DEPARTMENTS_SQL = f"""WITH {TRUSTED_LATEST_CTE.strip()},
s AS (SELECT nombre_departamento, count(*) AS total_casos_por_depto, avg(edad) AS edad_promedio_depto,
             coalesce(avg({RECOVERY_DAYS_SQL}), 0.0) AS dias FROM trusted GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_casos_por_depto DESC, nombre_departamento ASC NULLS FIRST) AS INTEGER)
         AS rank, nombre_departamento, total_casos_por_depto,
       total_casos_por_depto / sum(total_casos_por_depto) OVER () AS share, edad_promedio_depto
FROM s ORDER BY rank LIMIT 10"""


def export_json_lines(df: DataFrame, path: str) -> int:
    """Write one JSON object per row with every column present (NULL as null)."""
    return write_json_lines(df, path)


def run_export_trusted_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the trusted table as JSON Lines files and return the written lines."""
    path = lake_path(spark, EXPORT_TRUSTED_PATH)
    export_json_lines(trusted_rows(spark, tables_dir), path)
    return spark.read.text(path).select(F.col("value").alias("json"))
