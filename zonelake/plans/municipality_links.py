"""Linking raw cases to municipalities when the delivered code fails.

The trusted join needs the exact code. A code may be missing or misspelt while the
row still names its municipality, so each distinct combination of code, department
and name is resolved by the first rule that gives an answer: the exact code, the
cleaned code, then a name that only one municipality of that department has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.functions.rules import clean_code, code_text, department_name
from zonelake.operators.enrich import broadcast_if_small, latest_snapshot
from zonelake.plans.quality import CLEAN_CODE_SQL
from zonelake.sources.tables import municipality_departments, raw_cases, snapshots

PLACE = ["codigo_dane_municipio", "cod_divipola_depto", "nombre_municipio"]


def unique_names(snapshot: DataFrame, departments: DataFrame) -> DataFrame:
    """Names that exactly one municipality of a department has: ``_dept``, ``_name`` and ``_named``.

    Names compare as departments do: in lower case, without outer spaces.
    """
    named = snapshot.join(departments.select("cod_municipio", F.col("cod_departamento").alias("_dept")), "cod_municipio")
    return (named.groupBy("_dept", department_name("nombre_municipio").alias("_name"))
            .agg(F.min("cod_municipio").alias("_named"), F.max("cod_municipio").alias("_last"))
            .where(F.col("_name").isNotNull() & (F.col("_named") == F.col("_last"))).drop("_last"))


def resolve_municipalities(raw: DataFrame, snaps: DataFrame, departments: DataFrame) -> DataFrame:
    """Each distinct code, department and name of the raw rows with its municipality.

    ``metodo`` tells the rule that resolved it ('codigo', 'codigo_limpio', 'nombre'),
    or 'ninguno', also for names that several municipalities share. ``filas`` counts
    the raw rows, each once.
    """
    places = raw.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("filas"))
    snapshot = latest_snapshot(snaps).where(F.col("cod_municipio").isNotNull())
    codes = snapshot.select("cod_municipio").distinct()

    def codes_as(text: str, number: str) -> DataFrame:
        return broadcast_if_small(codes.select(code_text("cod_municipio").alias(text),
                                               F.col("cod_municipio").alias(number)))

    names = broadcast_if_small(unique_names(snapshot, departments))
    joined = (places.join(codes_as("_text", "_exact"), F.col(PLACE[0]) == F.col("_text"), "left")
              .join(codes_as("_clean_text", "_clean"), clean_code(PLACE[0]) == F.col("_clean_text"), "left")
              .join(names, (F.col(PLACE[1]) == F.col("_dept")) & (department_name(PLACE[2]) == F.col("_name")), "left"))
    method = (F.when(F.col("_exact").isNotNull(), "codigo").when(F.col("_clean").isNotNull(), "codigo_limpio")
              .when(F.col("_named").isNotNull(), "nombre").otherwise("ninguno"))
    return joined.select(*PLACE, "filas", F.coalesce("_exact", "_clean", "_named").alias("cod_municipio"),
                         method.alias("metodo"))


def run_resolve_case_municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipality of each distinct code, department and name of the raw cases, and how it was found."""
    return resolve_municipalities(raw_cases(spark, tables_dir), snapshots(spark, tables_dir),
                                  municipality_departments(spark, tables_dir))


# Reference SQL (DuckDB): municipality by exact code, cleaned code or unique name.
RESOLVE_CASE_MUNICIPALITIES_SQL = f"""
WITH s AS (SELECT * FROM municipios_snapshots WHERE cod_municipio IS NOT NULL
           AND date_ingesta = (SELECT max(date_ingesta) FROM municipios_snapshots)),
c AS (SELECT DISTINCT cod_municipio AS cod, CAST(cod_municipio AS VARCHAR) AS t FROM s),
n AS (SELECT cod_departamento AS dep, trim(lower(nombre_municipio), ' ') AS name, min(cod_municipio) AS cod
      FROM s JOIN municipios_departamentos USING (cod_municipio)
      GROUP BY 1, 2 HAVING count(DISTINCT cod_municipio) = 1),
p AS (SELECT codigo_dane_municipio AS code, cod_divipola_depto AS dep, nombre_municipio AS name, count(*) AS filas
      FROM casos_raw GROUP BY 1, 2, 3)
SELECT p.code AS codigo_dane_municipio, p.dep AS cod_divipola_depto, p.name AS nombre_municipio, p.filas,
       coalesce(a.cod, b.cod, n.cod) AS cod_municipio,
       CASE WHEN a.cod IS NOT NULL THEN 'codigo' WHEN b.cod IS NOT NULL THEN 'codigo_limpio'
            WHEN n.cod IS NOT NULL THEN 'nombre' ELSE 'ninguno' END AS metodo
FROM p LEFT JOIN c a ON a.t = p.code LEFT JOIN c b ON b.t = {CLEAN_CODE_SQL.format(c='p.code')}
LEFT JOIN n ON n.dep = p.dep AND n.name = trim(lower(p.name), ' ')"""
