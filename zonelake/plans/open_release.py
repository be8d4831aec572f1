"""Case records for open use, coarsened until nobody stands out.

Every published combination of attributes is shared by at least ``k`` cases. Place,
age band and sex are given up in stages: a stage only sees the cases that the one
before could not release.

The release is built from counts, not from case rows. Cases that agree in
everything published are one count, which is written out again as that many equal
rows. So nothing but the listed columns can reach the output, and a combination
held by a large share of all cases is one small row until the very end.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.functions.duckdb_rules import BAND_SQL, dept_sql, int_sql
from zonelake.functions.rules import age_band, department_name, lenient_int
from zonelake.operators.latest import latest_delivery_per_case
from zonelake.plans.deliveries import LATEST_PER_CASE_CTE
from zonelake.session import lake_path, stored
from zonelake.sinks.writers import overwrite_parquet
from zonelake.sources.tables import raw_cases

log = logging.getLogger(__name__)

RELEASE_PATH = "refined/casos_abiertos/registros"
REPORT_PATH = "refined/casos_abiertos/informe"
ATTRIBUTES = ["departamento", "municipio", "banda", "sexo"]
# What each level publishes; the attributes it lacks become NULL.
LEVELS = [ATTRIBUTES, ["departamento", "banda", "sexo"], ["departamento"]]
# Rows that one task writes out of one count.
ROWS_PER_TASK_ROW = 100_000


@dataclass(frozen=True)
class Release:
    path: str
    released: int
    withheld: int


def attribute_counts(raw: DataFrame) -> DataFrame:
    """Distinct cases, at their latest delivery, per attributes and outcome (``_n``)."""
    cases = latest_delivery_per_case(raw.select(
        "id_caso", "llegada", "archivo", "fila", "nombre_departamento", "codigo_dane_municipio", "edad",
        "sexo", "recuperado"))
    return cases.groupBy(
        department_name("nombre_departamento").alias("departamento"),
        F.col("codigo_dane_municipio").alias("municipio"),
        age_band(lenient_int("edad")).alias("banda"), "sexo", "recuperado").agg(F.count(F.lit(1)).alias("_n"))


def assign_levels(counts: DataFrame, k: int = 5) -> DataFrame:
    """Each count with the first level (``nivel``) at which at least ``k`` cases left share its
    attributes; NULL where no level does."""
    leveled = counts.withColumn("nivel", F.lit(None).cast("int"))
    for level, shared in enumerate(LEVELS):
        left = F.when(F.col("nivel").isNull(), F.col("_n")).otherwise(0)
        group = leveled.groupBy(*[F.col(c).alias(f"_{c}") for c in shared]).agg(F.sum(left).alias("_left"))
        same: Column = F.lit(True)
        for c in shared:
            same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
        leveled = (leveled.join(group.where(F.col("_left") >= k), same, "left")
                   .withColumn("nivel", F.coalesce("nivel", F.when(F.col("_left").isNotNull(), F.lit(level))))
                   .select(*counts.columns, "nivel"))
    return leveled


def released_rows(leveled: DataFrame) -> DataFrame:
    """One row per released case, with the attributes that its level publishes."""
    shown = [F.when(F.col("nivel").isin([i for i, kept in enumerate(LEVELS) if c in kept]), F.col(c)).alias(c)
             for c in ATTRIBUTES]
    whole = leveled.where(F.col("nivel").isNotNull()).select("nivel", *shown, "recuperado", "_n")
    # A large count is dealt to many tasks before its rows are written out.
    pieces = (whole.withColumn("_from", F.explode(F.sequence(F.lit(0), F.col("_n") - 1, F.lit(ROWS_PER_TASK_ROW))))
              .withColumn("_rows", F.least(F.col("_n") - F.col("_from"), F.lit(ROWS_PER_TASK_ROW)).cast("int"))
              .repartition("_from", *ATTRIBUTES, "recuperado"))
    return (pieces.withColumn("_one", F.explode(F.array_repeat(F.lit(1), F.col("_rows"))))
            .select("nivel", *ATTRIBUTES, "recuperado"))


def publish_cases(raw: DataFrame, path: str, k: int = 5) -> Release:
    """Overwrite ``path`` with the release; returns how many cases it holds and how many were withheld."""
    leveled = stored(assign_levels(stored(attribute_counts(raw)), k))
    withheld = leveled.where(F.col("nivel").isNull()).agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]
    return Release(path, overwrite_parquet(released_rows(leveled), path), int(withheld))


def run_publish_k_anonymous_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the coarsened case records; a report beside them holds both counts."""
    release = publish_cases(raw_cases(spark, tables_dir), lake_path(spark, RELEASE_PATH))
    log.info("released %d cases, withheld %d", release.released, release.withheld)
    overwrite_parquet(spark.createDataFrame([(release.released, release.withheld)],
                                            "publicados bigint, retenidos bigint"), lake_path(spark, REPORT_PATH))
    return spark.read.parquet(release.path)


# Reference SQL (DuckDB): case records released at the finest level that at least five cases share.
PUBLISH_K_ANONYMOUS_CASES_SQL = f"""
WITH {LATEST_PER_CASE_CTE},
a AS (SELECT {dept_sql('nombre_departamento')} AS d, codigo_dane_municipio AS m, {int_sql('edad')} AS e, sexo AS s,
             recuperado AS r FROM latest),
b AS (SELECT d, m, {BAND_SQL} AS b, s, r FROM a),
l0 AS (SELECT *, count(*) OVER (PARTITION BY d, m, b, s) AS n FROM b),
l1 AS (SELECT * EXCLUDE (n), count(*) OVER (PARTITION BY d, b, s) AS n FROM l0 WHERE n < 5),
l2 AS (SELECT * EXCLUDE (n), count(*) OVER (PARTITION BY d) AS n FROM l1 WHERE n < 5)
SELECT 0 AS nivel, d AS departamento, m AS municipio, b AS banda, s AS sexo, r AS recuperado FROM l0 WHERE n >= 5
UNION ALL SELECT 1, d, NULL, b, s, r FROM l1 WHERE n >= 5
UNION ALL SELECT 2, d, NULL, NULL, NULL, r FROM l2 WHERE n >= 5"""
