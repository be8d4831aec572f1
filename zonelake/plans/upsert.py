"""Keyed merge of raw deliveries into a current-cases table.

The target holds one row per case id: the version with the greatest
(llegada, archivo, fila) seen so far, cleaned by the trusted rules. Because the
winner is a maximum, merging deliveries in any order, or one delivery twice,
gives the same table.

Case ids are dealt into hash buckets. A merge reads only the buckets of the ids it
brings and rewrites only those in which something changes, so its cost follows the
delivery, not the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.functions.duckdb_rules import date_sql, dept_sql, int_sql
from zonelake.functions.rules import code_text, department_name, lenient_date, lenient_int
from zonelake.operators.enrich import BROADCAST_MAX_ROWS
from zonelake.operators.latest import latest_delivery_per_case
from zonelake.session import lake_path, source_tag, stored
from zonelake.sinks.buckets import BucketTable
from zonelake.sources.tables import raw_cases

UPSERT_PATH = "trusted/casos_actuales"
KEY = "id_caso"
ORDER = ["llegada", "archivo", "fila"]
CURRENT_COLUMNS = ["id_caso", "llegada", "archivo", "codigo_dane_municipio", "fecha_notificacion",
                   "nombre_departamento", "edad", "recuperado", "estado", "sexo",
                   "fecha_diagnostico", "fecha_recuperacion", "fecha_muerte"]
DATA_DDL = ("id_caso string, llegada timestamp, archivo string, fila bigint, codigo_dane_municipio string, "
            "fecha_notificacion date, nombre_departamento string, edad int, recuperado string, estado string, "
            "sexo string, fecha_diagnostico string, fecha_recuperacion string, fecha_muerte string")

# Reference SQL (DuckDB): each case id at its newest delivery, cleaned.
UPSERT_TRUSTED_CASES_SQL = f"""
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_caso
           ORDER BY llegada DESC, archivo DESC, fila DESC) AS rn FROM casos_raw WHERE id_caso IS NOT NULL)
           WHERE rn = 1)
SELECT id_caso, llegada, archivo, codigo_dane_municipio, {date_sql('fecha_notificacion')} AS fecha_notificacion,
       {dept_sql('nombre_departamento')} AS nombre_departamento, {int_sql('edad')} AS edad, recuperado, estado,
       sexo, fecha_diagnostico, fecha_recuperacion, fecha_muerte
FROM l"""


def current_version_rows(raw: DataFrame) -> DataFrame:
    """A delivery reduced to its newest row per case id, cleaned; keeps ``fila``
    for tie-breaking against later deliveries."""
    latest = latest_delivery_per_case(raw.select(
        KEY, "llegada", "archivo", "fila", "codigo_dane_municipio", "fecha_notificacion",
        "nombre_departamento", "edad", "recuperado", "estado", "sexo", "fecha_diagnostico",
        "fecha_recuperacion", "fecha_muerte"))
    return latest.select(
        KEY, "llegada", "archivo", "fila",
        code_text("codigo_dane_municipio").alias("codigo_dane_municipio"),
        lenient_date("fecha_notificacion").alias("fecha_notificacion"),
        department_name("nombre_departamento").alias("nombre_departamento"),
        lenient_int("edad").alias("edad"),
        "recuperado", "estado", "sexo", "fecha_diagnostico", "fecha_recuperacion", "fecha_muerte")


class CurrentCases(BucketTable):
    """A current-cases table in hash buckets, of which a merge rewrites only those it changes."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 32):
        super().__init__(spark, root, DATA_DDL, KEY, buckets)

    def merge(self, delivery_raw: DataFrame, max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> list[int]:
        """Merge one delivery: newer rows replace older ones. Returns the buckets rewritten.

        A delivery without news writes nothing. One within the broadcast bound is
        sent to the buckets it touches, so these are never shuffled for the comparison.
        """
        incoming = stored(current_version_rows(delivery_raw).withColumn("bucket", self.bucket()))
        rows, touched = incoming.agg(F.count(F.lit(1)), F.collect_set("bucket")).first()
        hint = F.broadcast if rows <= max_broadcast_rows else (lambda df: df)
        version = F.struct(*ORDER)
        offered = incoming.select(F.col(KEY).alias("_key"), version.alias("_offered"))
        # Ids for which the table already has a row at least as new.
        stale = (self.rows(touched).select(KEY, version.alias("_held"))
                 .join(hint(offered), F.col(KEY) == F.col("_key")).where(F.col("_held") >= F.col("_offered")).select(KEY))
        winners = stored(incoming.join(hint(stale), KEY, "left_anti").select(*incoming.columns))
        changed = sorted(winners.agg(F.collect_set("bucket")).first()[0])
        if changed:
            self.replace(winners, changed, hint)
        return changed

    def current(self) -> DataFrame:
        """One row per case id: its newest version."""
        return self.rows().select(*CURRENT_COLUMNS)


def run_upsert_trusted_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the deliveries in four waves of arrival, then merge the last wave
    again (which changes nothing), and return the current-cases table."""
    raw = raw_cases(spark, tables_dir)
    table = CurrentCases(spark, lake_path(spark, f"{UPSERT_PATH}/{source_tag(tables_dir)}"))
    bounds = raw.select(F.percentile_approx(F.unix_micros("llegada"), [0.25, 0.5, 0.75], 1000)).first()[0] or []
    edges = [None, *bounds, None]
    waves = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        t = F.unix_micros("llegada")
        if lo is not None:
            cond = cond & (t > F.lit(lo))
        if hi is not None:
            cond = cond & (t <= F.lit(hi))
        waves.append(raw.where(cond))
    for wave in waves:
        table.merge(wave)
    table.merge(waves[-1])
    return table.current()
