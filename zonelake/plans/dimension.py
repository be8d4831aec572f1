"""The municipality dimension: snapshots, their history and the current table.

The dimension is small and fixed in size, but every job here is still written
as a distributed plan: snapshots are compared through joins keyed by
(stamp, code), never by collecting a snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonelake.operators.enrich import latest_snapshot, latest_stamp
from zonelake.operators.latest import extreme_row_per_key
from zonelake.schema import RAW_SNAPSHOTS_PATH, SNAPSHOT_PARTITION
from zonelake.session import lake_path
from zonelake.sinks.writers import overwrite_parquet, write_snapshot
from zonelake.sources.files import read_snapshot_folder
from zonelake.sources.tables import municipality_departments, snapshots, source_municipalities

STAMP = SNAPSHOT_PARTITION
DIMENSION_PATH = "trusted/municipios_dimension"
INGEST_LOG_PATH = "raw/rds/municipios_ingestas"


def stamp_of(instant: dt.datetime) -> str:
    """UTC ingest time as yyyyMMdd_HHmmss, which sorts in time order as text."""
    if instant.tzinfo is not None:
        instant = instant.astimezone(dt.timezone.utc)
    return instant.strftime("%Y%m%d_%H%M%S")


# ------------------------------------------------------------- latest snapshot

def run_latest_municipality_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the newest municipality snapshot."""
    return latest_snapshot(snapshots(spark, tables_dir))


# Reference SQL (DuckDB): rows of the newest snapshot.
LATEST_MUNICIPALITY_SNAPSHOT_SQL = """
SELECT * FROM municipios_snapshots WHERE date_ingesta = (SELECT max(date_ingesta) FROM municipios_snapshots)"""


# ------------------------------------------------------------- per-snapshot counts

def snapshot_counts(snaps: DataFrame) -> DataFrame:
    """Rows, distinct and repeated codes, NULL populations and total population per snapshot."""
    per_code = snaps.groupBy(STAMP, "cod_municipio").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(F.col("poblacion_total").isNull(), F.lit(1))).alias("_nulls"),
        F.sum("poblacion_total").alias("_pob"))
    out = per_code.groupBy(STAMP).agg(
        F.sum("_rows").alias("rows"),
        F.count("cod_municipio").alias("codigos"),
        F.count(F.when(F.col("cod_municipio").isNotNull() & (F.col("_rows") > 1), F.lit(1)))
        .alias("codigos_repetidos"),
        F.sum("_nulls").alias("poblacion_nula"),
        F.sum("_pob").alias("poblacion_total"))
    latest = F.max(STAMP).over(Window.partitionBy(F.lit(1)))
    return out.withColumn("es_ultimo", F.col(STAMP) == latest)


def run_snapshot_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, codes, repeated codes, NULL and total population per snapshot."""
    return snapshot_counts(snapshots(spark, tables_dir))


# Reference SQL (DuckDB): ingest history of the dimension.
SNAPSHOT_ROW_COUNTS_SQL = """
WITH c AS (SELECT date_ingesta, cod_municipio, count(*) AS n FROM municipios_snapshots GROUP BY 1, 2)
SELECT s.date_ingesta, count(*) AS rows, count(DISTINCT s.cod_municipio) AS codigos,
       (SELECT count(*) FROM c WHERE c.date_ingesta = s.date_ingesta AND c.cod_municipio IS NOT NULL AND c.n > 1)
         AS codigos_repetidos,
       count(*) FILTER (WHERE poblacion_total IS NULL) AS poblacion_nula,
       sum(poblacion_total) AS poblacion_total,
       s.date_ingesta = (SELECT max(date_ingesta) FROM municipios_snapshots) AS es_ultimo
FROM municipios_snapshots s GROUP BY s.date_ingesta"""


# ------------------------------------------------------------- one version per code and snapshot

def one_version_per_code(snaps: DataFrame) -> DataFrame:
    """Per (stamp, code) the row with greatest population, then greatest name (NULL lowest)."""
    return extreme_row_per_key(
        snaps.where(F.col("cod_municipio").isNotNull()).select(
            STAMP, "cod_municipio", "nombre_municipio", "poblacion_total"),
        [STAMP, "cod_municipio"], ["poblacion_total", "nombre_municipio"], greatest=True)


def _stamp_sequence(snaps: DataFrame) -> DataFrame:
    """(stamp, previous stamp, next stamp, index) over the distinct stamps."""
    w = Window.partitionBy(F.lit(1)).orderBy(STAMP)
    return (snaps.select(STAMP).distinct()
            .select(STAMP, F.lag(STAMP).over(w).alias("_prev"), F.lead(STAMP).over(w).alias("_next"),
                    F.row_number().over(w).alias("_idx")))


def snapshot_diff(snaps: DataFrame) -> DataFrame:
    """Codes added, removed or changed between each pair of consecutive snapshots."""
    rows = one_version_per_code(snaps)
    seq = _stamp_sequence(snaps)
    cur = rows.join(seq.select(STAMP, "_prev"), STAMP).where(F.col("_prev").isNotNull())
    prev = (rows.join(seq.select(STAMP, "_next"), STAMP).where(F.col("_next").isNotNull())
            .select(F.col("_next").alias("_cur_stamp"), F.col(STAMP).alias("_prev_stamp"),
                    F.col("cod_municipio").alias("_code"),
                    F.col("nombre_municipio").alias("old_nombre"),
                    F.col("poblacion_total").alias("old_poblacion")))
    j = cur.join(prev, (cur[STAMP] == prev["_cur_stamp"]) & (cur["cod_municipio"] == prev["_code"]),
                 "full_outer")
    stamp = F.coalesce(cur[STAMP], prev["_cur_stamp"])
    previous = F.coalesce(cur["_prev"], prev["_prev_stamp"])
    change = (F.when(cur["cod_municipio"].isNull(), F.lit("removed"))
              .when(prev["_code"].isNull(), F.lit("added"))
              .when(~cur["nombre_municipio"].eqNullSafe(prev["old_nombre"])
                    | ~cur["poblacion_total"].eqNullSafe(prev["old_poblacion"]), F.lit("changed")))
    out = j.select(stamp.alias(STAMP), previous.alias("previous_stamp"),
                   F.coalesce(cur["cod_municipio"], prev["_code"]).alias("cod_municipio"),
                   change.alias("change"), prev["old_nombre"],
                   cur["nombre_municipio"].alias("new_nombre"), prev["old_poblacion"],
                   cur["poblacion_total"].alias("new_poblacion"))
    return out.where(F.col("change").isNotNull())


def run_municipality_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes added, removed or changed between consecutive snapshots."""
    return snapshot_diff(snapshots(spark, tables_dir))


_ONE_VERSION_CTE = """
v AS (SELECT date_ingesta, cod_municipio, nombre_municipio, poblacion_total FROM (
        SELECT *, row_number() OVER (PARTITION BY date_ingesta, cod_municipio
               ORDER BY poblacion_total DESC NULLS LAST, nombre_municipio DESC NULLS LAST) AS rn
        FROM municipios_snapshots WHERE cod_municipio IS NOT NULL) WHERE rn = 1),
s AS (SELECT date_ingesta, lag(date_ingesta) OVER (ORDER BY date_ingesta) AS prev,
             row_number() OVER (ORDER BY date_ingesta) AS idx
      FROM (SELECT DISTINCT date_ingesta FROM municipios_snapshots))"""

# Reference SQL (DuckDB): changes between consecutive snapshots.
MUNICIPALITY_SNAPSHOT_DIFF_SQL = f"""
WITH {_ONE_VERSION_CTE.strip()},
pairs AS (SELECT date_ingesta AS cur, prev FROM s WHERE prev IS NOT NULL),
c AS (SELECT p.cur, p.prev, v.* FROM pairs p JOIN v ON v.date_ingesta = p.cur),
o AS (SELECT p.cur, p.prev, v.* FROM pairs p JOIN v ON v.date_ingesta = p.prev),
j AS (SELECT coalesce(c.cur, o.cur) AS date_ingesta, coalesce(c.prev, o.prev) AS previous_stamp,
             coalesce(c.cod_municipio, o.cod_municipio) AS cod_municipio,
             CASE WHEN c.cod_municipio IS NULL THEN 'removed' WHEN o.cod_municipio IS NULL THEN 'added'
                  WHEN c.nombre_municipio IS DISTINCT FROM o.nombre_municipio
                    OR c.poblacion_total IS DISTINCT FROM o.poblacion_total THEN 'changed' END AS change,
             o.nombre_municipio AS old_nombre, c.nombre_municipio AS new_nombre,
             o.poblacion_total AS old_poblacion, c.poblacion_total AS new_poblacion
      FROM c FULL JOIN o ON c.cur = o.cur AND c.cod_municipio = o.cod_municipio)
SELECT * FROM j WHERE change IS NOT NULL"""


# ------------------------------------------------------------- slowly changing history

def scd2_history(snaps: DataFrame) -> DataFrame:
    """One row per maximal run of consecutive snapshots where a code keeps the
    same name and population, with its validity range."""
    rows = one_version_per_code(snaps)
    seq = _stamp_sequence(snaps)
    indexed = rows.join(seq.select(STAMP, "_idx"), STAMP)
    w = Window.partitionBy("cod_municipio").orderBy("_idx")
    prev_idx = F.lag("_idx").over(w)
    same = ((prev_idx == F.col("_idx") - 1)
            & F.lag("nombre_municipio").over(w).eqNullSafe(F.col("nombre_municipio"))
            & F.lag("poblacion_total").over(w).eqNullSafe(F.col("poblacion_total")))
    starts = indexed.withColumn("_start", F.when(same, F.lit(0)).otherwise(F.lit(1)))
    runs = starts.withColumn("_run", F.sum("_start").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    spans = runs.groupBy("cod_municipio", "_run").agg(
        F.min(STAMP).alias("valid_from"), F.max("_idx").alias("_last"),
        F.first("nombre_municipio").alias("nombre_municipio"),
        F.first("poblacion_total").alias("poblacion_total"))
    after = seq.select((F.col("_idx") - 1).alias("_last"), F.col(STAMP).alias("valid_to"))
    out = spans.join(after, "_last", "left")
    return out.select("cod_municipio", "nombre_municipio", "poblacion_total", "valid_from",
                      "valid_to", F.col("valid_to").isNull().alias("is_current"))


def run_municipality_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity ranges per code, one version per unchanged run of snapshots."""
    return scd2_history(snapshots(spark, tables_dir))


# Reference SQL (DuckDB): validity ranges per code.
MUNICIPALITY_SCD2_SQL = f"""
WITH {_ONE_VERSION_CTE.strip()},
i AS (SELECT v.*, s.idx FROM v JOIN s USING (date_ingesta)),
m AS (SELECT *, CASE WHEN lag(idx) OVER w = idx - 1
                      AND lag(nombre_municipio) OVER w IS NOT DISTINCT FROM nombre_municipio
                      AND lag(poblacion_total) OVER w IS NOT DISTINCT FROM poblacion_total THEN 0 ELSE 1 END AS st
      FROM i WINDOW w AS (PARTITION BY cod_municipio ORDER BY idx)),
r AS (SELECT *, sum(st) OVER (PARTITION BY cod_municipio ORDER BY idx) AS run FROM m),
g AS (SELECT cod_municipio, run, min(date_ingesta) AS valid_from, max(idx) AS last,
             any_value(nombre_municipio) AS nombre_municipio, any_value(poblacion_total) AS poblacion_total
      FROM r GROUP BY 1, 2)
SELECT g.cod_municipio, g.nombre_municipio, g.poblacion_total, g.valid_from, s.date_ingesta AS valid_to,
       s.date_ingesta IS NULL AS is_current
FROM g LEFT JOIN s ON s.idx = g.last + 1"""


# ------------------------------------------------------------- duplicate keys

def duplicate_keys(snaps: DataFrame, source: DataFrame) -> DataFrame:
    """Codes held by two or more rows in a snapshot or in the source table."""
    version = F.count_distinct(F.struct("nombre_municipio", "poblacion_total"))
    in_snaps = (snaps.where(F.col("cod_municipio").isNotNull())
                .groupBy(STAMP, "cod_municipio")
                .agg(F.count(F.lit(1)).alias("copies"), version.alias("distinct_versions"))
                .select(F.lit("snapshot").alias("origen"), STAMP, "cod_municipio", "copies",
                        "distinct_versions"))
    in_source = (source.where(F.col("cod_municipio").isNotNull())
                 .groupBy("cod_municipio")
                 .agg(F.count(F.lit(1)).alias("copies"), version.alias("distinct_versions"))
                 .select(F.lit("fuente").alias("origen"), F.lit(None).cast("string").alias(STAMP),
                         "cod_municipio", "copies", "distinct_versions"))
    return in_snaps.unionByName(in_source).where(F.col("copies") >= 2)


def run_duplicate_municipality_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes held more than once in a snapshot or in the source table."""
    return duplicate_keys(snapshots(spark, tables_dir), source_municipalities(spark, tables_dir))


# Reference SQL (DuckDB): codes held more than once.
DUPLICATE_MUNICIPALITY_KEYS_SQL = """
SELECT 'snapshot' AS origen, date_ingesta, cod_municipio, count(*) AS copies,
       count(DISTINCT (nombre_municipio, poblacion_total)) AS distinct_versions
FROM municipios_snapshots WHERE cod_municipio IS NOT NULL GROUP BY 2, 3 HAVING count(*) >= 2
UNION ALL
SELECT 'fuente', NULL, cod_municipio, count(*), count(DISTINCT (nombre_municipio, poblacion_total))
FROM municipios_fuente WHERE cod_municipio IS NOT NULL GROUP BY 3 HAVING count(*) >= 2"""


# ------------------------------------------------------------- upsert into the dimension

def merge_dimension(current: DataFrame, source: DataFrame) -> DataFrame:
    """Merge a source table into the current dimension, keyed by code.

    A code in the source takes its source values ('fuente'); of repeated source
    rows the latest ``actualizado`` wins, then greatest population, then name.
    A code only in the current dimension keeps its values ('snapshot'). Nothing
    is deleted, and merging the same source again changes nothing.
    """
    src = extreme_row_per_key(
        source.where(F.col("cod_municipio").isNotNull())
        .select("cod_municipio", "nombre_municipio", "poblacion_total", "actualizado"),
        ["cod_municipio"], ["actualizado", "poblacion_total", "nombre_municipio"])
    cur_cols = ["cod_municipio", "nombre_municipio", "poblacion_total"]
    cur = extreme_row_per_key(current.where(F.col("cod_municipio").isNotNull()).select(*cur_cols),
                              ["cod_municipio"], ["poblacion_total", "nombre_municipio"])
    s = src.select(*[F.col(c).alias("s_" + c) for c in cur_cols])
    j = cur.join(s, cur["cod_municipio"] == s["s_cod_municipio"], "full_outer")
    from_source = F.col("s_cod_municipio").isNotNull()
    return j.select(
        F.coalesce("s_cod_municipio", "cod_municipio").alias("cod_municipio"),
        F.when(from_source, F.col("s_nombre_municipio")).otherwise(F.col("nombre_municipio"))
        .alias("nombre_municipio"),
        F.when(from_source, F.col("s_poblacion_total")).otherwise(F.col("poblacion_total"))
        .alias("poblacion_total"),
        F.when(from_source, F.lit("fuente")).otherwise(F.lit("snapshot")).alias("origen"))


def run_upsert_municipality_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the source into the latest snapshot, write the dimension, return it."""
    merged = merge_dimension(latest_snapshot(snapshots(spark, tables_dir)),
                             source_municipalities(spark, tables_dir))
    path = lake_path(spark, DIMENSION_PATH)
    overwrite_parquet(merged, path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB): merged dimension.
UPSERT_MUNICIPALITY_DIMENSION_SQL = """
WITH latest AS (SELECT * FROM municipios_snapshots
                WHERE date_ingesta = (SELECT max(date_ingesta) FROM municipios_snapshots)),
c AS (SELECT cod_municipio, nombre_municipio, poblacion_total FROM (
        SELECT *, row_number() OVER (PARTITION BY cod_municipio
               ORDER BY poblacion_total DESC NULLS LAST, nombre_municipio DESC NULLS LAST) AS rn
        FROM latest WHERE cod_municipio IS NOT NULL) WHERE rn = 1),
f AS (SELECT cod_municipio, nombre_municipio, poblacion_total FROM (
        SELECT *, row_number() OVER (PARTITION BY cod_municipio ORDER BY actualizado DESC NULLS LAST,
               poblacion_total DESC NULLS LAST, nombre_municipio DESC NULLS LAST) AS rn
        FROM municipios_fuente WHERE cod_municipio IS NOT NULL) WHERE rn = 1)
SELECT coalesce(f.cod_municipio, c.cod_municipio) AS cod_municipio,
       CASE WHEN f.cod_municipio IS NOT NULL THEN f.nombre_municipio ELSE c.nombre_municipio END,
       CASE WHEN f.cod_municipio IS NOT NULL THEN f.poblacion_total ELSE c.poblacion_total END,
       CASE WHEN f.cod_municipio IS NOT NULL THEN 'fuente' ELSE 'snapshot' END AS origen
FROM c FULL JOIN f ON c.cod_municipio = f.cod_municipio"""


# ------------------------------------------------------------- ingest a snapshot

def ingest_snapshot(spark: SparkSession, source: DataFrame, root: str,
                    stamp: str | None = None) -> tuple[str, int]:
    """Copy a whole source table into ``root/date_ingesta=<stamp>/``.

    The stamp defaults to the run's start in UTC. Only a snapshot with the same
    stamp is replaced; a source with zero rows writes nothing. Returns the stamp
    and the rows copied.
    """
    stamp = stamp or stamp_of(dt.datetime.now(dt.timezone.utc))
    return stamp, write_snapshot(source, root, stamp)


def run_ingest_municipality_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot the source table into the raw zone and return the new snapshot.

    The log of ingests gains the stamp and its rows. An empty source gives no snapshot and no rows.
    """
    root = lake_path(spark, RAW_SNAPSHOTS_PATH)
    source = source_municipalities(spark, tables_dir)
    stamp, rows = ingest_snapshot(spark, source, root)
    (spark.createDataFrame([(stamp, rows)], f"{STAMP} string, filas bigint")
     .write.mode("append").parquet(lake_path(spark, INGEST_LOG_PATH)))
    if not rows:
        return source.withColumn(STAMP, F.lit(stamp))
    new = spark.read.option("basePath", root).parquet(f"{root}/{STAMP}={stamp}")
    return new.withColumn(STAMP, F.lit(stamp))


# ------------------------------------------------------------- population drift

def population_drift(snaps: DataFrame) -> DataFrame:
    """Per code of the latest snapshot: its population in the first snapshot that
    held it and in the latest one, the change and the relative change."""
    rows = one_version_per_code(snaps)
    latest = latest_stamp(snaps)
    per_code = rows.groupBy("cod_municipio").agg(
        F.min(STAMP).alias("primer_stamp"),
        F.min_by("poblacion_total", F.col(STAMP)).alias("poblacion_inicial"),
        F.max_by("poblacion_total", F.col(STAMP)).alias("poblacion_actual"),
        F.max(STAMP).alias("_last"))
    change = F.col("poblacion_actual") - F.col("poblacion_inicial")
    return (per_code.where(F.col("_last") == F.lit(latest))
            .select("cod_municipio", "primer_stamp", "poblacion_inicial", "poblacion_actual",
                    change.alias("cambio"),
                    F.when(F.col("poblacion_inicial") > 0, change / F.col("poblacion_inicial"))
                    .alias("cambio_relativo")))


def run_municipality_snapshot_population_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population of each current code in its first snapshot and now."""
    return population_drift(snapshots(spark, tables_dir))


# Reference SQL (DuckDB): population change per code between its first and the latest snapshot.
MUNICIPALITY_SNAPSHOT_POPULATION_DRIFT_SQL = f"""
WITH {_ONE_VERSION_CTE.strip()},
p AS (SELECT cod_municipio, min(date_ingesta) AS primer_stamp, max(date_ingesta) AS last_stamp,
             arg_min_null(poblacion_total, date_ingesta) AS poblacion_inicial,
             arg_max_null(poblacion_total, date_ingesta) AS poblacion_actual
      FROM v GROUP BY 1)
SELECT cod_municipio, primer_stamp, poblacion_inicial, poblacion_actual,
       poblacion_actual - poblacion_inicial AS cambio,
       CASE WHEN poblacion_inicial > 0 THEN (poblacion_actual - poblacion_inicial) / poblacion_inicial END
         AS cambio_relativo
FROM p WHERE last_stamp = (SELECT max(date_ingesta) FROM municipios_snapshots)"""


# ------------------------------------------------------------- population drift per department

def department_population_drift(snaps: DataFrame, departments: DataFrame) -> DataFrame:
    """Population per department in each snapshot against the one before.

    The change counts only municipalities whose population is known in both, so that
    new, vanished or unknown ones do not pass as growth. Municipalities without a
    known department form the department NULL.
    """
    held = (snaps.where(F.col("cod_municipio").isNotNull())
            .groupBy(STAMP, "cod_municipio").agg(F.max("poblacion_total").alias("_people")))
    # Each snapshot stands once as the later and once as the earlier of a pair.
    pairs = F.explode(F.array(F.struct(F.col(STAMP).alias("later"), F.lit(True).alias("is_later")),
                              F.struct(F.col("_next").alias("later"), F.lit(False).alias("is_later"))))
    stamps = _stamp_sequence(snaps)
    sides = held.join(stamps.select(STAMP, "_next"), STAMP).select("cod_municipio", "_people", pairs.alias("_pair"))
    per_code = sides.groupBy(F.col("_pair.later").alias("_later"), "cod_municipio").agg(
        F.max(F.when(~F.col("_pair.is_later"), F.col("_people"))).alias("_before"),
        F.max(F.when(F.col("_pair.is_later"), F.col("_people"))).alias("_now"))
    in_both = F.col("_before").isNotNull() & F.col("_now").isNotNull()
    change = F.sum(F.when(in_both, F.col("_now") - F.col("_before")))
    before = F.sum(F.when(in_both, F.col("_before")))
    return (per_code.join(departments.select("cod_municipio", "cod_departamento"), "cod_municipio", "left")
            .join(stamps.where(F.col("_prev").isNotNull()), F.col("_later") == F.col(STAMP))
            .groupBy(STAMP, F.col("_prev").alias("previous_stamp"), "cod_departamento")
            .agg(F.sum("_before").alias("poblacion_previa"), F.sum("_now").alias("poblacion"),
                 F.count(F.when(in_both, 1)).alias("municipios_comparados"), change.alias("cambio"),
                 F.when(before != 0, change / before).alias("cambio_relativo")))


def run_department_population_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population change per department between consecutive snapshots."""
    return department_population_drift(snapshots(spark, tables_dir), municipality_departments(spark, tables_dir))


# Reference SQL (DuckDB): population change per department between consecutive snapshots.
DEPARTMENT_POPULATION_DRIFT_SQL = """
WITH t AS (SELECT date_ingesta AS s, lag(date_ingesta) OVER (ORDER BY date_ingesta) AS p
           FROM (SELECT DISTINCT date_ingesta FROM municipios_snapshots)),
v AS (SELECT date_ingesta AS s, cod_municipio AS c, max(poblacion_total) AS n FROM municipios_snapshots
      WHERE cod_municipio IS NOT NULL GROUP BY 1, 2),
k AS (SELECT t.s, t.p, v.c FROM t JOIN v ON v.s = t.s OR v.s = t.p WHERE t.p IS NOT NULL GROUP BY ALL),
j AS (SELECT k.*, a.n AS before, b.n AS now, cod_departamento AS dep FROM k
      LEFT JOIN v a ON a.s = k.p AND a.c = k.c LEFT JOIN v b ON b.s = k.s AND b.c = k.c
      LEFT JOIN municipios_departamentos m ON m.cod_municipio = k.c)
SELECT s AS date_ingesta, p AS previous_stamp, dep AS cod_departamento, sum(before) AS poblacion_previa,
       sum(now) AS poblacion, count(now - before) AS municipios_comparados, sum(now - before) AS cambio,
       sum(now - before) / nullif(sum(before) FILTER (WHERE now IS NOT NULL), 0) AS cambio_relativo
FROM j GROUP BY 1, 2, 3"""
