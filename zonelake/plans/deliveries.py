"""Analytics over the raw case rows as delivered: delays, re-sends, per-file
reconciliation, imported cases and approximate counts at full scale.

These jobs read ``casos_raw`` directly, without the municipality join, and
apply only the trusted rules they need (date, age and department cleaning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonelake.functions.duckdb_rules import date_sql, dept_sql, int_sql
from zonelake.functions.rules import (age_band, age_in_years, code_text, count_where, counted_recovery_days,
                                      day_span, department_name, lenient_date, lenient_int)
from zonelake.operators.enrich import BROADCAST_MAX_ROWS, latest_snapshot
from zonelake.operators.latest import latest_delivery_per_case
from zonelake.plans.refined import department_order, summarize_departments
from zonelake.schema import DECEASED
from zonelake.session import stored, tasks_for
from zonelake.sources.tables import raw_cases, sent_files, snapshots

DEPT = "nombre_departamento"


def landing_date(ts) -> F.Column:
    """Calendar date of a landing instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def report_delay(raw: DataFrame) -> F.Column:
    """Days from the parsed web report date to the landing date of its file."""
    return F.datediff(landing_date(F.col("llegada")), lenient_date("fecha_reporte_web"))


_DELAY_SQL = (f"date_diff('day', {date_sql('fecha_reporte_web')}, "
              f"CAST(timezone('UTC', llegada) AS DATE))")


# ------------------------------------------------------------- report delay

def report_delay_distribution(raw: DataFrame) -> DataFrame:
    """Rows per delay in days and the cumulative share up to each delay."""
    hist = (raw.select(report_delay(raw).alias("dias_retraso"))
            .where(F.col("dias_retraso").isNotNull())
            .groupBy("dias_retraso").agg(F.count(F.lit(1)).alias("rows")))
    # One row per distinct delay: a global window over the histogram is small.
    w_cum = Window.orderBy("dias_retraso").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("rows").over(Window.partitionBy(F.lit(1)))
    return hist.select("dias_retraso", "rows", (F.sum("rows").over(w_cum) / total).alias("cum_share"))


def run_report_delay_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per delivery delay (report date to landing date) with the cumulative share."""
    return report_delay_distribution(raw_cases(spark, tables_dir))


# Reference SQL (DuckDB): distribution of delivery delay in days.
REPORT_DELAY_DISTRIBUTION_SQL = f"""
WITH d AS (SELECT {_DELAY_SQL} AS dias_retraso FROM casos_raw),
h AS (SELECT dias_retraso, count(*) AS rows FROM d WHERE dias_retraso IS NOT NULL GROUP BY 1)
SELECT dias_retraso, rows, sum(rows) OVER (ORDER BY dias_retraso) / sum(rows) OVER () AS cum_share FROM h"""


# ------------------------------------------------------------- late arrivals

def late_arrivals(raw: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per delivery date: rows, dated rows, rows later than a week, the largest
    delay and the distinct report dates among late rows."""
    t = raw.select("columna_extra_date", report_delay(raw).alias("d"),
                   lenient_date("fecha_reporte_web").alias("rep"))
    late = F.col("d") > late_after_days
    return t.groupBy("columna_extra_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("d").alias("dated_rows"),
        count_where(late).alias("late_rows"),
        F.max("d").alias("max_delay"),
        F.count_distinct(F.when(late, F.col("rep"))).alias("late_report_dates"))


def run_late_arrivals_by_delivery_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery date: rows, dated rows, rows later than a week and their report dates."""
    return late_arrivals(raw_cases(spark, tables_dir))


# Reference SQL (DuckDB): late rows per delivery date.
LATE_ARRIVALS_BY_DELIVERY_DATE_SQL = f"""
WITH t AS (SELECT columna_extra_date, {_DELAY_SQL} AS d, {date_sql('fecha_reporte_web')} AS rep FROM casos_raw)
SELECT columna_extra_date, count(*) AS rows, count(d) AS dated_rows,
       count(*) FILTER (WHERE d > 7) AS late_rows, max(d) AS max_delay,
       count(DISTINCT CASE WHEN d > 7 THEN rep END) AS late_report_dates
FROM t GROUP BY 1"""


# ------------------------------------------------------------- imported cases

def imported_cases(raw: DataFrame) -> DataFrame:
    """Imported rows, distinct cases and distinct dead cases per origin country."""
    imp = raw.where(F.col("tipo_contagio") == F.lit("Importado"))
    return imp.groupBy("cod_iso_pais", "nombre_pais").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id_caso").alias("casos"),
        F.count_distinct(F.when(F.col("recuperado") == F.lit(DECEASED), F.col("id_caso")))
        .alias("fallecidos"))


def run_imported_cases_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imported rows, distinct cases and distinct dead cases per origin country."""
    return imported_cases(raw_cases(spark, tables_dir))


# Reference SQL (DuckDB): imported cases per origin country.
IMPORTED_CASES_BY_COUNTRY_SQL = """
SELECT cod_iso_pais, nombre_pais, count(*) AS rows, count(DISTINCT id_caso) AS casos,
       count(DISTINCT CASE WHEN recuperado = 'Fallecido' THEN id_caso END) AS fallecidos
FROM casos_raw WHERE tipo_contagio = 'Importado' GROUP BY 1, 2"""


# ------------------------------------------------------------- symptom to diagnosis

def symptom_to_diagnosis(raw: DataFrame) -> DataFrame:
    """Mean, population spread and negatives of onset-to-diagnosis days per department."""
    t = (raw.select(department_name(DEPT).alias(DEPT),
                    day_span("fecha_diagnostico", "fecha_inicio_sintomas").alias("d"))
         .where(F.col("d").isNotNull()))
    return t.groupBy(DEPT).agg(F.count(F.lit(1)).alias("n"), F.avg("d").alias("media"),
                               F.stddev_pop("d").alias("desviacion"),
                               count_where(F.col("d") < 0).alias("negativos"))


def run_symptom_to_diagnosis_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, spread and negatives of symptom-onset-to-diagnosis days per department."""
    return symptom_to_diagnosis(raw_cases(spark, tables_dir))


# Reference SQL (DuckDB): testing delay per department.
SYMPTOM_TO_DIAGNOSIS_DELAY_SQL = f"""
WITH t AS (SELECT {dept_sql(DEPT)} AS nombre_departamento,
                  date_diff('day', {date_sql('fecha_inicio_sintomas')}, {date_sql('fecha_diagnostico')}) AS d
           FROM casos_raw)
SELECT nombre_departamento, count(*) AS n, avg(d) AS media, stddev_pop(d) AS desviacion,
       count(*) FILTER (WHERE d < 0) AS negativos
FROM t WHERE d IS NOT NULL GROUP BY 1"""


# ------------------------------------------------------------- hospital share

def hospital_share(raw: DataFrame) -> DataFrame:
    """Share of cases in hospital or intensive care per age band."""
    t = raw.select(age_band(lenient_int("edad")).alias("banda"), "ubicacion_caso")
    out = t.groupBy("banda").agg(
        F.count(F.lit(1)).alias("casos"),
        count_where(F.col("ubicacion_caso") == F.lit("Hospital")).alias("hospital"),
        count_where(F.col("ubicacion_caso") == F.lit("Hospital UCI")).alias("uci"))
    return out.withColumn("share_hospital", (F.col("hospital") + F.col("uci")) / F.col("casos"))


def run_hospital_share_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of cases in hospital or intensive care per age band."""
    return hospital_share(raw_cases(spark, tables_dir))


_RAW_BAND_SQL = (f"CASE WHEN {int_sql('edad')} IS NULL THEN 'desconocida' WHEN {int_sql('edad')} < 0 "
                 f"THEN 'invalida' WHEN {int_sql('edad')} >= 90 THEN '90+' ELSE "
                 f"lpad(CAST({int_sql('edad')} // 10 * 10 AS VARCHAR), 2, '0') || '-' || "
                 f"lpad(CAST({int_sql('edad')} // 10 * 10 + 9 AS VARCHAR), 2, '0') END")

# Reference SQL (DuckDB): hospital share per age band.
HOSPITAL_SHARE_BY_AGE_BAND_SQL = f"""
WITH c AS (SELECT {_RAW_BAND_SQL} AS banda, count(*) AS casos,
                  count(*) FILTER (WHERE ubicacion_caso = 'Hospital') AS hospital,
                  count(*) FILTER (WHERE ubicacion_caso = 'Hospital UCI') AS uci
           FROM casos_raw GROUP BY 1)
SELECT banda, casos, hospital, uci, (hospital + uci) / casos AS share_hospital FROM c"""


# ------------------------------------------------------------- ages in years

def mean_age_years(raw: DataFrame) -> DataFrame:
    """Mean age in years per department, converting months and days."""
    edad = lenient_int("edad")
    years = age_in_years(edad, F.col("unidad_medida_edad"))
    t = raw.select(department_name(DEPT).alias(DEPT), edad.alias("edad"), years.alias("anios"))
    return t.groupBy(DEPT).agg(F.count(F.lit(1)).alias("casos"),
                               F.count("anios").alias("con_edad"),
                               F.avg("anios").alias("edad_media_anios"),
                               F.avg("edad").alias("edad_media_sin_convertir"))


def run_mean_age_years_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean age per department in years, with months and days converted."""
    return mean_age_years(raw_cases(spark, tables_dir))


# Reference SQL (DuckDB): mean age in years per department.
MEAN_AGE_YEARS_BY_DEPARTMENT_SQL = f"""
WITH t AS (SELECT {dept_sql(DEPT)} AS nombre_departamento, {int_sql('edad')} AS edad, unidad_medida_edad AS u
           FROM casos_raw),
y AS (SELECT *, CASE WHEN edad IS NULL OR edad < 0 THEN NULL WHEN u = '1' THEN edad::DOUBLE
                     WHEN u = '2' THEN edad / 12.0 WHEN u = '3' THEN edad / 365.0 END AS anios FROM t)
SELECT nombre_departamento, count(*) AS casos, count(anios) AS con_edad, avg(anios) AS edad_media_anios,
       avg(edad) AS edad_media_sin_convertir
FROM y GROUP BY 1"""


# ------------------------------------------------------------- approximate counts

def distinct_cases_approx(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an HyperLogLog++ estimate of distinct case ids per department.

    The sketch is mergeable, so each partition reduces a department to a fixed
    number of registers before the shuffle.
    """
    t = raw.select(department_name(DEPT).alias(DEPT), "id_caso")
    return t.groupBy(DEPT).agg(F.count(F.lit(1)).alias("rows"),
                               F.approx_count_distinct("id_caso", rsd).alias("casos_aprox"))


def run_distinct_cases_approx_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and a HyperLogLog estimate of distinct cases per department."""
    return distinct_cases_approx(raw_cases(spark, tables_dir))


def heavy_municipalities(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Codes holding about ``share`` or more of the rows with a code, with estimated counts.

    One pass with a frequent-items sketch per partition; the sketch follows a
    bounded number of codes, and its counts are off by less than a tenth of
    ``share`` of the rows. At most 1/share codes can reach the share, so twice
    as many are asked for.
    """
    found = raw.where(F.col("codigo_dane_municipio").isNotNull()).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.expr(f"approx_top_k(codigo_dane_municipio, {int(2 / share)}, {int(100 / share)})").alias("_top"))
    return (found.select("_rows", F.inline("_top"))
            .where(F.col("count") >= F.col("_rows") * share)
            .select(F.col("item").alias("codigo_dane_municipio"), F.col("count").alias("casos_aprox")))


# Reference SQL (DuckDB): codes holding at least 1% of the coded rows (exact counts).
APPROX_TOP_MUNICIPALITIES_SQL = """
WITH c AS (SELECT codigo_dane_municipio, count(*) AS casos_aprox FROM casos_raw
           WHERE codigo_dane_municipio IS NOT NULL GROUP BY 1)
SELECT * FROM c WHERE casos_aprox >= (SELECT CAST(sum(casos_aprox) AS DOUBLE) FROM c) * 0.01::DOUBLE"""


def run_approx_top_municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipality codes holding at least 1% of the coded rows, with their counts."""
    return heavy_municipalities(raw_cases(spark, tables_dir))


# ------------------------------------------------------------- top municipalities

def top_municipalities(raw: DataFrame, snaps: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` codes with most raw rows, with the latest snapshot's name."""
    counts = (raw.where(F.col("codigo_dane_municipio").isNotNull())
              .groupBy("codigo_dane_municipio").agg(F.count(F.lit(1)).alias("casos")))
    top = counts.orderBy(F.desc("casos"), F.asc("codigo_dane_municipio")).limit(k)
    names = (latest_snapshot(snaps).groupBy(code_text("cod_municipio").alias("_code"))
             .agg(F.min("nombre_municipio").alias("nombre")))
    ranked = top.join(names, top["codigo_dane_municipio"] == names["_code"], "left")
    w = Window.orderBy(F.desc("casos"), F.asc("codigo_dane_municipio"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"),
                         "codigo_dane_municipio", "casos", "nombre")


def run_top_municipalities_by_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty codes with most raw rows, ranked, with the latest snapshot's name."""
    return top_municipalities(raw_cases(spark, tables_dir), snapshots(spark, tables_dir))


# Reference SQL (DuckDB): top 20 codes by raw rows with their snapshot name.
TOP_MUNICIPALITIES_BY_CASES_SQL = """
WITH latest AS (SELECT * FROM municipios_snapshots
                WHERE date_ingesta = (SELECT max(date_ingesta) FROM municipios_snapshots)),
names AS (SELECT CAST(cod_municipio AS VARCHAR) AS code, min(nombre_municipio) AS nombre FROM latest GROUP BY 1),
c AS (SELECT codigo_dane_municipio, count(*) AS casos FROM casos_raw
      WHERE codigo_dane_municipio IS NOT NULL GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY casos DESC, codigo_dane_municipio) AS INTEGER) AS rank, * FROM c)
SELECT r.rank, r.codigo_dane_municipio, r.casos, names.nombre FROM r
LEFT JOIN names ON r.codigo_dane_municipio = names.code WHERE r.rank <= 20"""


# ------------------------------------------------------------- latest status summary

def latest_status_cases(raw: DataFrame) -> DataFrame:
    """Each case id at its most recent delivery, cleaned by the trusted rules."""
    needed = raw.select("id_caso", "llegada", "archivo", "fila", DEPT, "edad", "recuperado",
                        "fecha_diagnostico", "fecha_recuperacion")
    latest = latest_delivery_per_case(needed)
    return latest.select(
        department_name(DEPT).alias(DEPT), lenient_int("edad").alias("edad"),
        "recuperado", "fecha_diagnostico", "fecha_recuperacion")


def department_summary_latest_status(raw: DataFrame) -> DataFrame:
    return summarize_departments(latest_status_cases(raw)).orderBy(*department_order())


def run_department_summary_latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department summary over distinct cases, each at its latest delivery."""
    return department_summary_latest_status(raw_cases(spark, tables_dir))


# Each case at its latest delivery (one CTE named latest).
LATEST_PER_CASE_CTE = """latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_caso
                          ORDER BY llegada DESC, archivo DESC, fila DESC) AS rn
                          FROM casos_raw WHERE id_caso IS NOT NULL) WHERE rn = 1)"""

# Reference SQL (DuckDB): department summary over distinct cases at their latest delivery.
DEPARTMENT_SUMMARY_LATEST_STATUS_SQL = f"""
WITH {LATEST_PER_CASE_CTE}
SELECT {dept_sql(DEPT)} AS nombre_departamento, count(*) AS total_casos_por_depto,
       avg({int_sql('edad')}) AS edad_promedio_depto,
       coalesce(avg(CASE WHEN recuperado = 'Recuperado' THEN date_diff('day',
           {date_sql('fecha_diagnostico')}, {date_sql('fecha_recuperacion')}) END), 0.0)
         AS dias_promedio_recuperacion
FROM latest GROUP BY 1"""


# ------------------------------------------------------------- recovery days per case

def recovery_days_per_case(raw: DataFrame) -> DataFrame:
    """Each raw row's illness span and the span counted toward the recovery mean."""
    return raw.select(
        "archivo", "fila", "id_caso", "recuperado",
        lenient_date("fecha_diagnostico").alias("fecha_diagnostico_dt"),
        lenient_date("fecha_recuperacion").alias("fecha_recuperacion_dt"),
        F.datediff(lenient_date("fecha_recuperacion"), lenient_date("fecha_diagnostico"))
        .alias("dias_enfermedad"),
        counted_recovery_days().alias("dias_validos"))


def run_recovery_days_per_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw row's illness span and the span counted toward the recovery mean."""
    return recovery_days_per_case(raw_cases(spark, tables_dir))


# Reference SQL (DuckDB): illness span per raw row.
RECOVERY_DAYS_PER_CASE_SQL = f"""
SELECT archivo, fila, id_caso, recuperado,
       {date_sql('fecha_diagnostico')} AS fecha_diagnostico_dt,
       {date_sql('fecha_recuperacion')} AS fecha_recuperacion_dt,
       CAST(date_diff('day', {date_sql('fecha_diagnostico')}, {date_sql('fecha_recuperacion')}) AS INTEGER)
         AS dias_enfermedad,
       CAST(CASE WHEN recuperado = 'Recuperado' THEN date_diff('day', {date_sql('fecha_diagnostico')},
            {date_sql('fecha_recuperacion')}) END AS INTEGER) AS dias_validos
FROM casos_raw"""


# ------------------------------------------------------------- per-file reconciliation

def rows_per_file(raw: DataFrame) -> DataFrame:
    """Rows, distinct lines and cases, and arrival range per delivered file."""
    return raw.groupBy("archivo").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("fila").alias("distinct_lines"),
        F.count_distinct("id_caso").alias("distinct_cases"),
        F.min("llegada").alias("first_arrival"),
        F.max("llegada").alias("last_arrival"),
        F.min("columna_extra_date").alias("delivery_date"))


def run_raw_rows_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, lines, cases, arrival range and delivery date per delivered file."""
    return rows_per_file(raw_cases(spark, tables_dir))


# Reference SQL (DuckDB): per-file reconciliation counts.
RAW_ROWS_PER_FILE_SQL = """
SELECT archivo, count(*) AS rows, count(DISTINCT fila) AS distinct_lines, count(DISTINCT id_caso) AS distinct_cases,
       min(llegada) AS first_arrival, max(llegada) AS last_arrival, min(columna_extra_date) AS delivery_date
FROM casos_raw GROUP BY 1"""


def reconcile_files(raw: DataFrame, sent: DataFrame) -> DataFrame:
    """The sender's list of files against the lines that landed, one row per file of either.

    A line delivered twice counts once. ``resultado`` names files that never came
    ('no_recibido'), came without being listed ('no_listado') or without a count to
    compare ('sin_conteo'), and compares the counts of the rest.
    """
    landed = (raw.select(F.col("archivo").alias("_file"), "fila").distinct()
              .groupBy("_file").agg(F.count("fila").alias("_lines")))
    both = sent.select("archivo", "registros", "tamano").join(landed, F.col("archivo") == F.col("_file"), "full")
    lines, counted = F.col("filas"), F.col("registros")
    result = (F.when(F.col("archivo").isNull(), "no_listado")
              .when((lines == 0) & (counted.isNull() | (counted != 0)), "no_recibido")
              .when(counted.isNull(), "sin_conteo")
              .when(lines == counted, "completo")
              .when(lines < counted, "incompleto")
              .otherwise("excedente"))
    return both.withColumn("filas", F.coalesce("_lines", F.lit(0))).select(
        F.coalesce("archivo", "_file").alias("archivo"), "registros", "tamano", "filas",
        (lines - counted).alias("diferencia"), F.when(lines > 0, F.col("tamano") / lines).alias("bytes_por_fila"),
        result.alias("resultado"))


def run_reconcile_case_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, cut-short and unlisted deliveries, from the sender's list of files."""
    return reconcile_files(raw_cases(spark, tables_dir), sent_files(spark, tables_dir))


# Reference SQL (DuckDB): files sent against lines landed.
RECONCILE_CASE_DELIVERIES_SQL = """
WITH l AS (SELECT archivo, count(DISTINCT fila) AS filas FROM casos_raw GROUP BY 1),
j AS (SELECT coalesce(e.archivo, l.archivo) AS archivo, e.archivo IS NOT NULL AS listado, registros, tamano,
             coalesce(filas, 0) AS filas FROM entregas_fuente e FULL JOIN l ON e.archivo = l.archivo)
SELECT archivo, registros, tamano, filas, filas - registros AS diferencia,
       CASE WHEN filas > 0 THEN tamano / filas END AS bytes_por_fila,
       CASE WHEN NOT listado THEN 'no_listado'
            WHEN filas = 0 AND registros IS DISTINCT FROM 0 THEN 'no_recibido'
            WHEN registros IS NULL THEN 'sin_conteo' WHEN filas = registros THEN 'completo'
            WHEN filas < registros THEN 'incompleto' ELSE 'excedente' END AS resultado
FROM j"""


def dedupe_raw(raw: DataFrame, max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """One row per distinct raw row (all columns equal, NULL equal to NULL).

    Rows with different (archivo, fila) can never be copies, so only the keys
    are shuffled to find those held by more than one row. Rows with a unique
    key pass through without moving; only rows with a repeated key are
    shuffled whole and deduplicated. The repeated keys are broadcast when their
    count is within the bound.
    """
    keys = ["archivo", "fila"]
    repeated = (raw.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select(*[F.col(k).alias(f"_{k}") for k in keys]))
    repeated = stored(repeated)
    if repeated.count() <= max_broadcast_rows:
        repeated = F.broadcast(repeated)
    on = F.col("archivo").eqNullSafe(F.col("_archivo")) & F.col("fila").eqNullSafe(F.col("_fila"))
    single = raw.join(repeated, on, "left_anti")
    copies = raw.join(repeated, on, "left_semi").dropDuplicates()
    return single.unionByName(copies)


def run_dedupe_raw_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct raw row; lines delivered twice collapse to one."""
    return dedupe_raw(raw_cases(spark, tables_dir))


# Reference SQL (DuckDB): distinct raw rows.
DEDUPE_RAW_CASES_SQL = "SELECT DISTINCT * FROM casos_raw"


# ------------------------------------------------------------- status transitions

def status_transitions(raw: DataFrame) -> DataFrame:
    """Outcome changes between consecutive deliveries of the same case.

    A case's history is split by delivery (arrival and file), so that even a
    case id holding a large share of all rows is spread over many tasks.
    Within a delivery the previous outcome comes from a window; its first row
    takes the last outcome of the case's previous delivery, found on a summary
    with one row per case and delivery. Tasks grow in number with the rows, not in size.
    """
    delivery = ["id_caso", "llegada", "archivo"]
    tasks = tasks_for(raw)
    # One shuffle by case and delivery serves the copy removal, the window and the summary.
    hist = (raw.where(F.col("id_caso").isNotNull()).select(*delivery, "fila", "recuperado")
            .repartition(tasks, *delivery).dropDuplicates())
    w = Window.partitionBy(*delivery).orderBy("fila")
    steps = hist.select("id_caso", F.lag("recuperado").over(w).alias("from_status"),
                        F.col("recuperado").alias("to_status"), F.row_number().over(w).alias("_i"))
    inner = steps.where(F.col("_i") > 1).drop("_i")
    chunks = hist.groupBy(*delivery).agg(
        F.min_by("recuperado", F.struct("fila")).alias("_first"), F.max_by("recuperado", F.struct("fila")).alias("_last")
    ).repartition(tasks, "id_caso")
    wc = Window.partitionBy("id_caso").orderBy("llegada", "archivo")
    across = (chunks.select("id_caso", F.lag("_last").over(wc).alias("from_status"),
                            F.col("_first").alias("to_status"), F.row_number().over(wc).alias("_i"))
              .where(F.col("_i") > 1).drop("_i"))
    pairs = inner.unionByName(across)
    changes = pairs.where(~F.col("from_status").eqNullSafe(F.col("to_status")))
    return changes.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("id_caso").alias("cases"))


def run_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of outcome changes between consecutive deliveries of a case."""
    return status_transitions(raw_cases(spark, tables_dir))


# Reference SQL (DuckDB): outcome transitions between consecutive deliveries.
STATUS_TRANSITIONS_SQL = """
WITH h AS (SELECT DISTINCT * FROM casos_raw WHERE id_caso IS NOT NULL),
s AS (SELECT id_caso, lag(recuperado) OVER w AS from_status, recuperado AS to_status,
             row_number() OVER w AS i FROM h
      WINDOW w AS (PARTITION BY id_caso ORDER BY llegada, archivo, fila))
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT id_caso) AS cases
FROM s WHERE i > 1 AND from_status IS DISTINCT FROM to_status GROUP BY 1, 2"""
