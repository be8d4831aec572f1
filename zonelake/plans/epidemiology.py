"""Epidemic series and breakdowns over the trusted rows.

Every job here reads the trusted rows of the latest-snapshot build (repeated
deliveries and join fan-out counted, as in the published summaries), aggregates
first with partial aggregation, and only then applies windows, so windows see
one row per group and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonelake.functions.duckdb_rules import RECOVERY_DAYS_SQL, TRUSTED_LATEST_CTE, date_sql
from zonelake.functions.rules import (age_band, count_where, counted_recovery_days,
                                      lenient_date, monday_of)
from zonelake.operators.distribution import exact_median
from zonelake.operators.series import fill_gaps, running_total, trailing_sum
from zonelake.plans.trusted import trusted_rows
from zonelake.schema import ACTIVE, DECEASED, RECOVERED

DEPT = "nombre_departamento"
_W = f"WITH {TRUSTED_LATEST_CTE.strip()}"


def _is(value: str):
    return F.col("recuperado") == F.lit(value)


# ------------------------------------------------------------------ daily cases

def daily_cases(trusted: DataFrame) -> DataFrame:
    """Cases, deaths and recoveries per (department, notification date)."""
    return trusted.groupBy(DEPT, "fecha_notificacion").agg(
        F.count(F.lit(1)).alias("casos"),
        count_where(_is(DECEASED)).alias("fallecidos"),
        count_where(_is(RECOVERED)).alias("recuperados"))


def run_daily_cases_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases, deaths and recoveries per department and notification date."""
    return daily_cases(trusted_rows(spark, tables_dir))


# Reference SQL (DuckDB): daily cases, deaths and recoveries per department.
DAILY_CASES_BY_DEPARTMENT_SQL = f"""{_W}
SELECT nombre_departamento, fecha_notificacion, count(*) AS casos,
       count(*) FILTER (WHERE recuperado = 'Fallecido') AS fallecidos,
       count(*) FILTER (WHERE recuperado = 'Recuperado') AS recuperados
FROM trusted GROUP BY 1, 2"""


# ------------------------------------------------------------- cumulative cases

def cumulative_cases(trusted: DataFrame) -> DataFrame:
    """Running totals of cases and deaths per department over dated rows."""
    daily = (trusted.where(F.col("fecha_notificacion").isNotNull())
             .groupBy(DEPT, "fecha_notificacion")
             .agg(F.count(F.lit(1)).alias("casos"),
                  count_where(_is(DECEASED)).alias("_fallecidos")))
    return daily.select(
        DEPT, "fecha_notificacion", "casos",
        running_total("casos", DEPT, "fecha_notificacion").alias("casos_acumulados"),
        running_total("_fallecidos", DEPT, "fecha_notificacion").alias("fallecidos_acumulados"))


def run_cumulative_cases_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals of cases and deaths per department over notification dates."""
    return cumulative_cases(trusted_rows(spark, tables_dir))


# Reference SQL (DuckDB): running case and death totals per department.
CUMULATIVE_CASES_BY_DEPARTMENT_SQL = f"""{_W},
d AS (SELECT nombre_departamento, fecha_notificacion, count(*) AS casos,
             count(*) FILTER (WHERE recuperado = 'Fallecido') AS f
      FROM trusted WHERE fecha_notificacion IS NOT NULL GROUP BY 1, 2)
SELECT nombre_departamento, fecha_notificacion, casos,
       sum(casos) OVER (PARTITION BY nombre_departamento ORDER BY fecha_notificacion) AS casos_acumulados,
       sum(f) OVER (PARTITION BY nombre_departamento ORDER BY fecha_notificacion) AS fallecidos_acumulados
FROM d"""


# ------------------------------------------------------------- rolling 7 days

def rolling_7day_cases(trusted: DataFrame) -> DataFrame:
    """Seven-day trailing sum and mean per department on a gap-free calendar."""
    daily = (trusted.where(F.col("fecha_notificacion").isNotNull())
             .groupBy(DEPT, F.col("fecha_notificacion").alias("dia"))
             .agg(F.count(F.lit(1)).alias("casos")))
    dense = fill_gaps(daily, DEPT, "dia", ["casos"])
    return (dense.withColumn("casos_7d", trailing_sum("casos", DEPT, "dia", 7))
            .withColumn("media_7d", F.col("casos_7d") / F.lit(7.0)))


def run_rolling_7day_cases_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day trailing sum and mean of cases per department, every calendar day."""
    return rolling_7day_cases(trusted_rows(spark, tables_dir))


# Reference SQL (DuckDB): seven-day trailing cases per department, gaps as zero.
ROLLING_7DAY_CASES_BY_DEPARTMENT_SQL = f"""{_W},
d AS (SELECT nombre_departamento, fecha_notificacion AS dia, count(*) AS casos
      FROM trusted WHERE fecha_notificacion IS NOT NULL GROUP BY 1, 2),
b AS (SELECT nombre_departamento, min(dia) AS lo, max(dia) AS hi FROM d GROUP BY 1),
cal AS (SELECT nombre_departamento, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS dia FROM b),
f AS (SELECT cal.nombre_departamento, cal.dia, coalesce(d.casos, 0) AS casos FROM cal
      LEFT JOIN d ON cal.nombre_departamento IS NOT DISTINCT FROM d.nombre_departamento AND cal.dia = d.dia)
SELECT nombre_departamento, dia, casos,
       sum(casos) OVER (PARTITION BY nombre_departamento ORDER BY dia ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS casos_7d,
       sum(casos) OVER (PARTITION BY nombre_departamento ORDER BY dia ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0 AS media_7d
FROM f"""


# ------------------------------------------------------------- weekly growth

def weekly_growth(trusted: DataFrame) -> DataFrame:
    """Weekly cases (weeks start on Monday) with growth against the week before."""
    weekly = (trusted.where(F.col("fecha_notificacion").isNotNull())
              .groupBy(DEPT, monday_of("fecha_notificacion").alias("semana"))
              .agg(F.count(F.lit(1)).alias("casos")))
    dense = fill_gaps(weekly, DEPT, "semana", ["casos"], step_days=7)
    prev = F.coalesce(F.lag("casos").over(Window.partitionBy(DEPT).orderBy("semana")), F.lit(0))
    return (dense.withColumn("casos_previos", prev)
            .withColumn("crecimiento", F.when(F.col("casos_previos") != 0,
                                              F.col("casos") / F.col("casos_previos") - 1)))


def run_weekly_growth_rate_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly cases per department with growth against the week before."""
    return weekly_growth(trusted_rows(spark, tables_dir))


# Reference SQL (DuckDB): weekly cases and growth per department, empty weeks included.
WEEKLY_GROWTH_RATE_BY_DEPARTMENT_SQL = f"""{_W},
w AS (SELECT nombre_departamento, CAST(date_trunc('week', fecha_notificacion) AS DATE) AS semana, count(*) AS casos
      FROM trusted WHERE fecha_notificacion IS NOT NULL GROUP BY 1, 2),
b AS (SELECT nombre_departamento, min(semana) AS lo, max(semana) AS hi FROM w GROUP BY 1),
cal AS (SELECT nombre_departamento, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS semana FROM b),
f AS (SELECT cal.nombre_departamento, cal.semana, coalesce(w.casos, 0) AS casos FROM cal
      LEFT JOIN w ON cal.nombre_departamento IS NOT DISTINCT FROM w.nombre_departamento AND cal.semana = w.semana),
g AS (SELECT *, coalesce(lag(casos) OVER (PARTITION BY nombre_departamento ORDER BY semana), 0) AS casos_previos FROM f)
SELECT nombre_departamento, semana, casos, casos_previos,
       CASE WHEN casos_previos <> 0 THEN casos / casos_previos - 1 END AS crecimiento
FROM g"""


# ------------------------------------------------------------- peak day

def peak_day(trusted: DataFrame) -> DataFrame:
    """Per department the day with most cases (earliest on ties), its count,
    the days with cases and all dated cases."""
    daily = (trusted.where(F.col("fecha_notificacion").isNotNull())
             .groupBy(DEPT, "fecha_notificacion").agg(F.count(F.lit(1)).alias("casos")))
    rank_key = F.struct(F.col("casos"), (-F.unix_date("fecha_notificacion")).alias("_earlier"))
    return daily.groupBy(DEPT).agg(
        F.max_by("fecha_notificacion", rank_key).alias("dia_pico"),
        F.max("casos").alias("casos_pico"),
        F.count(F.lit(1)).alias("dias_con_casos"),
        F.sum("casos").alias("casos_total"))


def run_peak_day_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The notification day with most cases per department, with totals."""
    return peak_day(trusted_rows(spark, tables_dir))


# Reference SQL (DuckDB): peak notification day per department.
PEAK_DAY_BY_DEPARTMENT_SQL = f"""{_W},
d AS (SELECT nombre_departamento, fecha_notificacion, count(*) AS casos
      FROM trusted WHERE fecha_notificacion IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY nombre_departamento ORDER BY casos DESC, fecha_notificacion) AS rn,
             count(*) OVER (PARTITION BY nombre_departamento) AS dias_con_casos,
             sum(casos) OVER (PARTITION BY nombre_departamento) AS casos_total FROM d)
SELECT nombre_departamento, fecha_notificacion AS dia_pico, casos AS casos_pico, dias_con_casos, casos_total
FROM r WHERE rn = 1"""


# ------------------------------------------------------------- daily deaths

def daily_deaths(trusted: DataFrame) -> DataFrame:
    """Deaths per department by parsed date of death."""
    dated = trusted.withColumn("dia", lenient_date("fecha_muerte")).where(F.col("dia").isNotNull())
    return dated.groupBy(DEPT, "dia").agg(
        F.count(F.lit(1)).alias("muertes"),
        F.avg("edad").alias("edad_media"),
        count_where(~F.col("recuperado").eqNullSafe(F.lit(DECEASED))).alias("sin_estado_fallecido"))


def run_daily_deaths_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deaths per department by parsed date of death, with mean age."""
    return daily_deaths(trusted_rows(spark, tables_dir))


# Reference SQL (DuckDB): deaths per department and date of death.
DAILY_DEATHS_BY_DEPARTMENT_SQL = f"""{_W},
t AS (SELECT *, {date_sql('fecha_muerte')} AS dia FROM trusted)
SELECT nombre_departamento, dia, count(*) AS muertes, avg(edad) AS edad_media,
       count(*) FILTER (WHERE recuperado IS DISTINCT FROM 'Fallecido') AS sin_estado_fallecido
FROM t WHERE dia IS NOT NULL GROUP BY 1, 2"""


# ------------------------------------------------------------- incidence

def incidence_per_100k(trusted: DataFrame) -> DataFrame:
    """Cases per 100,000 inhabitants per matched municipality version."""
    matched = trusted.where(F.col("nombre_municipio_complementario").isNotNull()
                            | F.col("poblacion_total").isNotNull())
    keys = ["codigo_dane_municipio", "nombre_municipio_complementario", "poblacion_total"]
    out = matched.groupBy(*keys).agg(F.count(F.lit(1)).alias("casos"),
                                     count_where(_is(DECEASED)).alias("fallecidos"))
    return out.withColumn("incidencia_100k", F.when(
        F.col("poblacion_total") != 0, F.col("casos") * F.lit(100000.0) / F.col("poblacion_total")))


def run_incidence_per_100k_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases and deaths per 100,000 inhabitants per matched municipality."""
    return incidence_per_100k(trusted_rows(spark, tables_dir))


# Reference SQL (DuckDB): incidence per 100k per matched municipality.
INCIDENCE_PER_100K_MUNICIPALITY_SQL = f"""{_W}
SELECT codigo_dane_municipio, nombre_municipio_complementario, poblacion_total, count(*) AS casos,
       count(*) FILTER (WHERE recuperado = 'Fallecido') AS fallecidos,
       CASE WHEN poblacion_total <> 0 THEN count(*) * 100000.0 / poblacion_total END AS incidencia_100k
FROM trusted WHERE nombre_municipio_complementario IS NOT NULL OR poblacion_total IS NOT NULL
GROUP BY 1, 2, 3"""


# ------------------------------------------------------------- case fatality

def case_fatality(trusted: DataFrame) -> DataFrame:
    """Deaths over closed (dead or recovered) cases per department."""
    out = trusted.groupBy(DEPT).agg(
        F.count(F.lit(1)).alias("casos"),
        count_where(_is(DECEASED)).alias("fallecidos"),
        count_where(_is(RECOVERED)).alias("recuperados"),
        count_where(_is(ACTIVE)).alias("activos"))
    closed = F.col("fallecidos") + F.col("recuperados")
    return out.withColumn("letalidad", F.when(closed != 0, F.col("fallecidos") / closed))


def run_case_fatality_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deaths over closed cases per department, with outcome counts."""
    return case_fatality(trusted_rows(spark, tables_dir))


# Reference SQL (DuckDB): case fatality per department.
CASE_FATALITY_BY_DEPARTMENT_SQL = f"""{_W},
c AS (SELECT nombre_departamento, count(*) AS casos,
             count(*) FILTER (WHERE recuperado = 'Fallecido') AS fallecidos,
             count(*) FILTER (WHERE recuperado = 'Recuperado') AS recuperados,
             count(*) FILTER (WHERE recuperado = 'Activo') AS activos
      FROM trusted GROUP BY 1)
SELECT *, CASE WHEN fallecidos + recuperados <> 0 THEN fallecidos / (fallecidos + recuperados) END AS letalidad
FROM c"""


# ------------------------------------------------------------- age bands

_BAND_SQL = ("CASE WHEN edad IS NULL THEN 'desconocida' WHEN edad < 0 THEN 'invalida' "
             "WHEN edad >= 90 THEN '90+' ELSE lpad(CAST(edad // 10 * 10 AS VARCHAR), 2, '0') || '-' || "
             "lpad(CAST(edad // 10 * 10 + 9 AS VARCHAR), 2, '0') END")


def age_band_outcomes(trusted: DataFrame) -> DataFrame:
    """Cases per (age band, outcome) and the outcome's share of its band."""
    counts = (trusted.groupBy(age_band("edad").alias("banda"), "recuperado")
              .agg(F.count(F.lit(1)).alias("casos")))
    return counts.withColumn("share", F.col("casos") / F.sum("casos").over(Window.partitionBy("banda")))


def run_age_band_outcome_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases per ten-year age band and outcome, with the outcome's share of the band."""
    return age_band_outcomes(trusted_rows(spark, tables_dir))


# Reference SQL (DuckDB): cases by age band and outcome with the band share.
AGE_BAND_OUTCOME_DISTRIBUTION_SQL = f"""{_W},
c AS (SELECT {_BAND_SQL} AS banda, recuperado, count(*) AS casos FROM trusted GROUP BY 1, 2)
SELECT banda, recuperado, casos, casos / sum(casos) OVER (PARTITION BY banda) AS share FROM c"""


# ------------------------------------------------------------- sex x severity pivot

SEVERITIES = [("leve", "Leve"), ("moderado", "Moderado"), ("grave", "Grave"),
              ("fallecido", "Fallecido"), ("na", "N/A")]


def sex_status_pivot(trusted: DataFrame) -> DataFrame:
    """One row per sex with a count column per severity value, 'otros' and total."""
    known = [v for _, v in SEVERITIES]
    other = F.col("estado").isNull() | ~F.col("estado").isin(*known)
    return trusted.groupBy("sexo").agg(
        *[count_where(F.col("estado") == F.lit(v)).alias(name) for name, v in SEVERITIES],
        count_where(other).alias("otros"),
        F.count(F.lit(1)).alias("total"))


def run_sex_status_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases per sex with one column per severity value."""
    return sex_status_pivot(trusted_rows(spark, tables_dir))


# Reference SQL (DuckDB): cases per sex with a column per severity.
SEX_STATUS_PIVOT_SQL = f"""{_W}
SELECT sexo,
       count(*) FILTER (WHERE estado = 'Leve') AS leve,
       count(*) FILTER (WHERE estado = 'Moderado') AS moderado,
       count(*) FILTER (WHERE estado = 'Grave') AS grave,
       count(*) FILTER (WHERE estado = 'Fallecido') AS fallecido,
       count(*) FILTER (WHERE estado = 'N/A') AS na,
       count(*) FILTER (WHERE estado IS NULL OR estado NOT IN ('Leve','Moderado','Grave','Fallecido','N/A')) AS otros,
       count(*) AS total
FROM trusted GROUP BY 1"""


# ------------------------------------------------------------- month rollup

def department_month_rollup(trusted: DataFrame) -> DataFrame:
    """Cases and deaths per (department, month), per department and in total."""
    t = trusted.withColumn("mes", F.date_format("fecha_notificacion", "yyyy-MM"))
    out = t.rollup(DEPT, "mes").agg(F.count(F.lit(1)).alias("casos"),
                                    count_where(_is(DECEASED)).alias("fallecidos"),
                                    F.grouping_id().alias("_gid"))
    nivel = (F.when(F.col("_gid") == 0, F.lit("mes"))
             .when(F.col("_gid") == 1, F.lit("departamento")).otherwise(F.lit("total")))
    return out.select(nivel.alias("nivel"), DEPT, "mes", "casos", "fallecidos")


def run_department_month_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases and deaths per department and month, with subtotals and a total."""
    return department_month_rollup(trusted_rows(spark, tables_dir))


# Reference SQL (DuckDB): month, department and grand totals in one result.
DEPARTMENT_MONTH_ROLLUP_SQL = f"""{_W},
t AS (SELECT *, strftime(fecha_notificacion, '%Y-%m') AS mes FROM trusted)
SELECT CASE grouping(nombre_departamento, mes) WHEN 0 THEN 'mes' WHEN 1 THEN 'departamento' ELSE 'total' END AS nivel,
       nombre_departamento, mes, count(*) AS casos,
       count(*) FILTER (WHERE recuperado = 'Fallecido') AS fallecidos
FROM t GROUP BY ROLLUP (nombre_departamento, mes)"""


# ------------------------------------------------------------- recovery order statistics

def recovery_days_median(trusted: DataFrame) -> DataFrame:
    """Exact median, minimum and maximum of counted recovery days per department."""
    valid = trusted.select(DEPT, counted_recovery_days().alias("dias"))
    return exact_median(valid, DEPT, "dias")


def run_recovery_days_median_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median, minimum and maximum recovery days per department."""
    return recovery_days_median(trusted_rows(spark, tables_dir))


# Reference SQL (DuckDB): exact median recovery days per department.
RECOVERY_DAYS_MEDIAN_BY_DEPARTMENT_SQL = f"""{_W},
v AS (SELECT nombre_departamento, {RECOVERY_DAYS_SQL} AS dias FROM trusted)
SELECT nombre_departamento, count(*) AS n, median(dias)::DOUBLE AS mediana,
       min(dias) AS minimo, max(dias) AS maximo
FROM v WHERE dias IS NOT NULL GROUP BY 1"""


def recovery_days_quantiles(trusted: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of recovery days per department.

    ``percentile_approx`` keeps a bounded sketch per group and partition, merged
    after the shuffle; its rank error is at most n / accuracy.
    """
    valid = trusted.select(DEPT, counted_recovery_days().alias("dias")).where(F.col("dias").isNotNull())
    q = F.percentile_approx("dias", [0.1, 0.5, 0.9], accuracy)
    out = valid.groupBy(DEPT).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(DEPT, "n", *[F.col("_q")[i].cast("int").alias(name)
                                   for i, name in enumerate(["p10", "p50", "p90"])])


def run_recovery_days_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of recovery days per department."""
    return recovery_days_quantiles(trusted_rows(spark, tables_dir))


# ------------------------------------------------------------- municipality rank

def municipality_rank(trusted: DataFrame) -> DataFrame:
    """Matched municipalities ranked by cases within their department."""
    keys = [DEPT, "codigo_dane_municipio", "nombre_municipio_complementario"]
    counts = (trusted.where(F.col("nombre_municipio_complementario").isNotNull())
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("casos")))
    w = Window.partitionBy(DEPT)
    return counts.select(
        *keys, "casos",
        F.dense_rank().over(w.orderBy(F.desc("casos"))).alias("rango"),
        (F.col("casos") / F.sum("casos").over(w)).alias("share"))


def run_municipality_rank_within_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched municipalities ranked by cases within their department."""
    return municipality_rank(trusted_rows(spark, tables_dir))


# Reference SQL (DuckDB): dense rank of matched municipalities within departments.
MUNICIPALITY_RANK_WITHIN_DEPARTMENT_SQL = f"""{_W},
c AS (SELECT nombre_departamento, codigo_dane_municipio, nombre_municipio_complementario, count(*) AS casos
      FROM trusted WHERE nombre_municipio_complementario IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, CAST(dense_rank() OVER (PARTITION BY nombre_departamento ORDER BY casos DESC) AS INTEGER) AS rango,
       casos / sum(casos) OVER (PARTITION BY nombre_departamento) AS share
FROM c"""


# ------------------------------------------------------------- department incidence

def department_incidence(trusted: DataFrame) -> DataFrame:
    """Cases per 100,000 inhabitants per department.

    The population of a department is the sum over the distinct municipality
    versions (code, name, population) its matched rows carry, so a municipality
    counts once however many cases it has. Unmatched rows count in ``casos``
    but not in the rate.
    """
    matched = F.col("nombre_municipio_complementario").isNotNull() | F.col("poblacion_total").isNotNull()
    cases = trusted.groupBy(DEPT).agg(F.count(F.lit(1)).alias("casos"),
                                      count_where(matched).alias("casos_con_municipio"))
    towns = (trusted.where(matched)
             .groupBy(DEPT, "codigo_dane_municipio", "nombre_municipio_complementario", "poblacion_total")
             .agg(F.count(F.lit(1)).alias("_n"))
             .groupBy(F.col(DEPT).alias("_dept")).agg(F.count(F.lit(1)).alias("municipios"),
                                                       F.sum("poblacion_total").alias("poblacion")))
    j = cases.join(towns, F.col(DEPT).eqNullSafe(F.col("_dept")), "left")
    return j.select(
        DEPT, "casos", "casos_con_municipio",
        F.coalesce("municipios", F.lit(0)).cast("bigint").alias("municipios"),
        F.col("poblacion").cast("bigint").alias("poblacion"),
        F.when(F.col("poblacion") > 0,
               F.col("casos_con_municipio") * F.lit(100000.0) / F.col("poblacion")).alias("incidencia_100k"))


def run_incidence_per_100k_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched cases per 100,000 inhabitants per department."""
    return department_incidence(trusted_rows(spark, tables_dir))


# Reference SQL (DuckDB): incidence per 100k per department.
INCIDENCE_PER_100K_DEPARTMENT_SQL = f"""{_W},
m AS (SELECT *, nombre_municipio_complementario IS NOT NULL OR poblacion_total IS NOT NULL AS matched FROM trusted),
c AS (SELECT nombre_departamento, count(*) AS casos, count(*) FILTER (WHERE matched) AS casos_con_municipio
      FROM m GROUP BY 1),
t AS (SELECT nombre_departamento, count(*) AS municipios, sum(poblacion_total) AS poblacion FROM (
        SELECT DISTINCT nombre_departamento, codigo_dane_municipio, nombre_municipio_complementario, poblacion_total
        FROM m WHERE matched) GROUP BY 1)
SELECT c.nombre_departamento, casos, casos_con_municipio, coalesce(municipios, 0) AS municipios,
       CAST(poblacion AS BIGINT) AS poblacion,
       CASE WHEN poblacion > 0 THEN casos_con_municipio * 100000.0 / poblacion END AS incidencia_100k
FROM c LEFT JOIN t ON c.nombre_departamento IS NOT DISTINCT FROM t.nombre_departamento"""


# ------------------------------------------------------------- weekly fatality by age band

def weekly_fatality_by_age_band(trusted: DataFrame) -> DataFrame:
    """Deaths over closed cases per notification week and age band."""
    t = trusted.where(F.col("fecha_notificacion").isNotNull())
    out = t.groupBy(monday_of("fecha_notificacion").alias("semana"), age_band("edad").alias("banda")).agg(
        F.count(F.lit(1)).alias("casos"),
        count_where(_is(DECEASED)).alias("fallecidos"),
        count_where(_is(RECOVERED)).alias("recuperados"))
    closed = F.col("fallecidos") + F.col("recuperados")
    return out.withColumn("letalidad", F.when(closed != 0, F.col("fallecidos") / closed))


def run_weekly_fatality_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deaths over closed cases per notification week and age band."""
    return weekly_fatality_by_age_band(trusted_rows(spark, tables_dir))


# Reference SQL (DuckDB): weekly case fatality per age band.
WEEKLY_FATALITY_BY_AGE_BAND_SQL = f"""{_W},
c AS (SELECT CAST(date_trunc('week', fecha_notificacion) AS DATE) AS semana, {_BAND_SQL} AS banda, count(*) AS casos,
             count(*) FILTER (WHERE recuperado = 'Fallecido') AS fallecidos,
             count(*) FILTER (WHERE recuperado = 'Recuperado') AS recuperados
      FROM trusted WHERE fecha_notificacion IS NOT NULL GROUP BY 1, 2)
SELECT *, CASE WHEN fallecidos + recuperados <> 0 THEN fallecidos / (fallecidos + recuperados) END AS letalidad
FROM c"""
