"""Estimates for epidemic surveillance over distinct cases.

* ``outcome_risk``: how likely a case is to have died or recovered some days
  after its diagnosis, with open cases counted only as long as they were observed.
* ``nowcast_weeks``: how many cases a recent week will hold once late reports are in.
* ``outbreak_alerts``: days on which a municipality reports far more cases than before.
* ``forecast_weeks``: weekly cases of each department four weeks ahead.

Each job first reduces the raw rows to one row per case, then to counts per
group and day or week. Windows run over those counts only, so no task holds the
cases of a large group.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonelake.functions.duckdb_rules import BAND_SQL, date_sql, int_sql
from zonelake.functions.rules import (age_band, clean_code, count_where, department_name, lenient_date,
                                      lenient_int, monday_of)
from zonelake.operators.latest import first_delivery_per_case, latest_delivery_per_case
from zonelake.plans.deliveries import LATEST_PER_CASE_CTE, landing_date
from zonelake.plans.quality import CLEAN_CODE_SQL
from zonelake.schema import DECEASED, RECOVERED
from zonelake.session import lake_path, stored
from zonelake.sinks.writers import overwrite_parquet
from zonelake.sources.tables import raw_cases

log = logging.getLogger(__name__)

DEPT = "nombre_departamento"
VERSION = ["id_caso", "llegada", "archivo", "fila"]


def _up_to_now(*group: str, order: str):
    return Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


# ------------------------------------------------------------- outcome risk

def outcome_risk(raw: DataFrame) -> DataFrame:
    """Probability of death and of recovery by each day since diagnosis, per age band.

    A case counts at its latest delivery. A dead or recovered case is observed up
    to that event, any other one up to the day its file landed. Cases without a
    diagnosis date, or whose event comes before it, are left out.

    On each day with an event, the cases still under observation are at risk. The
    share of them without an event multiplies up to the probability of still being
    open (``abiertos``); deaths and recoveries take their share of those who were
    open before, so the three probabilities add up to 1.
    """
    died, recovered = (F.col("recuperado") == F.lit(v) for v in (DECEASED, RECOVERED))
    cases = latest_delivery_per_case(raw.select(
        *VERSION, "edad", "recuperado", "fecha_diagnostico", "fecha_recuperacion", "fecha_muerte"))
    end = (F.when(died, lenient_date("fecha_muerte")).when(recovered, lenient_date("fecha_recuperacion"))
           .otherwise(landing_date(F.col("llegada"))))
    ended = (cases.withColumn("dias", F.datediff(end, lenient_date("fecha_diagnostico")))
             .where(F.col("dias") >= 0)
             .groupBy(age_band(lenient_int("edad")).alias("banda"), "dias")
             .agg(F.count(F.lit(1)).alias("_n"), count_where(died).alias("fallecidos"),
                  count_where(recovered).alias("recuperados")))
    so_far = _up_to_now("banda", order="dias")
    at_risk = (F.sum("_n").over(Window.partitionBy("banda")) - F.sum("_n").over(so_far) + F.col("_n"))
    events = F.col("fallecidos") + F.col("recuperados")
    before = F.lag("abiertos", 1, 1.0).over(Window.partitionBy("banda").orderBy("dias"))
    return (ended.withColumn("en_riesgo", at_risk)
            .withColumn("abiertos", F.product(1 - events / F.col("en_riesgo")).over(so_far))
            .withColumn("_antes", before)
            .withColumns({f"riesgo_{name}": F.sum(F.col(count) / F.col("en_riesgo") * F.col("_antes")).over(so_far)
                          for name, count in (("muerte", "fallecidos"), ("recuperacion", "recuperados"))})
            .where(events > 0)
            .select("banda", "dias", "en_riesgo", "fallecidos", "recuperados", "abiertos",
                    "riesgo_muerte", "riesgo_recuperacion"))


def run_outcome_risk_by_days_since_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk of death and of recovery by each day since diagnosis, per age band."""
    return outcome_risk(raw_cases(spark, tables_dir))


_LANDED_ON = "CAST(timezone('UTC', llegada) AS DATE)"

# Reference SQL (DuckDB): risk of death and recovery by days since diagnosis.
OUTCOME_RISK_SQL = f"""
WITH {LATEST_PER_CASE_CTE},
t AS (SELECT {int_sql('edad')} AS e, recuperado, date_diff('day', {date_sql('fecha_diagnostico')},
             CASE recuperado WHEN 'Fallecido' THEN {date_sql('fecha_muerte')}
                             WHEN 'Recuperado' THEN {date_sql('fecha_recuperacion')}
                             ELSE {_LANDED_ON} END) AS dias FROM latest),
h AS (SELECT {BAND_SQL} AS banda, CAST(dias AS INTEGER) AS dias, count(*) AS n,
             count(*) FILTER (WHERE recuperado = 'Fallecido') AS f,
             count(*) FILTER (WHERE recuperado = 'Recuperado') AS r FROM t WHERE dias >= 0 GROUP BY 1, 2),
a AS (SELECT *, CAST(sum(n) OVER (PARTITION BY banda ORDER BY dias DESC) AS BIGINT) AS en_riesgo FROM h),
o AS (SELECT *, product(1 - (f + r) / en_riesgo) OVER (PARTITION BY banda ORDER BY dias) AS abiertos FROM a),
b AS (SELECT *, lag(abiertos, 1, 1.0) OVER (PARTITION BY banda ORDER BY dias) AS antes FROM o)
SELECT banda, dias, en_riesgo, f, r, abiertos, riesgo_muerte, riesgo_recuperacion FROM (
  SELECT *, sum(f / en_riesgo * antes) OVER (PARTITION BY banda ORDER BY dias) AS riesgo_muerte,
         sum(r / en_riesgo * antes) OVER (PARTITION BY banda ORDER BY dias) AS riesgo_recuperacion FROM b)
WHERE f + r > 0"""


# ------------------------------------------------------------- nowcast

def nowcast_weeks(raw: DataFrame, settled_after: int = 8) -> DataFrame:
    """For each past cut-off week: cases seen so far of the weeks before, and how many to expect.

    A case counts from its first delivery, in the week of its web report date.
    ``casos_vistos`` are those that had landed by the cut-off week. Weeks old
    enough at the cut-off tell by which factor a week still grew from one week of
    delay to the next; the factors up to ``settled_after`` weeks give
    ``casos_estimados``. ``casos_finales`` is what the week then really held,
    NULL while that is still open. Only cases landed by the cut-off enter its row's
    estimate, so it never changes later.
    """
    first = first_delivery_per_case(raw.select(*VERSION, "fecha_reporte_web"))
    dated = (first.select(monday_of(lenient_date("fecha_reporte_web")).alias("semana"),
                          monday_of(landing_date(F.col("llegada"))).alias("_landed"))
             .where(F.col("semana").isNotNull()))
    delay = F.greatest(F.datediff("_landed", "semana") / 7, F.lit(0))
    # One row per report week: cases with a delay of at most 0, 1, ... weeks.
    weeks = stored(dated.groupBy("semana").agg(
        F.max("_landed").alias("_landed"),
        *[count_where(delay <= d).alias(f"c{d}") for d in range(settled_after + 1)]))
    last = weeks.agg(F.max("_landed")).first()[0]

    def later(n: int | Column) -> Column:
        return F.date_add("semana", F.lit(7) * n)

    # The step from delay d to d + 1 of a week is known d + 1 weeks after it.
    steps = weeks.select("*", F.explode(F.sequence(F.lit(0), F.lit(settled_after))).alias("_age"))
    known = steps.groupBy(later(F.col("_age")).cast("date").alias("semana_corte")).agg(*[
        F.sum(F.when(F.col("_age") == d + 1, F.col(f"c{d + side}")).otherwise(0)).alias(f"{name}{d}")
        for d in range(settled_after) for side, name in ((0, "_from"), (1, "_to"))])
    # At most one row per calendar week.
    so_far = _up_to_now(order="semana_corte")

    def grown(d: int) -> Column:
        before = F.sum(f"_from{d}").over(so_far)
        return F.when(before > 0, F.sum(f"_to{d}").over(so_far) / before)

    factors = known.select("semana_corte", F.array(*[grown(d) for d in range(settled_after)]).alias("_factors"))
    seen = (weeks.select("*", F.posexplode(F.array(*[f"c{d}" for d in range(settled_after)]))
                         .alias("_age", "casos_vistos"))
            .withColumn("semana_corte", later(F.col("_age")))
            .where((F.col("casos_vistos") > 0) & (F.col("semana_corte") <= F.lit(last))))
    ahead = F.slice("_factors", F.col("_age") + 1, F.lit(settled_after))
    return seen.join(factors, "semana_corte").select(
        "semana_corte", "semana", "casos_vistos",
        F.aggregate(ahead, F.col("casos_vistos").cast("double"), lambda x, f: x * f).alias("casos_estimados"),
        F.when(later(settled_after) <= F.lit(last), F.col(f"c{settled_after}")).alias("casos_finales"))


def run_nowcast_weekly_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases expected for each recent week at every past cut-off week."""
    return nowcast_weeks(raw_cases(spark, tables_dir))


# Reference SQL (DuckDB): weekly cases expected after eight weeks, for every cut-off week.
NOWCAST_WEEKLY_CASES_SQL = f"""
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_caso ORDER BY llegada, archivo, fila) AS rn
                          FROM casos_raw WHERE id_caso IS NOT NULL) WHERE rn = 1),
x AS (SELECT CAST(date_trunc('week', {date_sql('fecha_reporte_web')}) AS DATE) AS w,
             CAST(date_trunc('week', {_LANDED_ON}) AS DATE) AS l FROM f),
k AS (SELECT w, l, greatest(date_diff('day', w, l) // 7, 0) AS d FROM x WHERE w IS NOT NULL),
c AS (SELECT w, g.d, count(*) FILTER (WHERE k.d <= g.d) AS n
      FROM k, (SELECT unnest(range(9)) AS d) g GROUP BY 1, 2),
t AS (SELECT max(l) AS last FROM k),
rows AS (SELECT w + 7 * CAST(d AS INTEGER) AS corte, w, d, n FROM c, t
         WHERE d < 8 AND n > 0 AND w + 7 * CAST(d AS INTEGER) <= last),
factor AS (SELECT r.corte, a.d, sum(b.n) / nullif(sum(a.n), 0) AS f
           FROM (SELECT DISTINCT corte FROM rows) r
           JOIN c a ON a.w + 7 * (CAST(a.d AS INTEGER) + 1) <= r.corte JOIN c b ON b.w = a.w AND b.d = a.d + 1
           GROUP BY 1, 2)
SELECT r.corte AS semana_corte, r.w AS semana, r.n AS casos_vistos,
       CASE WHEN count(f.f) = 8 - r.d THEN r.n * product(f.f) END AS casos_estimados,
       CASE WHEN r.w + 56 <= max(t.last) THEN max(e.n) END AS casos_finales
FROM rows r CROSS JOIN t LEFT JOIN factor f ON f.corte = r.corte AND f.d >= r.d
LEFT JOIN c e ON e.w = r.w AND e.d = 8 GROUP BY r.corte, r.w, r.n, r.d"""


# ------------------------------------------------------------- outbreak alerts

def outbreak_alerts(raw: DataFrame, least_cases: int = 3) -> DataFrame:
    """Days on which a municipality has far more new cases than in the days before.

    A case counts at its latest delivery, under its cleaned municipality code. The
    baseline are the seven days from nine to three days earlier, days without cases
    included. A day with at least ``least_cases`` cases raises an alert when it lies
    more than three sample standard deviations above the baseline's mean.

    The comparison runs on whole numbers: with the baseline's sum S and sum of
    squares Q, ``casos > mean + 3 sd`` says ``7 casos > S`` and
    ``2 (7 casos - S)^2 > 21 (7 Q - S^2)``. So an exact tie is never an alert.
    """
    cases = latest_delivery_per_case(raw.select(*VERSION, "codigo_dane_municipio", "fecha_notificacion"))
    daily = (cases.select(clean_code("codigo_dane_municipio").alias("cod_municipio"),
                          lenient_date("fecha_notificacion").alias("fecha"))
             .where(F.col("cod_municipio").isNotNull() & F.col("fecha").isNotNull())
             .groupBy("cod_municipio", "fecha").agg(F.count(F.lit(1)).alias("casos")))
    exact = F.col("casos").cast("decimal(18,0)")
    baseline = Window.partitionBy("cod_municipio").orderBy("_day").rangeBetween(-9, -3)
    days = (daily.withColumn("_day", F.unix_date("fecha"))
            .withColumn("_sum", F.coalesce(F.sum("casos").over(baseline), F.lit(0)).cast("decimal(18,0)"))
            .withColumn("_squares", F.coalesce(F.sum(exact * exact).over(baseline), F.lit(0))))
    spread = 7 * F.col("_squares") - F.col("_sum") * F.col("_sum")
    above = 7 * exact - F.col("_sum")
    return days.where((F.col("casos") >= least_cases) & (above > 0) & (2 * above * above > 21 * spread)).select(
        "cod_municipio", "fecha", "casos", (F.col("_sum").cast("double") / 7).alias("media"),
        F.sqrt(spread.cast("double") / 42).alias("desviacion"))


def run_outbreak_alerts_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipalities and days with far more new cases than in the days before."""
    return outbreak_alerts(raw_cases(spark, tables_dir))


# Reference SQL (DuckDB): days far above a municipality's preceding days.
OUTBREAK_ALERTS_SQL = f"""
WITH {LATEST_PER_CASE_CTE},
d AS (SELECT {CLEAN_CODE_SQL.format(c='codigo_dane_municipio')} AS cod, {date_sql('fecha_notificacion')} AS fecha,
             count(*) AS casos FROM latest GROUP BY 1, 2),
b AS (SELECT a.cod, a.fecha, a.casos, CAST(coalesce(sum(p.casos), 0) AS HUGEINT) AS s,
             CAST(coalesce(sum(p.casos * p.casos), 0) AS HUGEINT) AS q
      FROM d a LEFT JOIN d p ON p.cod = a.cod AND p.fecha BETWEEN a.fecha - 9 AND a.fecha - 3
      WHERE a.cod IS NOT NULL AND a.fecha IS NOT NULL GROUP BY 1, 2, 3)
SELECT cod AS cod_municipio, fecha, casos, s / 7 AS media, sqrt((7 * q - s * s) / 42) AS desviacion FROM b
WHERE casos >= 3 AND 7 * casos > s AND 2 * (7 * casos - s) * (7 * casos - s) > 21 * (7 * q - s * s)"""


# ------------------------------------------------------------- forecast

AHEAD = 4                  # weeks between the last known week and the forecast one
HISTORY_WEEKS = 208        # weeks of history that the forecasts learn from
AVERAGED_WEEKS = [1, 2, 4, 8, 13]
TURN = 1.4                 # from this ratio on, cases count as rising or falling
FORECAST_ERROR_PATH = "refined/modelos/pronostico_error"


@dataclass(frozen=True)
class Forecast:
    rows: DataFrame              # nombre_departamento, semana, casos, pronostico
    total_error: float           # sum of |pronostico - casos| over the rows with known cases
    repeated_error: float        # the same when the value of four weeks earlier is repeated


def _trend(ratio: Column) -> Column:
    return F.when(ratio > TURN, 1).when(ratio < 1 / TURN, -1).otherwise(0)


def weekly_calendar(raw: DataFrame, history_weeks: int = HISTORY_WEEKS) -> tuple[DataFrame, object]:
    """Distinct cases per department and notification week, and the last week with a case.

    Holds every week of the history up to ``AHEAD`` weeks after the last one, with 0 for
    weeks without cases and NULL for those still to come.
    """
    cases = latest_delivery_per_case(raw.select(*VERSION, DEPT, "fecha_notificacion"))
    counts = stored(cases.select(department_name(DEPT).alias(DEPT),
                                 monday_of(lenient_date("fecha_notificacion")).alias("semana"))
                    .where(F.col("semana").isNotNull())
                    .groupBy(DEPT, "semana").agg(F.count(F.lit(1)).alias("casos")))
    first, last = counts.agg(F.min("semana"), F.max("semana")).first()
    start = F.greatest(F.lit(first), F.date_sub(F.lit(last), 7 * history_weeks))
    weeks = F.sequence(start, F.date_add(F.lit(last), 7 * AHEAD), F.expr("INTERVAL 7 DAYS"))
    calendar = counts.select(DEPT).distinct().withColumn("semana", F.explode(weeks))
    held = counts.select(F.col(DEPT).alias("_dept"), F.col("semana").alias("_week"), "casos")
    filled = calendar.join(held, F.col(DEPT).eqNullSafe(F.col("_dept")) & (F.col("semana") == F.col("_week")), "left")
    return filled.select(DEPT, "semana", F.when(F.col("semana") <= F.lit(last), F.coalesce("casos", F.lit(0)))
                         .alias("casos")), last


def forecast_weeks(raw: DataFrame, shown_weeks: int = 26) -> Forecast:
    """Weekly cases of each department, forecast four weeks ahead.

    Every week of the last half year and the four weeks to come get a forecast from
    the cases known four weeks earlier. Candidates are the means of the last 1 to 13
    weeks, and the last two weeks carried on by the growth of all departments
    together. Which one is used is learnt: of all weeks known by then whose forecast
    was made in the same phase (cases rising, steady or falling over four weeks, and
    over a quarter), the candidate with the least total error.
    """
    calendar, last = weekly_calendar(raw)
    if last is None:
        return Forecast(calendar.withColumn("pronostico", F.lit(None).cast("double")), 0.0, 0.0)
    by_week = Window.orderBy("semana")       # at most one row per week of the history

    def mean(column: str, weeks: int, window, back: int = AHEAD) -> Column:
        frame = window.rowsBetween(-(back + weeks - 1), -back)
        return F.coalesce(F.avg(column).over(frame), F.lit(0.0))

    total = calendar.groupBy("semana").agg(F.sum("casos").alias("_total"))
    recent, earlier = mean("_total", 2, by_week), mean("_total", 2, by_week, 2 * AHEAD)
    quarter = mean("_total", 4, by_week) / F.greatest(mean("_total", 13, by_week), F.lit(1e-9))
    growth = F.least(F.greatest((2 * recent + 1) / (2 * earlier + 1), F.lit(0.25)), F.lit(4.0))
    phases = total.select("semana", growth.alias("_growth"),
                          F.struct(_trend(recent / F.greatest(earlier, F.lit(1e-9))), _trend(quarter)).alias("_phase"))

    by_dept = Window.partitionBy(DEPT).orderBy("semana")
    means = [mean("casos", n, by_dept) for n in AVERAGED_WEEKS]
    rows = calendar.select("*", F.array(*means).alias("_means")).join(F.broadcast(phases), "semana")
    carried = [F.col("_means")[1] * F.col("_growth"), F.col("_means")[1] * F.sqrt("_growth")]
    rows = stored(rows.select(DEPT, "semana", "casos", "_phase", F.concat("_means", F.array(*carried)).alias("_guesses")))

    candidates = range(len(means) + len(carried))
    errors = rows.groupBy("_phase", "semana").agg(*[
        F.sum(F.abs(F.col("_guesses")[i] - F.col("casos"))).alias(f"_error{i}") for i in candidates])
    known = (Window.partitionBy("_phase").orderBy(F.unix_date("semana"))
             .rangeBetween(Window.unboundedPreceding, -7 * AHEAD))
    past = F.array(*[F.coalesce(F.sum(f"_error{i}").over(known), F.lit(0.0)) for i in candidates])
    best = errors.select("semana", past.alias("_past")).select(
        "semana", (F.array_position("_past", F.array_min("_past")) - 1).cast("int").alias("_best"))

    shown = stored(rows.where(F.col("semana") > F.date_sub(F.lit(last), 7 * shown_weeks))
                   .join(F.broadcast(best), "semana")
                   .select(DEPT, "semana", "casos", F.get("_guesses", F.col("_best")).alias("pronostico"),
                           F.col("_guesses")[0].alias("_repeated")))
    ours, repeated = shown.agg(*[F.coalesce(F.sum(F.abs(F.col(c) - F.col("casos"))), F.lit(0.0))
                                 for c in ("pronostico", "_repeated")]).first()
    return Forecast(shown.drop("_repeated"), float(ours), float(repeated))


def run_forecast_weekly_cases_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly cases per department forecast four weeks ahead; the total error is written beside it."""
    forecast = forecast_weeks(raw_cases(spark, tables_dir))
    log.info("total error %.1f; repeating the value of four weeks earlier %.1f",
             forecast.total_error, forecast.repeated_error)
    overwrite_parquet(spark.createDataFrame([(forecast.total_error, forecast.repeated_error)],
                                            "error_total double, error_repetido double"),
                      lake_path(spark, FORECAST_ERROR_PATH))
    return forecast.rows
