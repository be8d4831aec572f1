"""The analysts' case register and the epidemic measures that rest on it.

The feed sends a case again whenever something about it changes, and a later row
may have lost a field that an earlier one had. ``case_register`` keeps one row per
case with each field at its last readable value. On it build

* ``active_cases``: open cases of each department on every day,
* ``reproduction_number``: how many people one case goes on to infect,
* ``standardised_fatality``: fatality compared as if all had the same ages and sexes.

All three first count cases per department and day or stratum; windows and joins
see only those counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonelake.functions.duckdb_rules import date_sql, int_sql
from zonelake.functions.rules import age_in_years, clean_code, count_where, day_first_date, lenient_date, lenient_int
from zonelake.operators.series import fill_gaps, running_total
from zonelake.plans.quality import CLEAN_CODE_SQL
from zonelake.schema import ACTIVE, DECEASED, RECOVERED
from zonelake.session import lake_path, source_tag, stored
from zonelake.sinks.writers import overwrite_parquet
from zonelake.sources.tables import raw_cases

REGISTER_PATH = "trusted/registro_casos"
DEPT = "cod_departamento"
REGISTER_DATES = ["fecha_notificacion", "fecha_inicio_sintomas", "fecha_diagnostico", "fecha_recuperacion", "fecha_muerte"]


# ------------------------------------------------------------- register

def _one_of(text: str, values: list[str]) -> Column:
    """The value that ``text`` spells, whatever its case and outer spaces."""
    spelt = F.lower(F.trim(F.col(text)))
    return F.coalesce(*[F.when(spelt == v.lower(), F.lit(v)) for v in values])


def case_register(raw: DataFrame) -> DataFrame:
    """One row per case id, each field from the case's newest row in which it is readable.

    A field that no row has readable is NULL. Rows without a case id are left out.
    Every field keeps its own maximum, so partitions reduce a case before the
    shuffle, and a query of the register computes only the fields it uses.
    """
    fields = {DEPT: F.col("cod_divipola_depto"), "cod_municipio": clean_code("codigo_dane_municipio"),
              **{c: F.coalesce(lenient_date(c), day_first_date(c)) for c in REGISTER_DATES},
              "edad_anios": age_in_years(lenient_int("edad"), F.col("unidad_medida_edad")),
              "sexo": _one_of("sexo", ["F", "M"]),
              "recuperado": _one_of("recuperado", [RECOVERED, DECEASED, ACTIVE])}
    read = raw.where(F.col("id_caso").isNotNull()).select(
        "id_caso", F.struct("llegada", "archivo", "fila").alias("_version"), *[v.alias(c) for c, v in fields.items()])
    return read.groupBy("id_caso").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("_version"))).alias(c) for c in fields])


def run_curate_case_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the case register and return it."""
    path = f"{lake_path(spark, REGISTER_PATH)}/{source_tag(tables_dir)}"
    register = case_register(raw_cases(spark, tables_dir))
    overwrite_parquet(register, path)
    return spark.read.schema(register.schema).parquet(path)


def _register_date_sql(c: str) -> str:
    day_first = "(?s)^\\s*(\\d{1,2})/(\\d{1,2})/(\\d{4})( .*)?\\s*$"
    year, month, day = (f"regexp_extract({c}, '{day_first}', {group})" for group in (3, 2, 1))
    return (f"coalesce({date_sql(c)}, TRY_CAST({year} || '-' || lpad({month}, 2, '0') || '-' || lpad({day}, 2, '0') "
            "AS DATE))")


def _newest_sql(value: str, name: str) -> str:
    return f"arg_max({value}, (llegada, archivo, fila)) FILTER (WHERE {value} IS NOT NULL) AS {name}"


_AGE_SQL = (f"CASE WHEN {int_sql('edad')} >= 0 THEN CASE unidad_medida_edad WHEN '1' THEN {int_sql('edad')}::DOUBLE "
            f"WHEN '2' THEN {int_sql('edad')} / 12.0 WHEN '3' THEN {int_sql('edad')} / 365.0 END END")
_SEX_SQL = "CASE WHEN upper(trim(sexo, ' ')) IN ('F', 'M') THEN upper(trim(sexo, ' ')) END"
_OUTCOME_SQL = ("CASE lower(trim(recuperado, ' ')) WHEN 'recuperado' THEN 'Recuperado' WHEN 'fallecido' THEN 'Fallecido' "
                "WHEN 'activo' THEN 'Activo' END")
_REGISTER_CTE = "registro AS (SELECT id_caso, " + ", ".join(
    [_newest_sql("cod_divipola_depto", DEPT),
     _newest_sql(CLEAN_CODE_SQL.format(c="codigo_dane_municipio"), "cod_municipio"),
     *[_newest_sql(_register_date_sql(c), c) for c in REGISTER_DATES],
     _newest_sql(_AGE_SQL, "edad_anios"), _newest_sql(_SEX_SQL, "sexo"), _newest_sql(_OUTCOME_SQL, "recuperado")]
) + " FROM casos_raw WHERE id_caso IS NOT NULL GROUP BY id_caso)"

# Reference SQL (DuckDB): one row per case, each field at its last readable value.
CASE_REGISTER_SQL = f"WITH {_REGISTER_CTE} SELECT * FROM registro"


# ------------------------------------------------------------- active cases

def active_cases(register: DataFrame) -> DataFrame:
    """Cases opening, closing and still open, for every department and calendar day.

    A case opens on its diagnosis and closes on its death or recovery; active ones
    stay open. Cases without a diagnosis date or outcome are left out, and so are
    closed ones whose closing date is missing or before the diagnosis. The days run
    from a department's first opening to the last change in any department.
    """
    died, recovered = (F.col("recuperado") == v for v in (DECEASED, RECOVERED))
    closed = F.when(died, F.col("fecha_muerte")).when(recovered, F.col("fecha_recuperacion"))
    cases = (register.withColumn("_fin", closed)
             .where((F.col("fecha_diagnostico").isNotNull() & (F.col("recuperado") == ACTIVE))
                    | (F.col("_fin") >= F.col("fecha_diagnostico"))))
    counts = ["nuevos", "fallecidos", "recuperados"]
    opening = F.struct(F.col("fecha_diagnostico").alias("dia"), F.lit("nuevos").alias("que"))
    closing = F.struct(F.col("_fin").alias("dia"), F.when(died, "fallecidos").otherwise("recuperados").alias("que"))
    daily = stored(cases.select(DEPT, F.explode(F.array(opening, closing)).alias("_e")).select(DEPT, "_e.*")
                   .where(F.col("dia").isNotNull())
                   .groupBy(DEPT, "dia").agg(*[count_where(F.col("que") == c).alias(c) for c in counts]))
    last = daily.agg(F.max("dia")).first()[0]
    ends = daily.select(DEPT).distinct().select(
        DEPT, F.lit(last).cast("date").alias("dia"), *[F.lit(0).cast("long").alias(c) for c in counts])
    days = daily.union(ends).groupBy(DEPT, "dia").agg(*[F.sum(c).alias(c) for c in counts])
    return (fill_gaps(days, DEPT, "dia", counts)
            .withColumn("_mas", F.col("nuevos") - F.col("fallecidos") - F.col("recuperados"))
            .select(DEPT, "dia", *counts, running_total("_mas", DEPT, "dia").alias("activos")))


def run_active_cases_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open cases of each department on every day."""
    return active_cases(case_register(raw_cases(spark, tables_dir)))


# Reference SQL (DuckDB): open cases per department and day.
ACTIVE_CASES_SQL = f"""
WITH {_REGISTER_CTE},
c AS (SELECT cod_departamento AS d, recuperado AS o, fecha_diagnostico AS a,
             CASE recuperado WHEN 'Fallecido' THEN fecha_muerte WHEN 'Recuperado' THEN fecha_recuperacion END AS z
      FROM registro WHERE fecha_diagnostico IS NOT NULL),
v AS (SELECT * FROM c WHERE o = 'Activo' OR z >= a),
span AS (SELECT d, unnest(generate_series(min(a), (SELECT max(greatest(a, coalesce(z, a))) FROM v), INTERVAL 1 DAY))::DATE AS dia
         FROM v GROUP BY d),
e AS (SELECT d, a AS dia, 1 AS n, 0 AS f, 0 AS r FROM v
      UNION ALL SELECT d, z, 0, (o = 'Fallecido')::INT, (o = 'Recuperado')::INT FROM v WHERE z IS NOT NULL
      UNION ALL SELECT d, dia, 0, 0, 0 FROM span),
s AS (SELECT d, dia, sum(n)::BIGINT AS n, sum(f)::BIGINT AS f, sum(r)::BIGINT AS r FROM e GROUP BY ALL)
SELECT d, dia, n, f, r, (sum(n - f - r) OVER (PARTITION BY d ORDER BY dia))::BIGINT FROM s"""


# ------------------------------------------------------------- reproduction number

#: Days after which a case can still infect others, and the scale of the weights' decay.
INFECTIOUS_DAYS, DECAY_DAYS = 14, 1.6
WINDOW_DAYS = 7
#: Shape and scale of the gamma prior.
PRIOR_SHAPE, PRIOR_SCALE = 1, 5


def infection_weights() -> list[float]:
    """Share of a case's infections that happen 1, 2, ... days later."""
    raw = [s * s * math.exp(-s / DECAY_DAYS) for s in range(1, INFECTIOUS_DAYS + 1)]
    return [w / sum(raw) for w in raw]


def reproduction_number(register: DataFrame) -> DataFrame:
    """Estimated infections per case, for each department and day within reach of earlier cases.

    New cases of the last seven days are compared with the infections that earlier
    cases exert on those days (``presion_7d``), under a gamma prior. Each day's
    count is dealt to the days it bears on, so days without cases need no rows and
    later cases change no earlier day.
    """
    weights = infection_weights()
    # What a case notified k days ago adds to the pressure on the window's days.
    reach = INFECTIOUS_DAYS + WINDOW_DAYS
    pressure = [math.fsum(weights[k - j - 1] for j in range(WINDOW_DAYS) if 1 <= k - j <= INFECTIOUS_DAYS)
                for k in range(reach)]
    daily = stored(register.where(F.col("fecha_notificacion").isNotNull())
                   .groupBy(DEPT, F.col("fecha_notificacion").alias("_dia")).agg(F.count(F.lit(1)).alias("_n")))
    last = daily.agg(F.max("_dia")).first()[0]
    dealt = daily.select(DEPT, "_dia", "_n", F.posexplode(F.array(*map(F.lit, pressure))).alias("_k", "_w"))
    denominator = F.lit(1 / PRIOR_SCALE) + F.col("presion_7d")
    return (dealt.withColumn("dia", F.date_add("_dia", F.col("_k"))).where(F.col("dia") <= F.lit(last).cast("date"))
            .groupBy(DEPT, "dia")
            .agg(F.sum(F.when(F.col("_k") < WINDOW_DAYS, F.col("_n")).otherwise(0)).alias("casos_7d"),
                 F.sum(F.col("_w") * F.col("_n")).alias("presion_7d"), F.max("_k").alias("_k"))
            .where("_k > 0")
            .select(DEPT, "dia", "casos_7d", "presion_7d", ((PRIOR_SHAPE + F.col("casos_7d")) / denominator).alias("r"),
                    (F.sqrt(PRIOR_SHAPE + F.col("casos_7d")) / denominator).alias("desviacion")))


def run_reproduction_number_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many people one case goes on to infect, per department and day."""
    return reproduction_number(case_register(raw_cases(spark, tables_dir)))


# Reference SQL (DuckDB): reproduction number per department and day.
REPRODUCTION_NUMBER_SQL = f"""
WITH {_REGISTER_CTE},
i AS (SELECT cod_departamento AS d, fecha_notificacion AS t, count(*) AS n FROM registro
      WHERE fecha_notificacion IS NOT NULL GROUP BY ALL),
w AS (SELECT s, s * s * exp(-s / 1.6) / sum(s * s * exp(-s / 1.6)) OVER () AS w FROM range(1, 15) AS r(s)),
days AS (SELECT DISTINCT d, t + k::INT AS t FROM i, range(1, 21) AS r(k) WHERE t + k::INT <= (SELECT max(t) FROM i)),
c AS (SELECT days.d, days.t, coalesce(sum(n), 0)::BIGINT AS c FROM days
      LEFT JOIN i ON i.d IS NOT DISTINCT FROM days.d AND i.t BETWEEN days.t - 6 AND days.t GROUP BY ALL),
p AS (SELECT days.d, days.t, sum(n * w) AS p FROM days, range(0, 7) AS r(j), w, i
      WHERE i.d IS NOT DISTINCT FROM days.d AND i.t = days.t - j::INT - s::INT GROUP BY ALL)
SELECT c.d, c.t, c, p, (1 + c) / (0.2 + p), sqrt(1 + c) / (0.2 + p)
FROM c JOIN p ON c.d IS NOT DISTINCT FROM p.d AND c.t = p.t"""


# ------------------------------------------------------------- standardised fatality

def standardised_fatality(register: DataFrame) -> DataFrame:
    """Deaths of each department against those that its cases' ages and sexes lead to expect.

    A stratum is a sex and a ten-year age band, unknown being a value of either. Its
    death rate over all departments gives the expected deaths. The limits hold the
    ratio of deaths to expected deaths with 95% probability (Byar's approximation).
    """
    strata = (register.where(F.col("recuperado").isin(DECEASED, RECOVERED))
              .groupBy(DEPT, "sexo", F.when(F.col("edad_anios") < 90, F.floor(F.col("edad_anios") / 10))
                       .when(F.col("edad_anios") >= 90, F.lit(9)).alias("banda"))
              .agg(F.count(F.lit(1)).alias("n"), count_where(F.col("recuperado") == DECEASED).alias("f")))
    everywhere = Window.partitionBy("sexo", "banda")
    deaths, more, expected = F.col("fallecidos"), F.col("fallecidos") + 1, F.col("esperados")

    def limit(count: Column, sign: int) -> Column:
        return count * F.pow(1 - 1 / (9 * count) + sign * 1.96 / (3 * F.sqrt(count)), 3)

    return (strata.withColumn("_rate", F.sum("f").over(everywhere) / F.sum("n").over(everywhere))
            .groupBy(DEPT).agg(F.sum("n").alias("casos"), F.sum("f").alias("fallecidos"),
                               F.sum(F.col("n") * F.col("_rate")).alias("esperados"))
            .select(DEPT, "casos", "fallecidos", "esperados", (deaths / F.col("casos")).alias("letalidad"),
                    F.when(expected > 0, deaths / expected).alias("razon"),
                    F.when(expected > 0, F.when(deaths > 0, limit(F.nullif(deaths, F.lit(0)), -1) / expected).otherwise(0.0))
                    .alias("limite_inferior"),
                    F.when(expected > 0, limit(more, 1) / expected).alias("limite_superior")))


def run_standardised_fatality_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fatality of each department as if all had the same ages and sexes."""
    return standardised_fatality(case_register(raw_cases(spark, tables_dir)))


# Reference SQL (DuckDB): fatality standardised by age and sex.
STANDARDISED_FATALITY_SQL = f"""
WITH {_REGISTER_CTE},
c AS (SELECT cod_departamento AS d, sexo AS s, least(floor(edad_anios / 10), CASE WHEN edad_anios IS NOT NULL THEN 9 END) AS b,
             (recuperado = 'Fallecido')::INT AS f FROM registro WHERE recuperado IN ('Fallecido', 'Recuperado')),
x AS (SELECT *, avg(f) OVER (PARTITION BY s, b) AS q FROM c),
t AS (SELECT d, count(*) AS n, sum(f)::BIGINT AS f, sum(q) AS e FROM x GROUP BY d)
SELECT d, n, f, e, f / n, CASE WHEN e > 0 THEN f / e END,
       CASE WHEN e > 0 THEN CASE WHEN f = 0 THEN 0 ELSE f * pow(1 - 1 / (9 * f) - 1.96 / (3 * sqrt(f)), 3) / e END END,
       CASE WHEN e > 0 THEN (f + 1) * pow(1 - 1 / (9 * (f + 1)) + 1.96 / (3 * sqrt(f + 1)), 3) / e END
FROM t"""
