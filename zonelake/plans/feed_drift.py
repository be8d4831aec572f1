"""Weekly drift of the case feed: new spellings and formats in any field.

The trusted rules read exact texts and a few date and age formats; a value written
in a new way silently turns into NULL or into a group of its own. So each field's
values are reduced to their forms, with every digit written as 9, and each week's
forms are compared with those of the weeks before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonelake.plans.deliveries import dedupe_raw, landing_date
from zonelake.schema import RAW_FIELDS
from zonelake.session import stored
from zonelake.sources.tables import raw_cases

#: Calendar weeks that a week is compared with.
WEEKS_BEFORE = 4


def weekly_forms(raw: DataFrame) -> DataFrame:
    """Rows of each (columna, semana, forma); NULL is a form too. Lines delivered twice count once."""
    fields = F.array(*[F.struct(F.lit(c).alias("columna"), F.translate(c, "012345678", "9" * 9).alias("forma"))
                       for c in RAW_FIELDS])
    week = F.trunc(landing_date(F.col("llegada")), "week")
    return (dedupe_raw(raw).select(week.alias("semana"), F.inline(fields))
            .groupBy("columna", "semana", "forma").agg(F.count(F.lit(1)).alias("n")))


def feed_drift(raw: DataFrame) -> DataFrame:
    """Per field and landing week: rows, distance to the four weeks before, and forms never seen before.

    The distance is half the summed difference of the forms' shares: 0 for the same
    mix, 1 for no form in common, NULL without rows in those weeks. Only forms and
    their counts are shuffled after the first aggregation, and later weeks never
    change the result of earlier ones.
    """
    forms = stored(weekly_forms(raw))
    # Every field has one value in every row, so one field's counts give each week's rows.
    day = F.datediff("semana", F.lit("1970-01-01"))
    before = Window.orderBy(day).rangeBetween(-7 * WEEKS_BEFORE, -7)
    weeks = (forms.where(F.col("columna") == RAW_FIELDS[0]).groupBy("semana").agg(F.sum("n").alias("filas"))
             .withColumn("_antes", F.sum("filas").over(before)))
    shifted = F.explode(F.sequence(F.lit(0), F.lit(WEEKS_BEFORE))).alias("k")
    mixes = (forms.select("*", shifted)
             .groupBy("columna", F.date_add("semana", F.col("k") * 7).alias("semana"), "forma")
             .agg(F.sum(F.when(F.col("k") == 0, F.col("n")).otherwise(0)).alias("ahora"),
                  F.sum(F.when(F.col("k") > 0, F.col("n")).otherwise(0)).alias("antes")))
    # One row per calendar week, whatever the amount of data.
    distance = (mixes.join(F.broadcast(weeks), "semana").groupBy("columna", "semana", "filas")
                .agg((F.sum(F.abs(F.col("ahora") / F.col("filas") - F.col("antes") / F.col("_antes"))) / 2).alias("distancia")))
    first = (forms.where(F.col("forma").isNotNull()).groupBy("columna", "forma")
             .agg(F.min("semana").alias("semana"), F.min_by("n", "semana").alias("n"))
             .groupBy("columna", "semana").agg(F.sort_array(F.collect_list("forma")).alias("formas_nuevas"),
                                               F.sum("n").alias("filas_nuevas")))
    return distance.join(first, ["columna", "semana"], "left").select(
        "columna", "semana", "filas", "distancia", F.coalesce("formas_nuevas", F.array().cast("array<string>")).alias("formas_nuevas"),
        F.coalesce("filas_nuevas", F.lit(0).cast("long")).alias("filas_nuevas"))


def run_case_feed_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly drift of every delivered field."""
    return feed_drift(raw_cases(spark, tables_dir))


# Reference SQL (DuckDB): each week's forms against the four weeks before and all earlier ones.
CASE_FEED_DRIFT_SQL = f"""
WITH f AS (SELECT unnest([{', '.join(f"'{c}'" for c in RAW_FIELDS)}]) AS columna,
                  unnest([{', '.join(f"regexp_replace({c}, '[0-9]', '9', 'g')" for c in RAW_FIELDS)}]) AS forma,
                  CAST(date_trunc('week', timezone('UTC', llegada)) AS DATE) AS semana
           FROM (SELECT DISTINCT * FROM casos_raw)),
h AS (SELECT columna, semana, forma, count(*) AS n FROM f GROUP BY ALL),
t AS (SELECT columna, semana, sum(n) AS filas FROM h GROUP BY ALL),
b AS (SELECT t.columna, t.semana, h.forma, sum(h.n) AS n FROM t JOIN h ON h.columna = t.columna
      AND h.semana BETWEEN t.semana - 28 AND t.semana - 7 GROUP BY ALL),
bt AS (SELECT columna, semana, sum(n) AS filas FROM b GROUP BY ALL),
u AS (SELECT columna, semana, forma, n AS a, 0 AS z FROM h UNION ALL SELECT columna, semana, forma, 0, n FROM b),
g AS (SELECT columna, semana, forma, sum(a) AS a, sum(z) AS z FROM u GROUP BY ALL),
d AS (SELECT columna, semana, sum(abs(a / t.filas - z / bt.filas)) / 2 AS distancia
      FROM g JOIN t USING (columna, semana) JOIN bt USING (columna, semana) GROUP BY ALL),
e AS (SELECT columna, semana, list_sort(list(forma)) AS formas, sum(n) AS n FROM h
      WHERE forma IS NOT NULL AND NOT EXISTS (SELECT 1 FROM h o WHERE o.columna = h.columna AND o.forma = h.forma
                                              AND o.semana < h.semana) GROUP BY ALL)
SELECT columna, semana, CAST(t.filas AS BIGINT) AS filas, distancia, coalesce(formas, []) AS formas_nuevas,
       CAST(coalesce(n, 0) AS BIGINT) AS filas_nuevas
FROM t LEFT JOIN d USING (columna, semana) LEFT JOIN e USING (columna, semana)"""
