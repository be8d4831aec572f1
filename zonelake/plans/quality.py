"""Feed-quality audits of the raw case rows.

These jobs show what the trusted rules do to the delivered text: how names,
ages and dates parse, which municipality codes fail to match and why, which
rows the rules would silently turn into NULLs, and a per-column profile. Each
audit aggregates by the raw text first, so the expensive part is one partially
aggregated shuffle whose size is the number of distinct texts.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from zonelake.functions.duckdb_rules import date_sql, dept_sql, int_sql
from zonelake.functions.rules import clean_code, code_text, department_name, lenient_date, lenient_int
from zonelake.operators.enrich import latest_snapshot
from zonelake.schema import CASE_DATE_FIELDS, RAW_CASE_COLUMNS, RAW_FIELDS
from zonelake.session import lake_path
from zonelake.sinks.writers import overwrite_parquet
from zonelake.sources.tables import raw_cases, snapshots

DEPT = "nombre_departamento"


# ------------------------------------------------------------- name, age and date audits

def department_name_audit(raw: DataFrame) -> DataFrame:
    """Each raw department spelling, its trusted name and its rows."""
    counts = raw.groupBy(F.col(DEPT).alias("raw_name")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("raw_name", department_name("raw_name").alias(DEPT), "rows")


def run_normalize_department_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw department spelling with its trusted name and rows."""
    return department_name_audit(raw_cases(spark, tables_dir))


# Reference SQL (DuckDB): raw department spellings and their trusted names.
NORMALIZE_DEPARTMENT_NAMES_SQL = f"""
SELECT nombre_departamento AS raw_name, {dept_sql('nombre_departamento')} AS nombre_departamento, count(*) AS rows
FROM casos_raw GROUP BY 1"""


def age_audit(raw: DataFrame) -> DataFrame:
    """Each raw age text, the int it parses to and its rows."""
    counts = raw.groupBy(F.col("edad").alias("raw_edad")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("raw_edad", lenient_int("raw_edad").alias("edad"), "rows")


def run_parse_case_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw age text with the int it parses to and its rows."""
    return age_audit(raw_cases(spark, tables_dir))


# Reference SQL (DuckDB): raw age texts and their parsed ints.
PARSE_CASE_AGES_SQL = f"""
SELECT edad AS raw_edad, {int_sql('edad')} AS edad, count(*) AS rows FROM casos_raw GROUP BY 1"""


def date_audit(raw: DataFrame, columns: list[str] = CASE_DATE_FIELDS) -> DataFrame:
    """Per date column and distinct non-NULL text: the parsed date and its rows."""
    long = raw.unpivot([], columns, "column_name", "raw_text").where(F.col("raw_text").isNotNull())
    counts = long.groupBy("column_name", "raw_text").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("column_name", "raw_text", lenient_date("raw_text").alias("parsed"), "rows")


def run_parse_case_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each date text per date column with the date it parses to and its rows."""
    return date_audit(raw_cases(spark, tables_dir))


# Reference SQL (DuckDB): date texts per column and how they parse.
PARSE_CASE_DATES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS raw_text, {date_sql(c)} AS parsed, count(*) AS rows "
    f"FROM casos_raw WHERE {c} IS NOT NULL GROUP BY {c}" for c in CASE_DATE_FIELDS)


# ------------------------------------------------------------- municipality keys

def _codes_by_text(raw: DataFrame) -> DataFrame:
    return raw.groupBy(F.col("codigo_dane_municipio").alias("code")).agg(F.count(F.lit(1)).alias("rows"))


def _snapshot_codes(snaps: DataFrame) -> DataFrame:
    return latest_snapshot(snaps).select(code_text("cod_municipio").alias("snap_code")).distinct()


def key_match(raw: DataFrame, snaps: DataFrame) -> DataFrame:
    """Rows and distinct code texts per match outcome against the latest snapshot."""
    codes = _codes_by_text(raw)
    known = _snapshot_codes(snaps)
    exact = known.select(F.col("snap_code").alias("_exact"))
    fixed = known.select(F.col("snap_code").alias("_fixed"))
    j = (codes.join(exact, codes["code"] == exact["_exact"], "left")
         .join(fixed, clean_code(codes["code"]) == fixed["_fixed"], "left"))
    outcome = (F.when(F.col("code").isNull(), F.lit("null_code"))
               .when(F.col("_exact").isNotNull(), F.lit("matched"))
               .when(F.col("_fixed").isNotNull(), F.lit("fixable"))
               .otherwise(F.lit("unmatched")))
    return j.groupBy(outcome.alias("outcome")).agg(F.sum("rows").alias("rows"),
                                                   F.count("code").alias("distinct_codes"))


def run_municipality_key_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per municipality match outcome against the latest snapshot."""
    return key_match(raw_cases(spark, tables_dir), snapshots(spark, tables_dir))


# A cleaned municipality code (DuckDB); {c} stands for the raw code.
CLEAN_CODE_SQL = ("CASE WHEN regexp_matches(regexp_replace(regexp_replace(regexp_replace({c}, "
                  "'^\\s+|\\s+$', '', 'g'), '\\.0$', ''), '^0+', ''), '^\\d+$') THEN "
                  "regexp_replace(regexp_replace(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), "
                  "'\\.0$', ''), '^0+', '') END")
_LATEST_CODES_CTE = """
codes AS (SELECT DISTINCT CAST(cod_municipio AS VARCHAR) AS c FROM municipios_snapshots
          WHERE date_ingesta = (SELECT max(date_ingesta) FROM municipios_snapshots) AND cod_municipio IS NOT NULL)"""

# Reference SQL (DuckDB): match outcome of raw codes against the latest snapshot.
MUNICIPALITY_KEY_MATCH_SQL = f"""
WITH {_LATEST_CODES_CTE.strip()},
r AS (SELECT codigo_dane_municipio AS code, count(*) AS rows FROM casos_raw GROUP BY 1),
o AS (SELECT r.*, CASE WHEN code IS NULL THEN 'null_code'
                       WHEN code IN (SELECT c FROM codes) THEN 'matched'
                       WHEN {CLEAN_CODE_SQL.format(c='code')} IN (SELECT c FROM codes) THEN 'fixable'
                       ELSE 'unmatched' END AS outcome FROM r)
SELECT outcome, sum(rows) AS rows, count(code) AS distinct_codes FROM o GROUP BY 1"""


def unmatched_codes(raw: DataFrame, snaps: DataFrame) -> DataFrame:
    """Raw code texts that match no latest-snapshot code, with a suggested repair."""
    known = _snapshot_codes(snaps)
    per_code = (raw.where(F.col("codigo_dane_municipio").isNotNull())
                .groupBy("codigo_dane_municipio")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.array_sort(F.collect_set("cod_divipola_depto")).alias("departments")))
    unmatched = per_code.join(known, per_code["codigo_dane_municipio"] == known["snap_code"], "left_anti")
    with_clean = unmatched.withColumn("cleaned", clean_code("codigo_dane_municipio"))
    fixed = known.select(F.col("snap_code").alias("_fixed"))
    j = with_clean.join(fixed, with_clean["cleaned"] == fixed["_fixed"], "left")
    return j.select("codigo_dane_municipio", "rows", "cleaned",
                    F.col("_fixed").isNotNull().alias("cleaned_matches"), "departments")


def run_unmatched_municipality_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw codes matching no latest-snapshot code, with a suggested repair."""
    return unmatched_codes(raw_cases(spark, tables_dir), snapshots(spark, tables_dir))


# Reference SQL (DuckDB): unmatched raw codes with their repair and departments.
UNMATCHED_MUNICIPALITY_CODES_SQL = f"""
WITH {_LATEST_CODES_CTE.strip()},
r AS (SELECT codigo_dane_municipio, count(*) AS rows,
             coalesce(list_sort(list_distinct(list(cod_divipola_depto) FILTER (WHERE cod_divipola_depto IS NOT NULL))),
                      []::VARCHAR[]) AS departments
      FROM casos_raw WHERE codigo_dane_municipio IS NOT NULL GROUP BY 1)
SELECT codigo_dane_municipio, rows, {CLEAN_CODE_SQL.format(c='codigo_dane_municipio')} AS cleaned,
       coalesce({CLEAN_CODE_SQL.format(c='codigo_dane_municipio')} IN (SELECT c FROM codes), false)
         AS cleaned_matches, departments
FROM r WHERE codigo_dane_municipio NOT IN (SELECT c FROM codes)"""


# ------------------------------------------------------------- department name variants

def fold_name(name: str | None) -> str | None:
    """Accents removed (canonical decomposition, combining marks dropped),
    lower-cased, white-space runs made one space, outer spaces removed."""
    if name is None:
        return None
    decomposed = unicodedata.normalize("NFD", name)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(bare.lower().split())


def folded_name(names):
    """``fold_name`` as an Arrow-batched pandas UDF column.

    The body is built here so that it ships to the Python workers by value.
    """
    import unicodedata as ud

    def fold(name):
        if name is None:
            return None
        bare = "".join(ch for ch in ud.normalize("NFD", name) if not ud.combining(ch))
        return " ".join(bare.lower().split())

    @pandas_udf("string")
    def fold_batch(batch: pd.Series) -> pd.Series:
        return batch.map(fold)

    return fold_batch(names)


def name_variants(raw: DataFrame) -> DataFrame:
    """Folded keys held by two or more distinct trusted department names.

    Folding needs Unicode decomposition, which has no JVM built-in; it runs as
    an Arrow-batched pandas UDF over the distinct names only, after the rows are
    aggregated by name.
    """
    names = (raw.select(department_name(DEPT).alias("name")).where(F.col("name").isNotNull())
             .groupBy("name").agg(F.count(F.lit(1)).alias("rows")))
    folded = names.withColumn("folded", folded_name("name"))
    out = folded.groupBy("folded").agg(F.array_sort(F.collect_list("name")).alias("variants"),
                                       F.sum("rows").alias("rows"))
    return out.where(F.size("variants") >= 2)


def run_department_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted department names that still split one department."""
    return name_variants(raw_cases(spark, tables_dir))


# ------------------------------------------------------------- quarantine

QUARANTINE_PATH = "quarantine/casos_rechazados"
_TYPED_CHECKS = [("edad", lenient_int), ("fecha_notificacion", lenient_date),
                 ("fecha_diagnostico", lenient_date), ("fecha_recuperacion", lenient_date)]


def bad_case_rows(raw: DataFrame) -> DataFrame:
    """Rows with a field whose text the trusted rules turn into NULL, with the
    failing field names; one row per (archivo, fila)."""
    fails = [F.when(F.col(c).isNotNull() & rule(c).isNull(), F.lit(c)) for c, rule in _TYPED_CHECKS]
    reasons = F.array_sort(F.array_compact(F.array(*fails)))
    flagged = raw.select("archivo", "fila", "id_caso", reasons.alias("reasons"))
    return flagged.where(F.size("reasons") > 0).dropDuplicates(["archivo", "fila"])


def run_quarantine_bad_case_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantined rows beside the lake and return them."""
    path = lake_path(spark, QUARANTINE_PATH)
    overwrite_parquet(bad_case_rows(raw_cases(spark, tables_dir)), path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB): rows whose typed fields the trusted rules turn into NULL.
QUARANTINE_BAD_CASE_ROWS_SQL = f"""
WITH f AS (SELECT DISTINCT archivo, fila, id_caso, list_sort(list_filter([
    CASE WHEN edad IS NOT NULL AND {int_sql('edad')} IS NULL THEN 'edad' END,
    CASE WHEN fecha_notificacion IS NOT NULL AND {date_sql('fecha_notificacion')} IS NULL THEN 'fecha_notificacion' END,
    CASE WHEN fecha_diagnostico IS NOT NULL AND {date_sql('fecha_diagnostico')} IS NULL THEN 'fecha_diagnostico' END,
    CASE WHEN fecha_recuperacion IS NOT NULL AND {date_sql('fecha_recuperacion')} IS NULL THEN 'fecha_recuperacion' END
  ], lambda x: x IS NOT NULL)) AS reasons FROM casos_raw)
SELECT * FROM f WHERE len(reasons) > 0"""


# ------------------------------------------------------------- column profile

def column_profile(raw: DataFrame) -> DataFrame:
    """Rows, NULLs, distinct values and longest text per raw column.

    The table is unpivoted to (column, value) and counted per distinct pair
    first, so each column's distinct values are counted by one shuffle for all
    columns together instead of one expanded pass per column. Instants count by
    their value, not by their local text. An empty table gives a row per column.
    """
    text_cols = {f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"}
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 (F.unix_micros(c) if kind == "timestamp" else F.col(c)).cast("string").alias("v"),
                 F.lit(c in text_cols).alias("is_text"))
        for c, kind in raw.dtypes]))
    per_value = (raw.select(cells.alias("c")).select("c.*")
                 .groupBy("column_name", "v", "is_text").agg(F.count(F.lit(1)).alias("n")))
    found = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("v").isNull(), F.col("n"))).alias("nulls"),
        F.count("v").alias("distinct_values"),
        F.max(F.when(F.col("is_text"), F.length("v"))).alias("max_length"))
    columns = raw.sparkSession.createDataFrame(list(enumerate(raw.columns)), "position int, column_name string")
    return (columns.join(found, "column_name", "left").na.fill(0, ["rows", "nulls", "distinct_values"])
            .orderBy("position").select("column_name", "rows", "nulls", "distinct_values", "max_length"))


def run_case_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs, distinct values and longest text per raw column."""
    return column_profile(raw_cases(spark, tables_dir))


# Reference SQL (DuckDB): per-column profile of the raw table.
CASE_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values, "
    + ("NULL::INTEGER" if c in ("fila", "llegada") else f"max(length({c}))::INTEGER")
    + " AS max_length FROM casos_raw" for c in RAW_CASE_COLUMNS)


# ------------------------------------------------------------- preview

def preview_row(raw: DataFrame) -> DataFrame:
    """One delivered row as (position, column_name, value) pairs for the 23 fields."""
    one = raw.select(*RAW_FIELDS).limit(1)
    pairs = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                               F.col(c).alias("value")) for i, c in enumerate(RAW_FIELDS)])
    return one.select(F.inline(pairs))


def run_raw_preview_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw row as (position, column, value) pairs."""
    return preview_row(raw_cases(spark, tables_dir))
