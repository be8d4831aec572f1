"""A small hand-made case table and municipality snapshots with known answers.

All values are made up for the tests. The rows pin down the trusted rules:
trimming and lower-casing, time parts, a leading zero that must not match,
junk and fractional ages, wrong-case outcomes, negative and day-first
durations, accents, unmatched and NULL keys, and a leap day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from zonelake.schema import RAW_CASE_DDL, RAW_CASE_COLUMNS

# id, department, code, age, unit, sex, status, outcome, diagnosis, recovery
CASES = [
    ("1", "NORTE", "5001", "30", "1", "F", "Leve", "Recuperado", "2020-03-01", "2020-03-11"),
    ("2", " Norte ", "5001", "50", "1", "M", "Leve", "Recuperado", "2020-03-01 00:00:00", "2020-03-21 00:00:00"),
    ("3", "norte", "05001", "n/a", "1", "F", "Leve", "recuperado", "2020-03-01", "2020-06-09"),
    ("4", "RÍO", "8001", "6", "2", "f", "Leve", "Recuperado", "2020-03-10", "2020-03-08"),
    ("5", "RÍO", "8001", "42.9", "1", "M", "Grave", "Recuperado", "6/3/2020 0:00:00", "2020-03-20"),
    ("6", "RIO", "9999", "80", "1", "M", "Fallecido", "Fallecido", "2020-04-01", None),
    ("7", None, None, None, "1", None, None, None, None, None),
    ("8", "NORTE", "9999", "10", "1", "F", "Leve", "Recuperado", "2020-02-28", "2020-03-02"),
]

MUNICIPALITIES = [(5001, "Villa Alta", 200000), (8001, "Puerto Bajo", 50000), (7001, "Sin Casos", 1000)]
STAMPS = ["20240101_000000", "20240102_000000"]


def raw_cases_df(spark: SparkSession) -> DataFrame:
    rows = []
    for i, (cid, dept, code, age, unit, sex, status, outcome, diag, recov) in enumerate(CASES):
        values = dict.fromkeys(RAW_CASE_COLUMNS)
        values.update(id_caso=cid, nombre_departamento=dept, codigo_dane_municipio=code, edad=age,
                      unidad_medida_edad=unit, sexo=sex, estado=status, recuperado=outcome,
                      fecha_diagnostico=diag, fecha_recuperacion=recov,
                      columna_extra_date="2024-01-01", archivo="raw/casos/date=2024-01-01/a.csv",
                      fila=i + 2, llegada=dt.datetime(2024, 1, 1, 3, 0, 0))
        rows.append(tuple(values[c] for c in RAW_CASE_COLUMNS))
    return spark.createDataFrame(rows, RAW_CASE_DDL)


def case_rows(spark: SparkSession, cases: list[dict]) -> DataFrame:
    """Raw rows of made-up cases: the given fields, the others empty. Each is a line of its own
    file line and, unless told otherwise, a case of its own."""
    rows = []
    for i, given in enumerate(cases):
        values = dict.fromkeys(RAW_CASE_COLUMNS) | {
            "id_caso": f"c{i}", "columna_extra_date": "2021-01-01", "archivo": "raw/casos/a.csv", "fila": i + 2,
            "llegada": dt.datetime(2021, 1, 1)} | given
        rows.append(tuple(values[c] for c in RAW_CASE_COLUMNS))
    return spark.createDataFrame(rows, RAW_CASE_DDL)


def snapshots_df(spark: SparkSession, stamps: list[str] = STAMPS) -> DataFrame:
    rows = [(code, name, pop, s) for s in stamps for code, name, pop in MUNICIPALITIES]
    return spark.createDataFrame(
        rows, "cod_municipio bigint, nombre_municipio string, poblacion_total bigint, date_ingesta string")


# Expected department summaries: (name, cases, mean age, mean recovery days).
SUMMARY_LATEST = [("norte", 4, 30.0, 11.0), ("río", 2, 24.0, -2.0), (None, 1, None, 0.0), ("rio", 1, 80.0, 0.0)]
SUMMARY_ALL_SNAPSHOTS = [("norte", 6, 34.0, 12.6), ("río", 4, 24.0, -2.0), (None, 1, None, 0.0),
                         ("rio", 1, 80.0, 0.0)]
SEX_STATUS_LATEST = [("F", "Leve", 3), (None, None, 1), ("M", "Fallecido", 1), ("M", "Grave", 1),
                     ("M", "Leve", 1), ("f", "Leve", 1)]
