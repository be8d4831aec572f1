"""Surveillance estimates, the open release and municipality links, on made-up cases with
answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import case_rows, snapshots_df
from zonelake.plans.municipality_links import resolve_municipalities
from zonelake.plans.open_release import ATTRIBUTES, publish_cases
from zonelake.plans.surveillance import forecast_weeks, nowcast_weeks, outbreak_alerts, outcome_risk
from zonelake.sources.tables import raw_cases

DAY = dt.timedelta(days=1)
START = dt.date(2021, 3, 1)     # a Monday


def test_outcome_risk_counts_open_cases_only_while_observed(spark):
    diagnosed = {"edad": "34", "fecha_diagnostico": str(START)}
    rows = outcome_risk(case_rows(spark, [
        diagnosed | {"recuperado": "Fallecido", "fecha_muerte": str(START + 2 * DAY)},
        diagnosed | {"recuperado": "Recuperado", "fecha_recuperacion": str(START + 3 * DAY)},
        diagnosed | {"recuperado": "Activo", "llegada": dt.datetime(2021, 3, 3, 5)},
        diagnosed | {"recuperado": "Recuperado", "fecha_recuperacion": str(START + 5 * DAY)},
        # Left out: recovered before the diagnosis, and no diagnosis date.
        diagnosed | {"recuperado": "Recuperado", "fecha_recuperacion": str(START - DAY)},
        {"edad": "34", "recuperado": "Fallecido", "fecha_muerte": str(START)},
    ])).orderBy("dias").collect()
    assert [tuple(r) for r in rows] == [
        ("30-39", 2, 4, 1, 0, 0.75, 0.25, 0.0),
        ("30-39", 3, 2, 0, 1, 0.375, 0.25, 0.375),
        ("30-39", 5, 1, 0, 1, 0.0, 0.25, 0.75)]


def test_the_three_outcome_probabilities_add_up_to_one(spark, sf0001):
    total = F.col("abiertos") + F.col("riesgo_muerte") + F.col("riesgo_recuperacion")
    assert outcome_risk(raw_cases(spark, sf0001)).where(F.abs(total - 1) > 1e-9).isEmpty()


def landed(week: int, delay: int, n: int) -> list[dict]:
    reported = START + week * 7 * DAY
    return n * [{"fecha_reporte_web": str(reported),
                 "llegada": dt.datetime.combine(reported + delay * 7 * DAY, dt.time(12))}]


def test_nowcast_grows_weeks_as_earlier_ones_grew(spark):
    # Week 0: 2 cases at once, 1 more after one week. Week 1: 4 cases at once.
    rows = nowcast_weeks(case_rows(spark, landed(0, 0, 2) + landed(0, 1, 1) + landed(1, 0, 4)), settled_after=1)
    got = {tuple(r) for r in rows.collect()}
    weeks = START, START + 7 * DAY
    assert got == {(weeks[0], weeks[0], 2, None, 3), (weeks[1], weeks[1], 4, 6.0, None)}


def test_later_rows_never_change_a_nowcast(spark, sf0001):
    raw = raw_cases(spark, sf0001)
    cutoff = dt.date(2021, 6, 14)
    known = raw.where(F.col("llegada") < F.lit(dt.datetime.combine(cutoff + 7 * DAY, dt.time())))
    shown = ["semana_corte", "semana", "casos_vistos", F.round("casos_estimados", 6)]
    before, after = (sorted(nowcast_weeks(rows).where(F.col("semana_corte") <= F.lit(cutoff)).select(*shown).collect(),
                            key=str) for rows in (known, raw))
    assert before and before == after


def daily(counts: dict[int, int], code: str = "5001") -> list[dict]:
    return [{"codigo_dane_municipio": code, "fecha_notificacion": str(START + day * DAY)}
            for day, n in counts.items() for _ in range(n)]


def test_outbreak_alert_needs_more_than_three_deviations(spark):
    # Mean 1 and deviation 1 over seven days, so 4 cases are an exact tie and 5 are above.
    baseline = {0: 2, 1: 2, 2: 2, 3: 1}
    tie, above = baseline | {9: 4}, baseline | {9: 5}
    # Both spellings of the code are one municipality; three cases out of nothing are an alert.
    spelled = daily({9: 2}, "06001") + daily({9: 1}, "6001.0")
    rows = outbreak_alerts(case_rows(spark, daily(tie, "1") + daily(above, "2") + spelled + daily({9: 9}, "x"))).where(
        F.col("fecha") == F.lit(START + 9 * DAY))
    assert sorted(map(tuple, rows.collect())) == [
        ("2", START + 9 * DAY, 5, 1.0, 1.0), ("6001", START + 9 * DAY, 3, 0.0, 0.0)]


def test_forecast_beats_repeating_old_values_and_never_looks_ahead(spark, sf001):
    raw = raw_cases(spark, sf001)
    forecast = forecast_weeks(raw)
    assert forecast.total_error <= forecast.repeated_error
    rows = forecast.rows.collect()
    weeks = sorted({r.semana for r in rows})
    assert len(weeks) == 30 and len(rows) == len({(r.nombre_departamento, r.semana) for r in rows})
    last = weeks[25]
    assert all((r.casos is None) == (r.semana > last) and r.pronostico >= 0 for r in rows)

    # Three times as many cases in the last two weeks leave all forecasts made before them alone.
    late = raw.where(F.col("fecha_notificacion") >= str(last - 7 * DAY))
    more = [late.withColumn("id_caso", F.concat("id_caso", F.lit(f"-{i}"))) for i in range(2)]
    changed = forecast_weeks(raw.unionByName(more[0]).unionByName(more[1]))
    early = {(r.nombre_departamento, r.semana): r.pronostico for r in changed.rows.collect()}
    assert all(early[r.nombre_departamento, r.semana] == pytest.approx(r.pronostico)
               for r in rows if r.semana < last + 3 * 7 * DAY)


def test_release_coarsens_in_stages(spark, tmp_path):
    def cases(n, **given):
        return n * [{"nombre_departamento": "Norte", "edad": "31", "recuperado": "Activo"} | given]

    raw = case_rows(spark, cases(5, codigo_dane_municipio="1", sexo="F")
                    + cases(3, codigo_dane_municipio="2", sexo="F") + cases(2, codigo_dane_municipio="3", sexo="F")
                    + cases(4, codigo_dane_municipio="1", sexo="M") + cases(1, sexo=None)
                    + cases(4, nombre_departamento="Sur"))
    release = publish_cases(raw, str(tmp_path / "abiertos"))
    rows = spark.read.parquet(release.path)
    assert (release.released, release.withheld) == (15, 4)
    got = {tuple(r) for r in rows.groupBy("nivel", *ATTRIBUTES, "recuperado").count().collect()}
    assert got == {(0, "norte", "1", "30-39", "F", "Activo", 5), (1, "norte", None, "30-39", "F", "Activo", 5),
                   (2, "norte", None, None, None, "Activo", 5)}


def test_municipality_is_found_by_code_then_by_unique_name(spark):
    stamp = "20240102_000000"
    snaps = spark.createDataFrame(
        [(5001, "Villa Alta ", 1, stamp), (5002, "San Juan", 1, stamp), (5003, "SAN JUAN", 1, stamp),
         (8001, "San Juan", 1, stamp), (8001, "San Juan Bajo", 1, stamp), (None, "Villa Alta", 1, stamp),
         (9001, "Old Town", 1, "20230101_000000")], snapshots_df(spark).schema)
    departments = spark.createDataFrame([(5001, "05"), (5002, "05"), (5003, "05"), (8001, "08")],
                                        "cod_municipio bigint, cod_departamento string")
    places = {("5001", "05", "x"): (5001, "codigo"), ("05001", "05", "x"): (5001, "codigo_limpio"),
              (None, "05", " villa ALTA"): (5001, "nombre"), ("77", "08", "san juan"): (8001, "nombre"),
              ("77", "08", "San Juan Bajo"): (8001, "nombre"), (None, "05", "San Juan"): (None, "ninguno"),
              ("9001", "09", "Old Town"): (None, "ninguno"), (None, None, None): (None, "ninguno")}
    columns = ["codigo_dane_municipio", "cod_divipola_depto", "nombre_municipio"]
    raw = case_rows(spark, 2 * [dict(zip(columns, place)) for place in places])
    got = resolve_municipalities(raw, snaps, departments).collect()
    assert {tuple(r[c] for c in columns): (r.cod_municipio, r.metodo) for r in got} == places
    assert [r.filas for r in got] == len(places) * [2]


@pytest.mark.parametrize("job", [outcome_risk, nowcast_weeks, outbreak_alerts, lambda raw: forecast_weeks(raw).rows])
def test_no_cases_give_no_rows(spark, job):
    assert job(case_rows(spark, [{}]).limit(0)).isEmpty()
