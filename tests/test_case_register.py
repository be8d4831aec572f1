"""The case register and its measures on made-up cases, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from fixtures import case_rows
from zonelake.plans.case_register import (active_cases, case_register, infection_weights, reproduction_number,
                                          standardised_fatality)

REGISTER = ("id_caso string, cod_departamento string, fecha_notificacion date, fecha_diagnostico date, "
            "fecha_recuperacion date, fecha_muerte date, edad_anios double, sexo string, recuperado string")


def day(n: int) -> dt.date:
    return dt.date(2021, 3, n)


def register(spark, cases):
    names = [c.split()[0] for c in REGISTER.split(", ")]
    return spark.createDataFrame([tuple(c.get(n) for n in names) for c in cases], REGISTER)


def test_spoilt_fields_keep_their_last_readable_value(spark):
    def sent(d, **fields):
        return {"id_caso": "7", "llegada": dt.datetime(2021, 5, d), **fields}

    row, = case_register(case_rows(spark, [
        sent(1, fecha_diagnostico="5/3/2021 0:00:00", edad="18", unidad_medida_edad="2", sexo=" f ", recuperado="ACTIVO",
             codigo_dane_municipio="05001.0", cod_divipola_depto="05"),
        sent(3, fecha_diagnostico="31/2/2021", edad="n/a", unidad_medida_edad="1", sexo="x", recuperado=" fallecido",
             fecha_muerte="2021-3-9T10", codigo_dane_municipio="?"),
        sent(2, fecha_diagnostico="2021-03-06", recuperado="Recuperado", fecha_muerte="8/3/2021tarde"),
        {"id_caso": None, "sexo": "M"}])).collect()
    assert row.asDict() == {
        "id_caso": "7", "cod_departamento": "05", "cod_municipio": "5001", "fecha_notificacion": None,
        "fecha_inicio_sintomas": None, "fecha_diagnostico": day(6), "fecha_recuperacion": None, "fecha_muerte": day(9),
        "edad_anios": 1.5, "sexo": "F", "recuperado": "Fallecido"}


def test_active_cases_balance_on_every_day(spark):
    rows = active_cases(register(spark, [
        {"cod_departamento": "05", "fecha_diagnostico": day(1), "recuperado": "Fallecido", "fecha_muerte": day(3)},
        {"cod_departamento": "05", "fecha_diagnostico": day(1), "recuperado": "Activo"},
        {"cod_departamento": "05", "fecha_diagnostico": day(3), "recuperado": "Recuperado", "fecha_recuperacion": day(3)},
        {"fecha_diagnostico": day(4), "recuperado": "Activo"},
        # Left out: closed before it opened, and closed on no known day.
        {"cod_departamento": "05", "fecha_diagnostico": day(2), "recuperado": "Recuperado", "fecha_recuperacion": day(1)},
        {"cod_departamento": "05", "fecha_diagnostico": day(2), "recuperado": "Fallecido"}]))
    assert {tuple(r) for r in rows.collect()} == {
        ("05", day(1), 2, 0, 0, 2), ("05", day(2), 0, 0, 0, 2), ("05", day(3), 1, 1, 1, 1), ("05", day(4), 0, 0, 0, 1),
        (None, day(4), 1, 0, 0, 1)}


def test_reproduction_number_weighs_earlier_cases(spark):
    cases = [{"cod_departamento": "05", "fecha_notificacion": day(d)} for d in (1, 1, 3)]
    rows = reproduction_number(register(spark, cases)).orderBy("dia").collect()
    w = infection_weights()
    assert sum(w) == pytest.approx(1)
    pressures = {day(2): 2 * w[0], day(3): 2 * (w[0] + w[1])}
    assert [r.dia for r in rows] == list(pressures)
    for r, n in zip(rows, (2, 3)):
        below = 0.2 + pressures[r.dia]
        assert (r.casos_7d, r.presion_7d) == (n, pytest.approx(pressures[r.dia]))
        assert (r.r, r.desviacion) == (pytest.approx((1 + n) / below), pytest.approx(math.sqrt(1 + n) / below))


def test_later_cases_change_no_earlier_reproduction_number(spark):
    cases = [{"cod_departamento": "05", "fecha_notificacion": day(d)} for d in (1, 2, 2, 5, 9)]
    before, after = ({r.dia: round(r.r, 12) for r in reproduction_number(register(spark, part)).collect()}
                     for part in (cases[:4], cases))
    assert before == {d: r for d, r in after.items() if d <= day(5)}


def test_fatality_is_compared_within_age_and_sex(spark):
    def cases(dept, age, deaths, recoveries):
        return [{"cod_departamento": dept, "edad_anios": age, "sexo": "F", "recuperado": o}
                for o in ["Fallecido"] * deaths + ["Recuperado"] * recoveries]

    rows = {r.cod_departamento: r for r in standardised_fatality(register(
        spark, cases("05", 95.0, 3, 1) + cases("08", 101.0, 1, 3) + cases("08", 20.0, 0, 4) + cases("11", None, 0, 2))).collect()}
    assert {k: (r.casos, r.fallecidos, r.esperados, r.letalidad, r.razon) for k, r in rows.items()} == {
        "05": (4, 3, 2.0, 0.75, 1.5), "08": (8, 1, 2.0, 0.125, 0.5), "11": (2, 0, 0.0, 0.0, None)}
    assert rows["05"].limite_inferior == pytest.approx(3 * (1 - 1 / 27 - 1.96 / (3 * math.sqrt(3))) ** 3 / 2)
    assert rows["05"].limite_superior == pytest.approx(4 * (1 - 1 / 36 + 1.96 / 6) ** 3 / 2)


def test_no_cases_give_no_rows(spark):
    none = case_register(case_rows(spark, [{}]).limit(0))
    for measure in (active_cases, reproduction_number, standardised_fatality):
        assert measure(none).count() == 0
