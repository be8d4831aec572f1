"""The change feed and the weekly drift of the feed on made-up rows, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from fixtures import case_rows
from zonelake.plans.feed_drift import feed_drift
from zonelake.schema import RAW_FIELDS


def at(d: int) -> dt.datetime:
    return dt.datetime(2021, 3, d, 12)


HISTORY = [
    {"id_caso": "1", "llegada": at(1), "fila": 2, "sexo": "F", "recuperado": "Activo"},
    {"id_caso": "1", "llegada": at(1), "fila": 2, "sexo": "F", "recuperado": "Activo"},
    {"id_caso": "2", "llegada": at(1), "fila": 3},
    {"id_caso": "1", "llegada": at(1), "fila": 9, "sexo": "f", "recuperado": "Activo"},
    {"id_caso": None, "llegada": at(1), "fila": 10, "sexo": "M"},
    {"id_caso": "1", "llegada": at(2), "fila": 2, "sexo": "f", "recuperado": "Activo"},
    {"id_caso": "1", "llegada": at(3), "fila": 2, "sexo": None, "recuperado": "Fallecido"},
    {"id_caso": "1", "llegada": at(4), "fila": 2, "sexo": "f", "recuperado": "Activo"},
]
CHANGES = {
    ("1", 1, 2, "alta", (("recuperado", None, "Activo"), ("sexo", None, "F"))),
    ("2", 1, 3, "alta", ()),
    ("1", 1, 9, "cambio", (("sexo", "F", "f"),)),
    ("1", 3, 2, "cambio", (("recuperado", "Activo", "Fallecido"), ("sexo", "f", None))),
    ("1", 4, 2, "cambio", (("recuperado", "Fallecido", "Activo"), ("sexo", None, "f"))),
}


def history(spark, rows):
    return case_rows(spark, [{"archivo": f"raw/casos/{r['llegada'].day}.csv"} | r for r in rows])


def published(feed):
    rows = [(r.id_caso, r.llegada.day, r.fila, r.operacion, tuple(map(tuple, r.cambios))) for r in feed.changes().collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_new_forms_and_distance_to_the_weeks_before(spark):
    # 1 March 2021 is a Monday; the fourth week has no rows and the last lies five weeks after the third.
    sent = [(1, "12"), (7, "7"), (8, "45"), (8, "n/a"), (9, "n/a"), (9, None), (15, "n/b"), (15, "33")]
    rows = [{"llegada": at(d), "edad": v} for d, v in sent] + [{"llegada": dt.datetime(2021, 4, 19), "edad": "12"}]
    raw = case_rows(spark, rows)
    drift = feed_drift(raw.union(raw.limit(3)))
    got = {(r.semana.month, r.semana.day): tuple(r)[2:] for r in drift.where("columna = 'edad'").collect()}
    assert got == {
        (3, 1): (2, None, ["9", "99"], 2),
        (3, 8): (4, pytest.approx((1 / 2 + 1 / 4 + 1 / 2 + 1 / 4) / 2), ["n/a"], 2),
        # Before: 99 twice, 9 once, n/a twice and NULL once.
        (3, 15): (2, pytest.approx((1 / 6 + 1 / 6 + 1 / 3 + 1 / 6 + 1 / 2) / 2), ["n/b"], 1),
        (4, 19): (1, None, [], 0)}
    assert drift.count() == 4 * len(RAW_FIELDS)
    early = feed_drift(raw.where("llegada < '2021-03-15'")).collect()
    assert {str(r) for r in early} <= {str(r) for r in drift.collect()}
