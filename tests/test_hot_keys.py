"""Jobs over a made-up case table where one case id holds most rows, checked
against plain Python answers."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

from zonelake.operators.latest import first_delivery_per_case, latest_delivery_per_case
from zonelake.plans.deliveries import status_transitions
from zonelake.schema import RAW_CASE_COLUMNS, RAW_CASE_DDL

OUTCOMES = ["Activo", "Recuperado", "recuperado", None, "Fallecido"]


def made_up_rows(n_hot: int = 400, seed: int = 3):
    """Case '1' is hot: its deliveries spread over many days and files, with
    repeated lines and NULL outcomes; a few other cases are small."""
    rnd = random.Random(seed)
    base = dt.datetime(2021, 1, 1, 0, 0, 0)
    rows = []
    for i in range(n_hot):
        when = base + dt.timedelta(hours=rnd.randint(0, 24 * 30))
        rows.append(("1", when, f"raw/casos/f{rnd.randint(0, 20)}.csv", rnd.randint(2, 50), rnd.choice(OUTCOMES)))
    rows += rows[:25]  # the same lines delivered twice
    for cid in ("2", "3", "03"):
        for k in range(4):
            rows.append((cid, base + dt.timedelta(days=k), "raw/casos/g.csv", k + 2, rnd.choice(OUTCOMES)))
    rows.append((None, base, "raw/casos/g.csv", 99, "Activo"))
    return rows


def as_raw(spark, rows):
    out = []
    for cid, when, path, fila, outcome in rows:
        values = dict.fromkeys(RAW_CASE_COLUMNS)
        values.update(id_caso=cid, llegada=when, archivo=path, fila=fila, recuperado=outcome,
                      columna_extra_date="2021-01-01")
        out.append(tuple(values[c] for c in RAW_CASE_COLUMNS))
    return spark.createDataFrame(out, RAW_CASE_DDL)


def test_transitions_of_a_hot_case(spark):
    rows = made_up_rows()
    history = defaultdict(set)
    for cid, when, path, fila, outcome in rows:
        if cid is not None:
            history[cid].add((when, path, fila, outcome))
    want_n, want_cases = Counter(), defaultdict(set)
    for cid, items in history.items():
        ordered = sorted(items, key=lambda r: (r[0], r[1], r[2]))
        for a, b in zip(ordered, ordered[1:]):
            if a[3] != b[3]:
                want_n[(a[3], b[3])] += 1
                want_cases[(a[3], b[3])].add(cid)
    got = {(r.from_status, r.to_status): (r.transitions, r.cases)
           for r in status_transitions(as_raw(spark, rows)).collect()}
    assert got == {k: (v, len(want_cases[k])) for k, v in want_n.items()}


def test_latest_and_first_row_of_a_hot_case(spark):
    rows = made_up_rows()
    raw = as_raw(spark, rows)
    by_id = defaultdict(list)
    for cid, when, path, fila, outcome in rows:
        if cid is not None:
            by_id[cid].append((when, path, fila, outcome))
    latest = {r.id_caso: (r.llegada, r.archivo, r.fila, r.recuperado)
              for r in latest_delivery_per_case(raw).collect()}
    first = {r.id_caso: (r.llegada, r.archivo, r.fila, r.recuperado)
             for r in first_delivery_per_case(raw).collect()}
    assert latest == {k: max(v, key=lambda r: r[:3]) for k, v in by_id.items()}
    assert first == {k: min(v, key=lambda r: r[:3]) for k, v in by_id.items()}


def test_transitions_deal_more_rows_to_more_tasks(spark, monkeypatch):
    from zonelake import session

    raw = as_raw(spark, made_up_rows())
    want = sorted(map(str, status_transitions(raw).collect()))
    monkeypatch.setattr(session, "ROWS_PER_TASK", 20)
    spread = status_transitions(raw)
    tasks = -(-raw.count() // 20)
    assert f"hashpartitioning(id_caso, {tasks})" in re.sub(r"#\d+", "", spread._jdf.queryExecution().toString())
    assert sorted(map(str, spread.collect())) == want
