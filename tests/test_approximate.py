"""Approximate jobs against exact brute-force answers and their stated error bounds,
and the model jobs against their quality bars."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest

from zonelake.functions.rules import department_name
from zonelake.plans import deliveries, epidemiology, models
from zonelake.plans.trusted import trusted_rows
from zonelake.functions.rules import counted_recovery_days
from zonelake.sources.tables import raw_cases


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_distinct_cases_within_five_percent(spark, tables):
    raw = raw_cases(spark, tables).select(department_name("nombre_departamento").alias("d"), "id_caso")
    exact = defaultdict(set)
    rows = Counter()
    for r in raw.collect():
        rows[r.d] += 1
        if r.id_caso is not None:
            exact[r.d].add(r.id_caso)
    got = {r.nombre_departamento: (r.rows, r.casos_aprox)
           for r in deliveries.run_distinct_cases_approx_by_department(spark, tables).collect()}
    assert set(got) == set(rows)
    for d, (n, approx) in got.items():
        true = len(exact[d])
        assert n == rows[d]
        assert abs(approx - true) <= 0.05 * true
        assert (approx == 0) == (true == 0)


def test_heavy_municipalities_bounds(spark, tables):
    counts = Counter(r.codigo_dane_municipio for r in raw_cases(spark, tables)
                     .where("codigo_dane_municipio IS NOT NULL").select("codigo_dane_municipio").collect())
    n = sum(counts.values())
    got = {r.codigo_dane_municipio: r.casos_aprox
           for r in deliveries.run_approx_top_municipalities(spark, tables).collect()}
    for code, c in counts.items():
        if c >= 0.01 * n:
            assert code in got
        if c < 0.005 * n:
            assert code not in got
    for code, approx in got.items():
        assert abs(approx - counts[code]) <= 0.001 * n


def test_recovery_quantiles_rank_error(spark, tables):
    t = trusted_rows(spark, tables).select("nombre_departamento", counted_recovery_days().alias("d"))
    values = defaultdict(list)
    for r in t.where("d IS NOT NULL").collect():
        values[r.nombre_departamento].append(r.d)
    got = epidemiology.run_recovery_days_quantiles_approx(spark, tables).collect()
    assert {r.nombre_departamento for r in got} == set(values)
    for r in got:
        vs = sorted(values[r.nombre_departamento])
        n = len(vs)
        assert r.n == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks, f"{v} is not one of the durations"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_exact_median_even_and_odd(spark):
    # Made-up spans: 'a' has an even count, 'b' an odd one, 'c' only NULLs.
    df = spark.createDataFrame([("a", 1), ("a", 5), ("a", 3), ("a", 10), ("b", 2), ("b", -4), ("b", 2),
                                ("c", None)], "nombre_departamento string, dias int")
    from zonelake.operators.distribution import exact_median
    got = {r.nombre_departamento: tuple(r)[1:] for r in exact_median(df, "nombre_departamento", "dias").collect()}
    assert got == {"a": (4, 4.0, 1, 10), "b": (3, 2.0, -4, 2)}


def test_outcome_classifier_quality(spark, tables, tmp_path):
    result = models.outcome_classifier(raw_cases(spark, tables), str(tmp_path / "model"))
    scores = result.scores
    assert scores.where("p_fallecido < 0 OR p_fallecido > 1 OR p_fallecido IS NULL").count() == 0
    assert scores.count() == raw_cases(spark, tables).where("id_caso IS NOT NULL").select("id_caso").distinct().count()
    if result.test_deaths >= 50:
        assert result.test_auc is not None and result.test_auc >= 0.80


def test_growth_curves_cover_every_department(spark, tables):
    fits = models.run_growth_curve_fit_by_department(spark, tables)
    depts = {r.nombre_departamento for r in trusted_rows(spark, tables)
             .where("fecha_notificacion IS NOT NULL").select("nombre_departamento").distinct().collect()}
    rows = fits.collect()
    assert {r.nombre_departamento for r in rows} == depts
    total = trusted_rows(spark, tables).where("fecha_notificacion IS NOT NULL").count()
    assert sum(r.casos_ola for r in rows) == total


def test_profile_clusters_cover_matched_municipalities(spark, tables):
    clusters = models.run_municipality_profile_clusters(spark, tables)
    matched = (trusted_rows(spark, tables).where("nombre_municipio_complementario IS NOT NULL")
               .select("codigo_dane_municipio", "nombre_municipio_complementario", "poblacion_total")
               .distinct().count())
    assert clusters.count() == matched
    assert clusters.select("cluster").distinct().count() <= 4
