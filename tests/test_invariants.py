"""Invariants over real tables: totals agree across zones, and results do not
depend on how many shuffle partitions the session uses."""

from __future__ import annotations

import os

import pytest

from zonelake.plans import epidemiology, refined
from zonelake.plans.trusted import trusted_rows


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_summary_totals_equal_trusted_rows(spark, tables):
    trusted = trusted_rows(spark, tables)
    n = trusted.count()
    dept = refined.summarize_departments(trusted).agg({"total_casos_por_depto": "sum"}).first()[0]
    sex = refined.summarize_sex_status(trusted).agg({"total_casos": "sum"}).first()[0]
    daily = epidemiology.daily_cases(trusted).agg({"casos": "sum"}).first()[0]
    assert dept == sex == daily == n


@pytest.mark.parametrize("build", [
    lambda t: refined.summarize_departments(t),
    lambda t: epidemiology.rolling_7day_cases(t),
    lambda t: epidemiology.recovery_days_median(t),
    lambda t: epidemiology.municipality_rank(t),
], ids=["summary", "rolling", "median", "rank"])
def test_results_do_not_depend_on_partitions(spark, tables, build):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            rows = build(trusted_rows(spark, tables)).collect()
            results.append(sorted(str(tuple(round(v, 9) if isinstance(v, float) else v for v in r))
                                  for r in rows))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]
