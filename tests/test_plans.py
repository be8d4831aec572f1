"""Physical plan checks: column pruning reaches the scan, the dimension is
broadcast, aggregation is partial before the shuffle, and no Python runs in
the hot path of the published jobs."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from zonelake.plans import deliveries, epidemiology, refined
from zonelake.plans.trusted import trusted_rows


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def raw_read_schema(plan: str) -> set[str]:
    for block in plan.split("\n\n"):
        if "casos_raw.parquet" in block:
            m = re.search(r"ReadSchema: struct<(.*)>", block)
            if m:
                return {f.split(":")[0] for f in m.group(1).split(",")}
    raise AssertionError("no scan of casos_raw in plan")


def test_department_summary_reads_only_needed_columns(spark, tables):
    summary = refined.summarize_departments(trusted_rows(spark, tables))
    plan = plan_of(summary)
    assert raw_read_schema(plan) == {"codigo_dane_municipio", "nombre_departamento", "edad",
                                     "recuperado", "fecha_diagnostico", "fecha_recuperacion"}


def test_sex_status_reads_two_columns_and_the_key(spark, tables):
    plan = plan_of(refined.summarize_sex_status(trusted_rows(spark, tables)))
    assert raw_read_schema(plan) == {"codigo_dane_municipio", "sexo", "estado"}


def test_dimension_is_broadcast_and_aggregation_is_partial(spark, tables):
    plan = plan_of(refined.summarize_departments(trusted_rows(spark, tables)))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert re.search(r"HashAggregate.*partial_count", plan.replace("\n", " "))


@pytest.mark.parametrize("build", [
    lambda s, t: refined.summarize_departments(trusted_rows(s, t)),
    lambda s, t: epidemiology.rolling_7day_cases(trusted_rows(s, t)),
    lambda s, t: deliveries.run_department_summary_latest_status(s, t),
    lambda s, t: deliveries.run_distinct_cases_approx_by_department(s, t),
])
def test_no_python_in_hot_path(spark, tables, build):
    plan = plan_of(build(spark, tables))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_latest_snapshot_is_a_literal_filter(spark, tables):
    plan = plan_of(trusted_rows(spark, tables))
    assert re.search(r"PushedFilters: \[.*EqualTo\(date_ingesta,\d{8}_\d{6}\)", plan)
