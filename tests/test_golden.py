"""The trusted build and both summaries on the hand-made fixture with known answers."""

from __future__ import annotations

import pytest

from fixtures import (SEX_STATUS_LATEST, SUMMARY_ALL_SNAPSHOTS, SUMMARY_LATEST, raw_cases_df,
                      snapshots_df)
from zonelake.plans.refined import (department_order, sex_status_order, summarize_departments,
                                    summarize_sex_status)
from zonelake.plans.trusted import build_trusted
from zonelake.schema import TRUSTED_COLUMNS


def rounded(rows):
    return [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_department_summary_latest(spark, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        trusted = build_trusted(raw_cases_df(spark), snapshots_df(spark), "latest")
        assert trusted.columns == TRUSTED_COLUMNS
        assert trusted.count() == 8
        got = summarize_departments(trusted).orderBy(*department_order()).collect()
        assert rounded(got) == SUMMARY_LATEST
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_department_summary_all_snapshots(spark):
    trusted = build_trusted(raw_cases_df(spark), snapshots_df(spark), "all")
    assert trusted.count() == 12
    got = summarize_departments(trusted).orderBy(*department_order()).collect()
    assert rounded(got) == SUMMARY_ALL_SNAPSHOTS


def test_single_snapshot_modes_agree(spark):
    snaps = snapshots_df(spark, ["20240101_000000"])
    a = build_trusted(raw_cases_df(spark), snaps, "latest").collect()
    b = build_trusted(raw_cases_df(spark), snaps, "all").collect()
    assert sorted(map(str, a)) == sorted(map(str, b))


def test_sex_status_summary(spark):
    trusted = build_trusted(raw_cases_df(spark), snapshots_df(spark), "latest")
    got = [tuple(r) for r in summarize_sex_status(trusted).orderBy(*sex_status_order()).collect()]
    assert got == SEX_STATUS_LATEST


def test_trusted_rows_enrichment(spark):
    trusted = build_trusted(raw_cases_df(spark), snapshots_df(spark), "latest")
    rows = {(r.codigo_dane_municipio, r.nombre_municipio_complementario) for r in trusted.collect()}
    assert ("5001", "Villa Alta") in rows and ("05001", None) in rows and (None, None) in rows
    ages = sorted((r.edad for r in trusted.collect()), key=lambda v: (v is None, v))
    assert ages == [6, 10, 30, 42, 50, 80, None, None]


def test_unknown_snapshot_mode_is_rejected(spark):
    with pytest.raises(ValueError):
        build_trusted(raw_cases_df(spark), snapshots_df(spark), "some")
