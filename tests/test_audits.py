"""Jobs without reference SQL, checked against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from zonelake.plans import dimension, models, publish, quality
from zonelake.plans.trusted import trusted_rows
from zonelake.schema import RAW_FIELDS
from zonelake.sources.tables import raw_cases, source_municipalities


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


def fold(name):
    bare = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c))
    return " ".join(bare.lower().split())


def test_department_name_variants(spark, tables):
    names = Counter()
    for r in raw_cases(spark, tables).select("nombre_departamento").collect():
        if r.nombre_departamento is not None:
            names[r.nombre_departamento.lower().strip(" ")] += 1
    groups = defaultdict(set)
    for n in names:
        groups[fold(n)].add(n)
    want = {k: (sorted(v), sum(names[n] for n in v)) for k, v in groups.items() if len(v) >= 2}
    got = {r.folded: (list(r.variants), r.rows) for r in quality.run_department_name_variants(spark, tables).collect()}
    assert got == want


def test_trusted_json_lines_parse_back(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    lines = [r.json for r in publish.run_export_trusted_json_lines(spark, tables).collect()]
    rows = trusted_rows(spark, tables).collect()
    assert len(lines) == len(rows)

    def norm(d):
        return tuple(sorted((k, str(v) if isinstance(v, dt.date) else v) for k, v in d.items()))

    parsed = Counter(norm(json.loads(x)) for x in lines)
    assert parsed == Counter(norm(r.asDict()) for r in rows)


def test_outcome_folds_and_labels(spark, tables):
    latest = {}
    for r in raw_cases(spark, tables).where("id_caso IS NOT NULL").select(
            "id_caso", "llegada", "archivo", "fila", "recuperado").collect():
        key = (r.llegada, r.archivo, r.fila)
        if r.id_caso not in latest or key > latest[r.id_caso][0]:
            latest[r.id_caso] = (key, r.recuperado)
    examples = {r.id_caso: (r.fold, r.label) for r in models.outcome_examples(raw_cases(spark, tables))
                .select("id_caso", "fold", "label").collect()}
    assert set(examples) == set(latest)
    for cid, (_, outcome) in latest.items():
        fold_ = "test" if re.fullmatch(r"[0-9]+", cid) and int(cid) % 5 == 0 else "train"
        label = 1 if outcome == "Fallecido" else 0 if outcome == "Recuperado" else None
        assert examples[cid] == (fold_, label)


def test_preview_row_comes_from_one_raw_row(spark, tables):
    got = quality.run_raw_preview_row(spark, tables).orderBy("position").collect()
    assert [(r.position, r.column_name) for r in got] == list(enumerate(RAW_FIELDS, start=1))
    values = tuple(r.value for r in got)
    rows = {tuple(r) for r in raw_cases(spark, tables).select(*RAW_FIELDS).collect()}
    assert values in rows


def test_ingest_output_is_the_source(spark, tables):
    out = dimension.run_ingest_municipality_snapshot(spark, tables)
    assert out.columns == ["cod_municipio", "nombre_municipio", "poblacion_total", "cod_departamento",
                           "actualizado", "date_ingesta"]
    stamps = {r.date_ingesta for r in out.select("date_ingesta").distinct().collect()}
    assert len(stamps) == 1 and re.fullmatch(r"\d{8}_\d{6}", stamps.pop())
    src = Counter(tuple(r) for r in source_municipalities(spark, tables).collect())
    assert Counter(tuple(r)[:5] for r in out.collect()) == src


def test_column_profile_of_empty_table_and_clock_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        # Two instants an hour apart that show the same local time when clocks go back.
        rows = spark.range(2).select(F.lit("añ").alias("texto"), F.timestamp_seconds(
            F.lit(1635640200) + F.col("id") * 3600).alias("llegada"))
        got = [tuple(r) for r in quality.column_profile(rows).collect()]
        assert got == [("texto", 2, 0, 1, 2), ("llegada", 2, 0, 2, None)]
        empty = [tuple(r) for r in quality.column_profile(rows.where("false")).collect()]
        assert empty == [("texto", 0, 0, 0, None), ("llegada", 0, 0, 0, None)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
