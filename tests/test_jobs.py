"""Behaviour of the writing jobs: reruns, restarts, stray files, snapshots,
catalog registration and exports. Every job writes under a fresh folder."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from fixtures import SUMMARY_LATEST, case_rows, raw_cases_df, snapshots_df
from zonelake.plans import dimension, incremental, refined, upsert
from zonelake.plans.trusted import build_trusted
from zonelake.schema import REFINED_DEPARTMENT_PATH
from zonelake.session import SHUFFLE_CLEANUP_CONF, stored
from zonelake.sinks.catalog import register_refined_tables, top_departments
from zonelake.sinks.writers import write_json_lines
from zonelake.sources.tables import raw_cases, snapshots, source_municipalities


@pytest.fixture()
def lake():
    return tempfile.mkdtemp(prefix="zonelake-lake-")


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_raw_to_refined_counts_and_rerun(spark, lake):
    raw, snaps = raw_cases_df(spark), snapshots_df(spark)
    first = refined.raw_to_refined(spark, raw, snaps, lake).counts
    assert first == [("trusted", 8), ("resumen_departamental", 4), ("sexo_estado", 6)]
    summary_before = sorted(map(str, spark.read.parquet(f"{lake}/{REFINED_DEPARTMENT_PATH}").collect()))
    again = refined.raw_to_refined(spark, raw, snaps, lake).counts
    assert again == first
    assert sorted(map(str, spark.read.parquet(f"{lake}/{REFINED_DEPARTMENT_PATH}").collect())) == summary_before


def test_raw_to_refined_stops_at_first_error(spark, lake):
    bad_snaps = snapshots_df(spark).drop("cod_municipio")
    with pytest.raises(Exception):
        refined.raw_to_refined(spark, raw_cases_df(spark), bad_snaps, lake)
    assert not os.path.exists(f"{lake}/{REFINED_DEPARTMENT_PATH}")


def test_export_reads_only_data_files(spark, lake):
    folder = f"{lake}/summary"
    trusted = build_trusted(raw_cases_df(spark), snapshots_df(spark), "latest")
    refined.summarize_departments(trusted).write.parquet(folder)
    # Stray files a summary folder may hold: a note, a temporary file and an empty part.
    for name, content in [("notas.txt", b"made up note"), ("part-x.tmp", b"junk"), ("vacio.parquet", b"")]:
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(content)
    export = refined.export_summary_json(spark, folder)
    assert export.status == "ok" and export.record_count == 4
    doc = json.loads(export.document)
    assert [(d["nombre_departamento"], d["total_casos_por_depto"]) for d in doc] == [
        (n, c) for n, c, _, _ in SUMMARY_LATEST]
    assert all(set(d) == {"nombre_departamento", "total_casos_por_depto", "edad_promedio_depto",
                          "dias_promedio_recuperacion"} for d in doc)
    null_row = next(d for d in doc if d["nombre_departamento"] is None)
    assert null_row["edad_promedio_depto"] == 0.0


def test_export_no_data_differs_from_empty(spark, lake):
    empty_folder = f"{lake}/no_files"
    os.makedirs(empty_folder)
    with open(os.path.join(empty_folder, "_SUCCESS"), "wb"):
        pass
    assert refined.export_summary_json(spark, empty_folder).status == "no data"
    zero_rows = f"{lake}/zero_rows"
    trusted = build_trusted(raw_cases_df(spark).where(F.lit(False)), snapshots_df(spark), "latest")
    refined.summarize_departments(trusted).write.parquet(zero_rows)
    export = refined.export_summary_json(spark, zero_rows)
    if export.status == "ok":
        assert export.document == "[]" and export.record_count == 0


def test_snapshot_ingest_replaces_only_its_stamp(spark, lake, tables):
    root = f"{lake}/raw/rds/municipios"
    source = spark.read.parquet(os.path.join(tables, "municipios_fuente.parquet"))
    n = source.count()
    assert dimension.ingest_snapshot(spark, source, root, "20240101_000000") == ("20240101_000000", n)
    assert dimension.ingest_snapshot(spark, source.limit(5), root, "20240102_000000")[1] == 5
    assert dimension.ingest_snapshot(spark, source, root, "20240102_000000")[1] == n
    assert dimension.ingest_snapshot(spark, source.where(F.lit(False)), root, "20240103_000000")[1] == 0
    counts = {r.date_ingesta: r["count"] for r in spark.read.parquet(root).groupBy("date_ingesta").count().collect()}
    assert counts == {"20240101_000000": n, "20240102_000000": n}


def test_incremental_load_survives_a_stop(spark, lake, tables):
    raw, snaps = raw_cases(spark, tables), snapshots(spark, tables)
    loader = incremental.IncrementalLoader(spark, f"{lake}/inc", files_per_batch=40)
    loader.run_all(raw, snaps, max_batches=2)
    # A run stopped after writing the rows of its batch but before committing it.
    pending = loader.pending_files(raw).orderBy("first_arrival", "archivo").limit(40).select("archivo")
    partial = build_trusted(raw.join(pending, "archivo", "left_semi"), snaps, "latest")
    loader._overwrite_batch(partial, loader.data_path, loader.next_batch_id())
    # A fresh loader resumes after the last commit.
    incremental.IncrementalLoader(spark, f"{lake}/inc", files_per_batch=40).run_all(raw, snaps)
    got = sorted(map(str, loader.committed_rows().collect()))
    want = sorted(map(str, build_trusted(raw, snaps, "latest").collect()))
    assert got == want


def test_each_batch_reads_only_its_own_rows(spark, lake, tables):
    raw = raw_cases(spark, tables)
    loader = incremental.IncrementalLoader(spark, f"{lake}/inc", batches=3)
    plan = loader.plan_batches(raw)
    dealt = loader.deal_rows(raw, plan)
    assert dealt.count() == raw.count() and plan.select("_batch").distinct().count() == 3
    plan_of_one = dealt.where(F.col("_batch") == 1)._jdf.queryExecution().toString()
    assert "(_batch#" in plan_of_one.partition("PartitionFilters: ")[2].partition("]")[0]


def test_upsert_is_order_free_and_idempotent(spark, lake, tables):
    raw = raw_cases(spark, tables)
    files = [r.archivo for r in raw.select("archivo").distinct().orderBy("archivo").collect()]
    halves = [raw.where(F.col("archivo").isin(files[: len(files) // 2])),
              raw.where(~F.col("archivo").isin(files[: len(files) // 2]))]
    forward = upsert.CurrentCases(spark, f"{lake}/fwd")
    for h in halves:
        forward.merge(h)
    backward = upsert.CurrentCases(spark, f"{lake}/bwd")
    for h in reversed(halves):
        backward.merge(h)
    backward.merge(halves[0])
    a = sorted(map(str, forward.current().collect()))
    assert a == sorted(map(str, backward.current().collect()))
    assert len(a) == raw.where("id_caso IS NOT NULL").select("id_caso").distinct().count()


def test_catalog_registration_is_idempotent(spark, lake):
    refined.raw_to_refined(spark, raw_cases_df(spark), snapshots_df(spark), lake)
    register_refined_tables(spark, lake, database="zonelake_test")
    register_refined_tables(spark, lake, database="zonelake_test")
    top = top_departments(spark, database="zonelake_test", limit=2).collect()
    assert [(r["rank"], r.nombre_departamento, r.total_casos_por_depto) for r in top] == [
        (1, "norte", 4), (2, "río", 2)]
    assert abs(top[0].share - 0.5) < 1e-9
    # Overwrite the summaries and query again: the tables see the new files.
    refined.raw_to_refined(spark, raw_cases_df(spark).where("id_caso <> '1'"), snapshots_df(spark), lake)
    register_refined_tables(spark, lake, database="zonelake_test")
    assert top_departments(spark, database="zonelake_test", limit=1).first().total_casos_por_depto == 3


def test_json_lines_round_trip(spark, lake):
    trusted = build_trusted(raw_cases_df(spark), snapshots_df(spark), "latest")
    path = f"{lake}/jsonl"
    assert write_json_lines(trusted, path) == 8
    lines = [r.value for r in spark.read.text(path).collect()]
    parsed = [json.loads(x) for x in lines]
    assert all(set(p) == set(trusted.columns) for p in parsed)
    assert sorted(p["edad"] is None for p in parsed).count(True) == 2
    assert {p["fecha_notificacion"] for p in parsed} == {None}


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_read_case_csv_names_fields_by_position(spark, lake):
    from zonelake.schema import DELIVERED_FIELDS
    from zonelake.sources.files import read_case_csv
    from zonelake.sources.tables import WidthError

    # Made-up delivery files with free-form header labels.
    header24 = ",".join(f"Etiqueta {i}" for i in range(24))
    row24 = ",".join(["2020-03-02", "77", "2020-03-01", "05", "NORTE", "5001", '"VILLA, ALTA"', "30", "1",
                      "F", "Comunitaria", "Casa", "Leve", "", "", "Recuperado", "", "", "2020-03-01",
                      "2020-03-11", "PCR", "6", "", "2020-03-03"])
    _write(f"{lake}/a/entrega.csv", header24 + "\n" + row24 + "\n")
    df = read_case_csv(spark, f"{lake}/a", escape='"')
    assert df.columns == DELIVERED_FIELDS
    r = df.first()
    assert r.id_caso == "77" and r.nombre_municipio == "VILLA, ALTA" and r.columna_extra_date == "2020-03-03"

    header23 = ",".join(f"Col {i}" for i in range(23))
    _write(f"{lake}/b/date=2020-03-04/entrega.csv", header23 + "\n" + ",".join(row24.split(",")[:23]) + "\n")
    df = read_case_csv(spark, f"{lake}/b")
    assert df.columns == DELIVERED_FIELDS and df.first().columna_extra_date is not None

    header25 = ",".join(f"X{i}" for i in range(25))
    _write(f"{lake}/c/entrega.csv", header25 + "\n" + row24 + ",extra\n")
    with pytest.raises(WidthError):
        read_case_csv(spark, f"{lake}/c")


def test_batch_over_lake_folders(spark, lake):
    import csv

    from fixtures import CASES, MUNICIPALITIES, SUMMARY_ALL_SNAPSHOTS
    from zonelake.schema import RAW_FIELDS

    # Made-up delivery: the fixture cases as one 23-field CSV file under a date= folder.
    path = f"{lake}/raw/casos/date=2024-01-01/entrega_1.csv"
    os.makedirs(os.path.dirname(path))
    with open(path, "w", encoding="utf-8", newline="") as fh:
        w = csv.writer(fh)
        w.writerow([f"campo {i}" for i in range(23)])
        for cid, dept, code, age, unit, sex, status, outcome, diag, recov in CASES:
            row = dict.fromkeys(RAW_FIELDS, "")
            row.update(id_caso=cid, nombre_departamento=dept or "", codigo_dane_municipio=code or "",
                       edad=age or "", unidad_medida_edad=unit, sexo=sex or "", estado=status or "",
                       recuperado=outcome or "", fecha_diagnostico=diag or "", fecha_recuperacion=recov or "")
            w.writerow([row[c] for c in RAW_FIELDS])
    source = spark.createDataFrame(MUNICIPALITIES, "cod_municipio bigint, nombre_municipio string, poblacion_total bigint")
    for stamp in ("20240101_000000", "20240102_000000"):
        dimension.ingest_snapshot(spark, source, f"{lake}/raw/rds/municipios", stamp)

    run = refined.raw_to_refined_from_lake(spark, lake)
    assert run.counts == [("trusted", 8), ("resumen_departamental", 4), ("sexo_estado", 6)]
    got = spark.read.parquet(f"{lake}/{REFINED_DEPARTMENT_PATH}").orderBy(*refined.department_order()).collect()
    assert [(r[0], r[1]) for r in got] == [(n, c) for n, c, _, _ in SUMMARY_LATEST]

    run = refined.raw_to_refined_from_lake(spark, lake, snapshots_used="all")
    assert run.counts[0] == ("trusted", 12)
    got = spark.read.parquet(f"{lake}/{REFINED_DEPARTMENT_PATH}").orderBy(*refined.department_order()).collect()
    assert [(r[0], r[1], None if r[2] is None else round(r[2], 6), round(r[3], 6)) for r in got] == \
        SUMMARY_ALL_SNAPSHOTS


def test_export_publishes_document_and_status(spark, lake):
    folder = f"{lake}/summary"
    trusted = build_trusted(raw_cases_df(spark), snapshots_df(spark), "latest")
    refined.summarize_departments(trusted).write.parquet(folder)
    export = refined.export_summary_json(spark, folder, publish_to=f"{lake}/pub")
    text = "".join(r.value for r in spark.read.text(f"{lake}/pub/documento").collect())
    assert json.loads(text) == json.loads(export.document)
    status = spark.read.json(f"{lake}/pub/estado").first()
    assert (status.status, status.record_count) == ("ok", 4)
    os.makedirs(f"{lake}/empty")
    assert refined.export_summary_json(spark, f"{lake}/empty", publish_to=f"{lake}/pub2").status == "no data"
    assert spark.read.json(f"{lake}/pub2/estado").first().status == "no data"


def test_dimension_merge_twice_changes_nothing(spark, tables):
    from zonelake.operators.enrich import latest_snapshot

    source = source_municipalities(spark, tables)
    once = dimension.merge_dimension(latest_snapshot(snapshots(spark, tables)), source).checkpoint()
    twice = dimension.merge_dimension(once, source)
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))
    assert once.count() == once.select("cod_municipio").distinct().count()


def _files(root) -> set[str]:
    return {str(p) for p in root.rglob("*.parquet")}


def test_merge_rewrites_only_what_it_changes(spark, tmp_path):
    from zonelake.plans.upsert import CurrentCases

    def delivery(day: int, ids, outcome: str):
        import datetime as dt

        return case_rows(spark, [{"id_caso": f"{i}", "recuperado": outcome, "archivo": f"{day}.csv",
                                  "llegada": dt.datetime(2021, 1, day)} for i in ids])

    table = CurrentCases(spark, str(tmp_path), buckets=8)
    assert table.current().isEmpty() and table.merge(delivery(1, [], "Activo")) == []
    first = delivery(2, range(200), "Activo")
    assert table.merge(first) == list(range(8))
    files = _files(tmp_path)
    # Merged again, or merged late, a delivery changes and writes nothing.
    assert table.merge(first) == [] == table.merge(delivery(1, range(200), "Recuperado"))
    assert _files(tmp_path) == files

    # A table opened anew goes on from there. One changed case rewrites one bucket.
    again = CurrentCases(spark, str(tmp_path))
    changed = again.merge(delivery(3, [7], "Fallecido"))
    new = _files(tmp_path) - files
    assert len(changed) == 1 and all(f"bucket={changed[0]}/" in f for f in new if "/data/" in f)
    assert {tuple(r) for r in again.current().select("id_caso", "recuperado").collect()} == {
        (str(i), "Fallecido" if i == 7 else "Activo") for i in range(200)}

    # Further merges of the same case replace the version before last.
    for day in (4, 5, 6):
        assert again.merge(delivery(day, [7], f"day {day}")) == changed
    assert len({f.rpartition("/")[0] for f in _files(tmp_path) if f"bucket={changed[0]}/" in f}) == 2
    assert again.current().where("id_caso = '7'").first().recuperado == "day 6"


def test_jobs_over_empty_tables_return_no_rows(spark, sf0001, tmp_path):
    from zonelake.plans import dimension, models

    for name in ("casos_raw", "municipios_snapshots", "municipios_fuente"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    jobs = [dimension.run_ingest_municipality_snapshot, models.run_outcome_classifier,
            models.run_municipality_profile_clusters]
    for job in jobs:
        rows = job(spark, str(tmp_path))
        assert rows.isEmpty() and rows.columns == job(spark, sf0001).columns


def test_stored_tables_leave_no_shuffle_files(spark):
    @F.udf("string")
    def setting(_):
        return TaskContext.get().getLocalProperty(SHUFFLE_CLEANUP_CONF)

    sums = spark.range(1000).groupBy((F.col("id") % 10).alias("k")).agg(F.sum("id").alias("s"))
    # Tasks see the settings under which their query runs.
    assert {r.v for r in stored(sums.select(setting("s").alias("v"))).collect()} == {"true"}
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "false"
