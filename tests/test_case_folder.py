"""Folders of delivered CSV files whose widths differ. All files are made up for the tests."""

from __future__ import annotations

import pytest

from fixtures import snapshots_df
from zonelake.plans.case_folder import load_case_folder
from zonelake.schema import TRUSTED_COLUMNS
from zonelake.sources.files import read_case_csv
from zonelake.sources.tables import WidthError


def fields(width: int, **given: str) -> str:
    return ",".join(given.get(f"f{i}", f"v{i}") for i in range(width))


def header(width: int) -> str:
    return ",".join(f"Etiqueta {i}" for i in range(width))


DATED = "raw/casos/date=2021-05-01/a.csv"
FILES = {
    "raw/casos/a.csv": [header(24), fields(24, f5="5001"), "", header(24), fields(23), fields(25), fields(24) + "\r"],
    DATED: ["\ufeff" + header(23) + "\r", fields(23, f5="8001") + "\r", "\r"],
    "raw/casos/wide.csv": [header(25), fields(25)],
    "raw/casos/undated.csv": [header(23), fields(23)],
}


def as_lines(spark, files: dict[str, list[str]]):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    headless = [("raw/casos/headless.csv", 2, fields(24))]
    return spark.createDataFrame(rows + headless, "archivo string, fila bigint, linea string")


def test_misfit_files_are_refused_and_damaged_lines_set_aside(spark, tmp_path):
    lines = as_lines(spark, FILES)
    done = load_case_folder(lines, snapshots_df(spark), str(tmp_path))
    cases = spark.read.parquet(done.cases)
    assert cases.columns == ["archivo", "fila", *TRUSTED_COLUMNS]
    got = {(r.archivo, r.fila): r.nombre_municipio_complementario for r in cases.collect()}
    assert got == {("raw/casos/a.csv", 2): "Villa Alta", ("raw/casos/a.csv", 7): None, (DATED, 2): "Puerto Bajo"}
    aside = {(r.archivo, r.fila, r.motivo) for r in spark.read.parquet(done.set_aside).collect()}
    assert aside == {("raw/casos/a.csv", 5, "faltan campos"), ("raw/casos/a.csv", 6, "sobran campos")}
    refused = {(r.archivo, r.campos) for r in spark.read.parquet(done.refused).collect()}
    assert refused == {("raw/casos/wide.csv", 25), ("raw/casos/undated.csv", 23), ("raw/casos/headless.csv", None)}
    report = spark.read.parquet(done.report).collect()
    # Each accepted file has one header line beside the lines counted here.
    assert sum(r.lineas if r.rechazado else r.cargadas + r.omitidas + r.apartadas + 1 for r in report) == lines.count()


def test_a_file_loads_alike_in_any_company(spark, tmp_path):
    alone = load_case_folder(as_lines(spark, {DATED: FILES[DATED]}), snapshots_df(spark), str(tmp_path / "alone"))
    beside = load_case_folder(as_lines(spark, FILES), snapshots_df(spark), str(tmp_path / "beside"))
    one, other = (spark.read.parquet(d.cases).where(f"archivo = '{DATED}'").collect() for d in (alone, beside))
    assert one == other


def write_files(root, files: dict[str, list[str]]) -> str:
    for name, lines in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(root)


def test_folder_with_misfit_files_is_refused_by_name(spark, tmp_path):
    root = write_files(tmp_path, {"a.csv": [header(24), fields(24)], "b.csv": [header(25), fields(25)],
                                  "c.csv": [header(20), fields(20)], "d.csv": [header(23), fields(23)]})
    with pytest.raises(WidthError, match=r"3 files .*b\.csv \(25\).*c\.csv \(20\).*d\.csv \(23\)"):
        read_case_csv(spark, root)


def test_both_accepted_widths_load_together(spark, tmp_path):
    root = write_files(tmp_path, {"a.csv": [header(24), fields(24, f23="2021-04-01")],
                                  "date=2021-05-01/b.csv": [header(23), fields(23)],
                                  "date=2021-05-02/c.csv": [header(24), fields(24)]})
    got = sorted((r.fecha_reporte_web, r.nombre_grupo_etnico, r.columna_extra_date)
                 for r in read_case_csv(spark, root).collect())
    assert got == [("v0", "v22", f"2021-{day}") for day in ("04-01", "05-01", "05-02")]
    semicolons = write_files(tmp_path / "other", {"a.csv": [header(24).replace(",", ";"), fields(24).replace(",", ";")]})
    assert read_case_csv(spark, semicolons, sep=";").first().id_caso == "v1"
