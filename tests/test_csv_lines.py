"""CSV line jobs against a plain Python reading of the same lines."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from test_rules import py_split
from zonelake.schema import DELIVERED_FIELDS, RAW_FIELDS
from zonelake.sources import csv_lines
from zonelake.sources.tables import read_table

DATE_FOLDER = re.compile(r"(?:^|/)date=([^/]*)/")


def files_of(rows):
    files: dict[str, dict[int, str]] = {}
    for r in rows:
        files.setdefault(r.archivo, {})[r.fila] = r.linea
    return files


def header_fields(lines):
    head = lines.get(1)
    if head is None:
        return None
    head = head.removesuffix("\r").removeprefix("\ufeff")
    return py_split(head)


def expected_parse(files):
    out = []
    for path, lines in files.items():
        labels = header_fields(lines)
        if labels is None:
            continue
        m = DATE_FOLDER.search(path)
        width = len(labels)
        if not (width == 24 or (width == 23 and m)):
            continue
        for fila, text in lines.items():
            text = text.removesuffix("\r")
            if fila <= 1 or text == "":
                continue
            f = (py_split(text) + [None] * width)[:width]
            f = [None if v == "" else v for v in f]
            extra = f[23] if width == 24 else m.group(1)
            out.append((path, fila, *f[:23], extra))
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_parse_lines_matches_python(spark, tables):
    rows = read_table(spark, tables, "casos_csv").collect()
    want = sorted(expected_parse(files_of(rows)), key=str)
    got_df = csv_lines.run_parse_case_csv_lines(spark, tables)
    assert got_df.columns == ["archivo", "fila", *RAW_FIELDS, DELIVERED_FIELDS[-1]]
    got = sorted((tuple(r) for r in got_df.collect()), key=str)
    assert got == want


def test_width_report_matches_python(spark, tables):
    files = files_of(read_table(spark, tables, "casos_csv").collect())
    want = {}
    for path, lines in files.items():
        labels = header_fields(lines)
        if labels is None:
            continue
        width = len(labels)
        part = DATE_FOLDER.search(path) is not None
        data = [py_split(t.removesuffix("\r")) for f, t in lines.items()
                if f > 1 and t.removesuffix("\r") != ""]
        ok = width == 24 or (width == 23 and part)
        want[path] = (width, part, "ok" if ok else "width_error", len(data),
                      sum(len(d) < width for d in data), sum(len(d) > width for d in data))
    got = {r.archivo: (r.header_fields, r.partitioned, r.status, r.data_lines, r.short_lines, r.long_lines)
           for r in csv_lines.run_validate_csv_width(spark, tables).collect()}
    assert got == want


def test_header_probe_matches_python(spark, tables):
    files = files_of(read_table(spark, tables, "casos_csv").collect())
    want = set()
    for path, lines in files.items():
        labels = header_fields(lines)
        if labels is not None:
            want |= {(path, i + 1, lab, len(labels)) for i, lab in enumerate(labels)}
    got = {tuple(r) for r in csv_lines.run_raw_schema_probe(spark, tables).collect()}
    assert got == want


def test_union_keeps_every_row(spark, tables):
    raw = read_table(spark, tables, "casos_raw").count()
    parsed = csv_lines.run_parse_case_csv_lines(spark, tables).count()
    union = csv_lines.run_union_case_deliveries(spark, tables)
    assert union.count() == raw + parsed
    by_origin = {r.origen: r["count"] for r in union.groupBy("origen").count().collect()}
    assert by_origin.get("raw", 0) == raw and by_origin.get("csv", 0) == parsed
    assert union.where("origen = 'csv' AND llegada IS NOT NULL").count() == 0


def test_long_quoted_field_and_text_after_the_closing_quote(spark):
    # Made-up lines: one very long quoted field, and one with text behind its quotes.
    from zonelake.functions.csv_text import split_fields

    long = "x, " * 33_334
    rows = spark.createDataFrame([(0, f'a,"{long}",b'), (1, '"a,b"c,d')], "i int, line string")
    got = [r.f for r in rows.select("i", split_fields(F.col("line")).alias("f")).orderBy("i").collect()]
    assert got == [["a", long, "b"], ['"a,b"c', "d"]]
