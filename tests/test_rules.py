"""Column rules on small hand-made inputs, including odd values, against plain
Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from zonelake.functions.csv_text import split_fields, strip_header, strip_line
from zonelake.functions.rules import (age_band, clean_code, department_name, lenient_date,
                                      lenient_int, monday_of)


def py_date(text):
    if text is None:
        return None
    s = text.strip()
    m = re.fullmatch(r"(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})(?:[ T].*)?)?)?", s, re.S)
    if not m:
        return None
    y, mo, d = int(m.group(1)), int(m.group(2) or 1), int(m.group(3) or 1)
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


def py_int(text):
    if text is None:
        return None
    m = re.fullmatch(r"\s*([+-]?)(\d*)(\.?)\d*\s*", text)
    if not m or not (m.group(2) or m.group(3)):
        return None
    v = int(m.group(1) + (m.group(2) or "0"))
    return v if -2**31 <= v < 2**31 else None


DATES = ["2020-03-01", "2020-03-01 00:00:00", " 2020-3-1 ", "2020", "2020-03", "2020-02-30",
         "6/3/2020 0:00:00", "sin dato", "\t2021-06-16\t", "2021-06-16T08:00", "2020-03 x",
         "2020-02-29", "2021-02-29", "", "+2020-01-01", "20200-01-01", "2020-03-01 08:00\nnota",
         "2020 x", None]
AGES = [" 42 ", "42.9", "-0.5", "1e2", "40,5", "", "n/a", "99999999999", "-1", "+7", "2147483647",
        "2147483648", "-2147483648", "\t12\t", "0", "42.", ".5", "-.5", ".", "-", "1.2.3", None]


def test_lenient_date_matches_rule(spark):
    df = spark.createDataFrame([(v,) for v in DATES], "s string")
    got = {r.s: r.d for r in df.select("s", lenient_date("s").alias("d")).collect()}
    assert got == {v: py_date(v) for v in DATES}


def test_lenient_date_ignores_ansi_setting(spark):
    df = spark.createDataFrame([("6/3/2020 0:00:00",), ("2020-03-01",)], "s string")
    old = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            assert [r.d for r in df.select(lenient_date("s").alias("d")).collect()] == [
                None, dt.date(2020, 3, 1)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_lenient_int_matches_rule(spark):
    df = spark.createDataFrame([(v,) for v in AGES], "s string")
    got = {r.s: r.i for r in df.select("s", lenient_int("s").alias("i")).collect()}
    assert got == {v: py_int(v) for v in AGES}
    assert got["42.9"] == 42 and got["-0.5"] == 0 and got["1e2"] is None
    assert got["42."] == 42 and got[".5"] == 0 and got["."] == 0 and got["-"] is None


def test_department_name_strips_spaces_only(spark):
    names = [" Norte ", "NORTE", "RÍO", "\tRío", "río ", None]
    df = spark.createDataFrame([(v,) for v in names], "s string")
    got = [r.n for r in df.select(department_name("s").alias("n")).collect()]
    assert got == ["norte", "norte", "río", "\trío", "río ", None]


def test_clean_code(spark):
    codes = ["05001", " 5001", "5001.0", "5001", "000", "50a1", "  0063001.0 ", None]
    df = spark.createDataFrame([(v,) for v in codes], "s string")
    got = [r.c for r in df.select(clean_code("s").alias("c")).collect()]
    assert got == ["5001", "5001", "5001", "5001", None, None, "63001", None]


def test_age_band(spark):
    ages = [None, -1, 0, 9, 10, 89, 90, 120]
    df = spark.createDataFrame([(v,) for v in ages], "a int")
    got = [r.b for r in df.select(age_band("a").alias("b")).collect()]
    assert got == ["desconocida", "invalida", "00-09", "00-09", "10-19", "80-89", "90+", "90+"]


def test_monday_of(spark):
    days = [dt.date(2021, 6, 14), dt.date(2021, 6, 16), dt.date(2021, 6, 20), dt.date(2021, 6, 21)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r.m for r in df.select(monday_of("d").alias("m")).collect()]
    assert got == [dt.date(2021, 6, 14)] * 3 + [dt.date(2021, 6, 21)]


def py_split(line):
    """Commas outside quotes; a closed quoted field loses its quotes and '""'
    becomes '"'; an open quote runs to the end of the line."""
    out, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed, j = True, j + 1
                    break
                buf.append(line[j])
                j += 1
            if not closed:
                out.append("".join(buf))
                return out
            if j == n or line[j] == ",":
                out.append("".join(buf))
                if j == n:
                    return out
                i = j + 1
                continue
        k = line.find(",", i)
        if k < 0:
            out.append(line[i:])
            return out
        out.append(line[i:k])
        i = k + 1


# Made-up delivery lines for the splitter, including broken quoting.
LINES = ['a,b,c', ',a,', 'a,,b', '"x, y",z', '"say ""hi""",2', '"open, quote', 'q"uote,x',
         '', ',', '"",""', 'tail,"', '"a"b,c']


@pytest.mark.parametrize("line", LINES)
def test_split_fields_matches_reference(spark, line):
    df = spark.createDataFrame([(line,)], "l string")
    got = df.select(split_fields(F.col("l")).alias("f")).first().f
    assert list(got) == py_split(line)


def test_strip_header_and_line(spark):
    df = spark.createDataFrame([("\ufeffA,B\r",), ("x,y\r",)], "l string")
    rows = df.select(strip_header(F.col("l")).alias("h"), strip_line(F.col("l")).alias("s")).collect()
    assert rows[0].h == "A,B" and rows[1].s == "x,y"


def test_ingest_stamp_and_json_record(spark):
    import json

    from zonelake.functions.rules import ingest_stamp, json_record

    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 4, 5), "río", None)],
                               "t timestamp_ntz, name string, n int")
    r = df.select(ingest_stamp("t").alias("s"), json_record("name", "n").alias("j")).first()
    assert r.s == "20240102_030405"
    assert json.loads(r.j) == {"name": "río", "n": None}


def test_lenient_date_extra_formats(spark):
    df = spark.createDataFrame([("6/3/2020 0:00:00",), ("2020-03-01",), ("sin dato",)], "s string")
    got = [r.d for r in df.select(lenient_date("s", ("d/M/yyyy H:mm:ss",)).alias("d")).collect()]
    assert got == [dt.date(2020, 3, 6), dt.date(2020, 3, 1), None]
