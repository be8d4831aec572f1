"""The stream jobs over landing files written by the test itself, stopped and
restarted from their checkpoints, against the batch jobs over the same rows."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from fixtures import raw_cases_df, snapshots_df
from zonelake.operators.latest import first_delivery_per_case
from zonelake.plans.refined import summarize_departments
from zonelake.plans.trusted import build_trusted
from zonelake.streaming import streams


@pytest.fixture()
def folders():
    base = tempfile.mkdtemp(prefix="zonelake-stream-")
    return f"{base}/landing", f"{base}/sink", f"{base}/checkpoint"


def made_up_deliveries(spark):
    """The fixture cases plus later re-sends of two of them (made up for the test)."""
    raw = raw_cases_df(spark)
    resent = (raw.where(F.col("id_caso").isin("1", "6"))
              .withColumn("llegada", F.col("llegada") + F.expr("INTERVAL 2 DAYS"))
              .withColumn("archivo", F.lit("raw/casos/date=2024-01-03/b.csv"))
              .withColumn("recuperado", F.lit("Activo")))
    return [raw.where(F.col("fila") <= 5), raw.where(F.col("fila") > 5), resent]


def land(parts, landing, indexes):
    for i in indexes:
        parts[i].coalesce(1).write.mode("overwrite").parquet(f"{landing}/entrega_{i}")


def run_twice(spark, parts, folders, start):
    landing, sink, checkpoint = folders
    land(parts, landing, [0])
    start(streams.raw_case_stream(spark, landing), sink, checkpoint).awaitTermination()
    land(parts, landing, [1, 2])
    start(streams.raw_case_stream(spark, landing), sink, checkpoint).awaitTermination()
    return sink


def union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def as_set(df):
    return sorted(map(str, df.collect()))


def test_trusted_stream_equals_batch(spark, folders):
    parts, snaps = made_up_deliveries(spark), snapshots_df(spark)
    sink = run_twice(spark, parts, folders, lambda s, o, c: streams.trusted_stream(s, snaps, o, c))
    assert as_set(spark.read.parquet(sink)) == as_set(build_trusted(union(parts), snaps, "latest"))


def test_summary_stream_equals_batch(spark, folders):
    parts, snaps = made_up_deliveries(spark), snapshots_df(spark)
    sink = run_twice(spark, parts, folders,
                     lambda s, o, c: streams.department_summary_stream(s, snaps, o, c))
    want = summarize_departments(build_trusted(union(parts), snaps, "latest"))
    assert as_set(spark.read.parquet(sink)) == as_set(want)


def test_first_seen_stream_emits_each_case_once(spark, folders):
    parts = made_up_deliveries(spark)
    sink = run_twice(spark, parts, folders, streams.first_seen_stream)
    got = streams.first_seen_rows(spark, sink)
    assert as_set(got) == as_set(first_delivery_per_case(union(parts)).select(*got.columns))
    assert got.where("recuperado = 'Activo' AND archivo LIKE '%b.csv'").count() == 0


def test_report_day_counts_drop_rows_after_their_day_closed(spark, folders):
    import datetime as dt

    from zonelake.schema import RAW_CASE_COLUMNS, RAW_CASE_DDL

    def rows(items):
        out = []
        for i, (report_day, arrival) in enumerate(items):
            v = dict.fromkeys(RAW_CASE_COLUMNS)
            v.update(id_caso=str(i), fecha_reporte_web=report_day, nombre_departamento="NORTE",
                     columna_extra_date="2024-01-01", archivo="raw/casos/x.csv", fila=i + 2,
                     llegada=arrival)
            out.append(tuple(v[c] for c in RAW_CASE_COLUMNS))
        return spark.createDataFrame(out, RAW_CASE_DDL)

    t = dt.datetime(2024, 3, 1)
    # Made-up deliveries, one micro-batch each: two rows for Jan 1 and one for
    # Jan 20 (the watermark moves to Jan 6, closing Jan 1); a row for Feb 10;
    # then a late row for Jan 1, which arrives after its day closed.
    parts = [rows([("2024-01-01", t), ("2024-01-01", t), ("2024-01-20", t)]),
             rows([("2024-02-10", t)]),
             rows([("2024-01-01", t)])]
    landing, sink, checkpoint = folders
    for i in range(3):
        land(parts, landing, [i])
        streams.report_day_counts_stream(streams.raw_case_stream(spark, landing), sink, checkpoint,
                                         lateness="14 days").awaitTermination()
    got = {(r.nombre_departamento, str(r.dia)): r.casos for r in spark.read.parquet(sink).collect()}
    assert got[("norte", "2024-01-01")] == 2
    assert ("norte", "2024-02-10") not in got


def test_report_days_hold_west_of_utc(spark, folders):
    landing, sink, checkpoint = folders
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Bogota")
    try:
        # Two made-up reports; the later one closes the earlier day.
        cases = raw_cases_df(spark).limit(1)
        for i, day in enumerate(["2021-01-05", "2021-03-01"]):
            cases.withColumn("fecha_reporte_web", F.lit(day)).write.parquet(f"{landing}/entrega_{i}")
        streams.report_day_counts_stream(streams.raw_case_stream(spark, landing), sink, checkpoint).awaitTermination()
        got = spark.read.parquet(sink).select(F.col("dia").cast("string"), "casos").collect()
        assert [tuple(r) for r in got] == [("2021-01-05", 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
