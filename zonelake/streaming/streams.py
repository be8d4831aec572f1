"""Structured Streaming versions of the lake's jobs.

Raw case rows arrive as files in a landing folder; a file stream reads them
oldest first, by default all that have landed in one micro-batch. Every query keeps its
progress (and any state) in a checkpoint folder, so a stopped query restarts
where it left off:

* ``trusted_stream`` appends trusted rows to a Parquet file sink, whose commit
  log makes the appends exactly-once across restarts.
* ``department_summary_stream`` keeps the summary's aggregation state in the
  checkpoint and replaces the refined table with the full summary after every
  micro-batch.
* ``first_seen_stream`` passes on only the first row of each case id; which ids
  are known is state on disk, of which a micro-batch reads only its own ids.
* ``report_day_counts_stream`` counts cases per department and report day,
  closing a day once the event-time watermark passes it and dropping rows that
  arrive later than the allowance.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonelake.functions.rules import counted_recovery_days, department_name, lenient_date
from zonelake.operators.enrich import latest_snapshot, left_enrich
from zonelake.plans.trusted import clean_cases
from zonelake.schema import RAW_CASE_DDL, TRUSTED_COLUMNS


def raw_case_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed raw case rows as a stream, oldest files first.

    ``files_per_batch`` bounds a micro-batch; without it one takes all new files.

    Files are found in nested folders too (deliveries land under dated
    folders); only ``.parquet`` files are read.
    """
    reader = spark.readStream.schema(RAW_CASE_DDL)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return (reader.option("latestFirst", "false")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet")
            .parquet(landing))


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Run what is inside with these session settings, then restore the session's own."""
    before = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


#: Keeps a stream's state in RocksDB instead of the executors' memory. A stream copies the settings when it starts.
STATE_ON_DISK = {"spark.sql.streaming.stateStore.providerClass":
                 "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


def trusted_stream(raw_stream: DataFrame, snaps: DataFrame, sink: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Append the trusted rows of each arriving raw row to a Parquet table.

    The latest snapshot is a static side, size-checked and broadcast, so the
    stream never shuffles; the file sink's log keeps appends exactly-once.
    """
    rows = left_enrich(clean_cases(raw_stream), latest_snapshot(snaps)).select(*TRUSTED_COLUMNS)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink))
    return _run(writer, available_now)


def department_summary_stream(raw_stream: DataFrame, snaps: DataFrame, refined: str,
                              checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the department summary of all rows seen so far in ``refined``.

    The aggregation runs with state in the checkpoint; after each micro-batch
    the complete summary replaces the refined table, so a replayed batch after
    a restart writes the same table again.
    """
    trusted = left_enrich(clean_cases(raw_stream), latest_snapshot(snaps))
    summary = trusted.groupBy("nombre_departamento").agg(
        F.count(F.lit(1)).alias("total_casos_por_depto"),
        F.avg("edad").alias("edad_promedio_depto"),
        F.coalesce(F.avg(counted_recovery_days()), F.lit(0.0)).alias("dias_promedio_recuperacion"))

    def replace_table(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").option("compression", "snappy").parquet(refined)

    writer = (summary.writeStream.outputMode("complete").foreachBatch(replace_table)
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def first_seen_stream(raw_stream: DataFrame, sink: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Only the first row of each non-NULL case id: least (llegada, archivo, fila).

    The stream's state holds each id's first row and the times of the micro-batches
    that saw it first and last. An id whose two times are equal is new, and its row is
    passed on into the folder ``sink/micro_batch=N``. Spark keeps the state on disk
    and reads only what a micro-batch touches, however many ids are known. A replayed
    micro-batch has its old time and state and rewrites its folder, so nothing is
    emitted twice or lost.

    Rows must arrive in order of ``llegada`` from one micro-batch to the next;
    within one, any order will do.
    """
    order = ["llegada", "archivo", "fila"]
    row = F.struct(*order, *[c for c in raw_stream.columns if c not in order])
    # One time for all rows of a micro-batch.
    seen = raw_stream.where(F.col("id_caso").isNotNull()).select(
        "id_caso", row.alias("_row"), F.current_timestamp().alias("_seen"))
    ids = seen.groupBy("id_caso").agg(F.min("_row").alias("_row"), F.min("_seen").alias("_first"),
                                      F.max("_seen").alias("_last"))

    def append_new(batch: DataFrame, batch_id: int) -> None:
        (batch.where(F.col("_first") == F.col("_last"))
         .select(*[F.col("_row")[c].alias(c) for c in raw_stream.columns])
         .write.mode("overwrite").parquet(f"{sink}/micro_batch={batch_id}"))

    writer = (ids.writeStream.outputMode("update").foreachBatch(append_new)
              .option("checkpointLocation", checkpoint))
    with settings(raw_stream.sparkSession, STATE_ON_DISK):
        return _run(writer, available_now)


def first_seen_rows(spark: SparkSession, sink: str) -> DataFrame:
    """The rows a ``first_seen_stream`` has emitted so far."""
    return spark.read.parquet(sink).drop("micro_batch")


def report_day_counts_stream(raw_stream: DataFrame, sink: str, checkpoint: str,
                             lateness: str = "14 days", available_now: bool = True) -> StreamingQuery:
    """Cases per department and report day, emitted once the day is closed.

    Event time is the parsed web report date. A day closes when the watermark
    (the latest report date seen minus ``lateness``) reaches it; rows whose
    report day is already closed when they arrive are dropped. A row arriving
    in the same micro-batch that closes its day still counts.
    """
    events = (raw_stream
              .select(department_name("nombre_departamento").alias("nombre_departamento"),
                      lenient_date("fecha_reporte_web").cast("timestamp").alias("reportado"))
              .where(F.col("reportado").isNotNull())
              .withWatermark("reportado", lateness))
    counts = (events.groupBy("nombre_departamento", "reportado")
              .agg(F.count(F.lit(1)).alias("casos"))
              .select("nombre_departamento", F.to_date("reportado").alias("dia"), "casos"))
    writer = (counts.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink))
    return _run(writer, available_now)
