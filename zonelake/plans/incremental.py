"""Incremental trusted load: new delivery files in arrival order, one commit per batch.

The target folder holds two partitioned Parquet datasets:

    data/batch_id=K/      trusted rows loaded by batch K
    commits/batch_id=K/   the file names batch K loaded (the commit log)

A batch first writes its rows, then its log entries; the log entry is the
commit. Readers only see rows of committed batches. A run stopped after
writing rows but before the log is simply redone: batch K is chosen again
from the same files (the choice is deterministic) and dynamic partition
overwrite replaces its rows, so nothing is lost or doubled. A committed file
is never chosen again.

Choosing batches never collects file names to the driver or sorts the file
list in one task: pending files are bucketed into batches by arrival-time
quantiles once per run.

The raw table is read once per run: the pending rows, with only the columns that the
trusted table needs, are dealt into one folder per batch, and each batch reads its own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.operators.enrich import broadcast_if_small, join_attributes, latest_snapshot
from zonelake.plans.trusted import build_trusted_with
from zonelake.schema import TRUSTED_COLUMNS, TRUSTED_DDL, TRUSTED_FACTS
from zonelake.session import lake_path, source_tag, stored
from zonelake.sinks.writers import overwrite_partitions
from zonelake.sources.tables import raw_cases, snapshots

INCREMENTAL_PATH = "trusted/casos_unificado_incremental"
LOG_DDL = "archivo string, batch_id int"
DATA_DDL = TRUSTED_DDL + ", batch_id int"


@dataclass(frozen=True)
class BatchResult:
    batch_id: int
    files: int
    rows: int


class IncrementalLoader:
    """Loads raw delivery files into a trusted table, committing per batch."""

    def __init__(self, spark: SparkSession, target: str, files_per_batch: int = 500,
                 batches: int | None = None):
        """``files_per_batch`` sizes each batch; ``batches`` instead splits each
        run's pending files into that many batches."""
        self.spark = spark
        self.target = target.rstrip("/")
        self.files_per_batch = files_per_batch
        self.batches = batches
        # Create both datasets empty on first use, so reads never probe for a
        # missing folder; appending nothing leaves existing batches untouched.
        for path, ddl in ((self.log_path, LOG_DDL), (self.data_path, DATA_DDL)):
            (spark.createDataFrame([], ddl).write.mode("append").partitionBy("batch_id")
             .parquet(path))

    @property
    def data_path(self) -> str:
        return f"{self.target}/data"

    @property
    def log_path(self) -> str:
        return f"{self.target}/commits"

    def _log(self) -> DataFrame:
        return self.spark.read.schema(LOG_DDL).parquet(self.log_path)

    def pending_files(self, raw: DataFrame) -> DataFrame:
        """Files not yet committed, with their first arrival."""
        files = raw.groupBy("archivo").agg(F.min("llegada").alias("first_arrival"))
        return files.join(self._log().select("archivo"), "archivo", "left_anti")

    def next_batch_id(self) -> int:
        last = self._log().agg(F.max("batch_id")).first()[0]
        return 0 if last is None else int(last) + 1

    def plan_batches(self, raw: DataFrame) -> DataFrame:
        """Pending files numbered into batches (0, 1, ...) by first arrival.

        Batch boundaries are arrival-time quantiles of the pending files (a
        mergeable sketch, about ``files_per_batch`` files per batch), so a
        file's batch is a per-row expression: no task ever sorts the whole file
        list. Files with equal first arrival share a batch, and batches follow
        arrival order. The plan is checkpointed once per run.
        """
        files = stored(self.pending_files(raw).select(
            "archivo", F.unix_micros("first_arrival").alias("_t")))
        n_files = files.count()
        n_batches = self.batches or max(1, -(-n_files // self.files_per_batch))
        edges: list[int] = []
        if n_batches > 1:
            qs = [i / n_batches for i in range(1, n_batches)]
            found = files.agg(F.percentile_approx("_t", qs, 10000)).first()[0] or []
            edges = sorted(set(found))
        bounds = F.array(*[F.lit(e) for e in edges]) if edges else F.array().cast("array<bigint>")
        batch = F.size(F.filter(bounds, lambda e: e < F.col("_t")))
        return stored(files.select("archivo", batch.cast("int").alias("_batch")))

    def run_all(self, raw: DataFrame, snaps: DataFrame,
                max_batches: int | None = None) -> list[BatchResult]:
        """Load pending files batch by batch until all are committed (or
        ``max_batches`` ran). Each batch writes its rows, then commits its files."""
        plan = self.plan_batches(raw)
        sizes = {r["_batch"]: r["n"] for r in plan.groupBy("_batch").agg(F.count(F.lit(1)).alias("n")).collect()}
        if not sizes:
            return []
        last = sorted(sizes)[:max_batches][-1]
        dealt = self.deal_rows(raw, plan.where(F.col("_batch") <= last))
        attrs = join_attributes(latest_snapshot(snaps))
        first_id = self.next_batch_id()
        done: list[BatchResult] = []
        for k in sorted(sizes)[:max_batches]:
            files = plan.where(F.col("_batch") == k).select("archivo")
            batch_id = first_id + len(done)
            rows = build_trusted_with(dealt.where(F.col("_batch") == k), attrs)
            written = self._overwrite_batch(rows, self.data_path, batch_id)
            self._overwrite_batch(files, self.log_path, batch_id)
            done.append(BatchResult(batch_id, int(sizes[k]), written))
        return done

    def deal_rows(self, raw: DataFrame, plan: DataFrame) -> DataFrame:
        """The planned files' rows, stored by batch. Spark splits or joins the parts of a
        batch by size, so neither a large file nor many small batches matter."""
        rows = raw.select("archivo", *TRUSTED_FACTS).join(broadcast_if_small(plan), "archivo").drop("archivo")
        return stored(rows.hint("rebalance", "_batch"), by="_batch")

    def _overwrite_batch(self, df: DataFrame, path: str, batch_id: int) -> int:
        return overwrite_partitions(df.withColumn("batch_id", F.lit(batch_id)), path, ["batch_id"])

    def committed_rows(self) -> DataFrame:
        """Trusted rows of committed batches only."""
        data = self.spark.read.schema(DATA_DDL).parquet(self.data_path)
        committed = self._log().select("batch_id").distinct()
        return data.join(committed, "batch_id", "left_semi").select(*TRUSTED_COLUMNS)


def run_build_trusted_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every delivery file in about eight committed batches; return the table."""
    raw = raw_cases(spark, tables_dir)
    snaps = snapshots(spark, tables_dir)
    loader = IncrementalLoader(spark, lake_path(spark, f"{INCREMENTAL_PATH}/{source_tag(tables_dir)}"),
                               batches=8)
    loader.run_all(raw, snaps)
    return loader.committed_rows()
