"""trusted -> refined: the two published summaries, their JSON export and the
whole raw-to-refined batch.

Both summaries are one ``groupBy().agg()`` each, which Spark runs as a partial
aggregation before the shuffle; only one row per group and partition crosses
the network however many cases a department holds. The sort touches only the
summary rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.functions.duckdb_rules import (RECOVERY_DAYS_SQL, TRUSTED_ALL_SNAPSHOTS_CTE,
                                             TRUSTED_LATEST_CTE)
from zonelake.functions.rules import counted_recovery_days
from zonelake.plans.trusted import build_trusted, trusted_rows, write_trusted
from zonelake.schema import (RAW_CASES_PATH, RAW_SNAPSHOTS_PATH, REFINED_DEPARTMENT_PATH,
                             REFINED_SEX_STATUS_PATH, TRUSTED_PATH)
from zonelake.session import lake_path, lake_root
from zonelake.sinks.writers import overwrite_parquet
from zonelake.sources.files import read_case_csv, read_data_files, read_snapshot_folder
from zonelake.sources.tables import raw_cases, snapshots



EXPORT_DEPARTMENT_JSON_PATH = "export/resumen_departamental_json"


def department_order() -> list:
    """Largest department first, ties by name with NULL first."""
    return [F.desc("total_casos_por_depto"), F.asc_nulls_first("nombre_departamento")]


def sex_status_order() -> list:
    """Largest pair first, ties by sex then status with NULL first."""
    return [F.desc("total_casos"), F.asc_nulls_first("sexo"), F.asc_nulls_first("estado")]

_DEPARTMENT_SUMMARY_SELECT = f"""
SELECT nombre_departamento,
       count(*) AS total_casos_por_depto,
       avg(edad) AS edad_promedio_depto,
       coalesce(avg({RECOVERY_DAYS_SQL}), 0.0) AS dias_promedio_recuperacion
FROM trusted GROUP BY nombre_departamento
ORDER BY total_casos_por_depto DESC, nombre_departamento ASC NULLS FIRST"""

# Reference SQL (DuckDB): per-department summary over the latest snapshot.
DEPARTMENT_SUMMARY_SQL = f"WITH {TRUSTED_LATEST_CTE.strip()} {_DEPARTMENT_SUMMARY_SELECT}"
# Reference SQL (DuckDB): the same summary after joining every snapshot.
DEPARTMENT_SUMMARY_ALL_SNAPSHOTS_SQL = (f"WITH {TRUSTED_ALL_SNAPSHOTS_CTE.strip()} "
                                        f"{_DEPARTMENT_SUMMARY_SELECT}")
# Reference SQL (DuckDB): cases per observed (sexo, estado) pair.
SEX_STATUS_SUMMARY_SQL = f"""WITH {TRUSTED_LATEST_CTE.strip()}
SELECT sexo, estado, count(*) AS total_casos FROM trusted GROUP BY sexo, estado
ORDER BY total_casos DESC, sexo ASC NULLS FIRST, estado ASC NULLS FIRST"""
# Reference SQL (DuckDB): the exported records, missing means as 0.
EXPORT_DEPARTMENT_SUMMARY_SQL = f"""WITH {TRUSTED_LATEST_CTE.strip()},
summary AS ({_DEPARTMENT_SUMMARY_SELECT})
SELECT nombre_departamento, total_casos_por_depto,
       coalesce(CASE WHEN isnan(edad_promedio_depto) THEN NULL ELSE edad_promedio_depto END, 0.0)
         AS edad_promedio_depto,
       coalesce(CASE WHEN isnan(dias_promedio_recuperacion) THEN NULL
                     ELSE dias_promedio_recuperacion END, 0.0) AS dias_promedio_recuperacion
FROM summary ORDER BY total_casos_por_depto DESC, nombre_departamento ASC NULLS FIRST"""


def summarize_departments(trusted: DataFrame) -> DataFrame:
    """Per department: cases, mean age, and mean recovery days of recovered cases.

    NULL is a department of its own. The mean age skips NULL ages (NULL if none);
    the recovery mean counts rows whose outcome is exactly ``Recuperado`` and
    whose two dates parse, negative spans included, and is 0.0 if none qualify.
    """
    return (trusted.groupBy("nombre_departamento")
            .agg(F.count(F.lit(1)).alias("total_casos_por_depto"),
                 F.avg("edad").alias("edad_promedio_depto"),
                 F.coalesce(F.avg(counted_recovery_days()), F.lit(0.0))
                 .alias("dias_promedio_recuperacion")))


def summarize_sex_status(trusted: DataFrame) -> DataFrame:
    """Cases per observed (sexo, estado) pair; values are not normalised."""
    return trusted.groupBy("sexo", "estado").agg(F.count(F.lit(1)).alias("total_casos"))


def _write_and_reread(spark: SparkSession, df: DataFrame, relative: str, order) -> DataFrame:
    path = lake_path(spark, relative)
    overwrite_parquet(df, path)
    return spark.read.parquet(path).orderBy(*order)


def run_department_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department summary of the trusted rows (latest snapshot), overwritten in
    the refined zone and returned largest first."""
    summary = summarize_departments(trusted_rows(spark, tables_dir, "latest"))
    return _write_and_reread(spark, summary, REFINED_DEPARTMENT_PATH, department_order())


def run_department_summary_all_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The department summary over a trusted build joined against every snapshot, where a
    matched case counts once per snapshot holding its code."""
    return summarize_departments(trusted_rows(spark, tables_dir, "all")).orderBy(*department_order())


def run_sex_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sex x status summary, overwritten in the refined zone, largest first."""
    summary = summarize_sex_status(trusted_rows(spark, tables_dir, "latest"))
    return _write_and_reread(spark, summary, REFINED_SEX_STATUS_PATH, sex_status_order())


# ---------------------------------------------------------------- raw -> refined


@dataclass(frozen=True)
class RefinedRun:
    """Rows written per dataset by one batch run, in run order."""
    counts: list[tuple[str, int]]

    def as_dataframe(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.counts, "dataset string, row_count bigint")


def raw_to_refined(spark: SparkSession, raw: DataFrame, snaps: DataFrame, lake: str,
                   snapshots_used: str = "latest") -> RefinedRun:
    """Run the batch in order: trusted table, then both summaries from the
    trusted table written in this run. The first failing step raises and the
    later steps do not run. Every dataset is overwritten, so a rerun on the same
    input leaves the same tables. ``snapshots_used="all"`` joins against every
    snapshot instead of the latest one."""
    trusted_path = f"{lake}/{TRUSTED_PATH}"
    counts = [("trusted", write_trusted(build_trusted(raw, snaps, snapshots_used), trusted_path))]
    written = spark.read.parquet(trusted_path)
    counts.append(("resumen_departamental", overwrite_parquet(
        summarize_departments(written).orderBy(*department_order()),
        f"{lake}/{REFINED_DEPARTMENT_PATH}")))
    counts.append(("sexo_estado", overwrite_parquet(
        summarize_sex_status(written).orderBy(*sex_status_order()),
        f"{lake}/{REFINED_SEX_STATUS_PATH}")))
    return RefinedRun(counts)


def raw_to_refined_from_lake(spark: SparkSession, lake: str, snapshots_used: str = "latest",
                             csv_escape: str | None = '"') -> RefinedRun:
    """The batch over a lake's raw folders: delivered CSV files under
    ``raw/casos/`` (named by position) and stamped snapshots under
    ``raw/rds/municipios/``."""
    raw = read_case_csv(spark, f"{lake}/{RAW_CASES_PATH}", escape=csv_escape)
    snaps = read_snapshot_folder(spark, f"{lake}/{RAW_SNAPSHOTS_PATH}")
    return raw_to_refined(spark, raw, snaps, lake, snapshots_used)


def run_raw_to_refined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole batch over the given tables; one row per dataset with its rows written."""
    lake = lake_root(spark)
    run = raw_to_refined(spark, raw_cases(spark, tables_dir), snapshots(spark, tables_dir), lake)
    return run.as_dataframe(spark)


# ---------------------------------------------------------------- JSON export


@dataclass(frozen=True)
class JsonExport:
    """Outcome of publishing a summary folder as one JSON array document."""
    status: str              # 'ok' or 'no data'
    record_count: int
    document: str | None     # the JSON array text, None when there is no data
    records: DataFrame | None


def fill_missing_means(summary: DataFrame) -> DataFrame:
    """NULL or NaN means become 0.0; the department name stays NULL if it is NULL."""
    return summary.na.fill(0.0, subset=["edad_promedio_depto", "dias_promedio_recuperacion"])


def summary_document(records: DataFrame) -> DataFrame:
    """One row holding the JSON array of all records, in summary order.

    The summary has one row per department, so the single array is small and
    bounded; ``collect_list`` gives no order, so the array is sorted by the
    summary order inside the aggregate.
    """
    keyed = F.struct(
        (-F.col("total_casos_por_depto")).alias("k1"),
        F.col("nombre_departamento").isNotNull().alias("k2"),
        F.col("nombre_departamento").alias("k3"),
        F.struct("nombre_departamento", "total_casos_por_depto", "edad_promedio_depto",
                 "dias_promedio_recuperacion").alias("r"))
    ordered = F.transform(F.array_sort(F.collect_list(keyed)), lambda x: x["r"])
    return records.agg(F.to_json(ordered, {"ignoreNullFields": "false"}).alias("documento"))


def export_summary_json(spark: SparkSession, folder: str, publish_to: str | None = None) -> JsonExport:
    """Read every non-empty ``.parquet`` file of a summary folder and publish it.

    Markers, checksums, notes and zero-byte files are ignored. A folder with no
    data file reports 'no data', which differs from an empty summary (``[]``).
    With ``publish_to``, the JSON array document is written there as one text
    file, straight from the aggregate, and a status record (status and record
    count) is written beside it as JSON.
    """
    summary = read_data_files(spark, folder)
    if summary is None:
        if publish_to:
            _write_status(spark, publish_to, "no data", 0)
        return JsonExport("no data", 0, None, None)
    records = fill_missing_means(summary).orderBy(*department_order())
    document = summary_document(records)
    count = records.count()
    if publish_to:
        document.coalesce(1).write.mode("overwrite").text(f"{publish_to}/documento")
        _write_status(spark, publish_to, "ok", count)
    doc_row = document.first()
    return JsonExport("ok", count, doc_row[0] if count else "[]", records)


def _write_status(spark: SparkSession, publish_to: str, status: str, count: int) -> None:
    (spark.createDataFrame([(status, count)], "status string, record_count bigint")
     .coalesce(1).write.mode("overwrite").json(f"{publish_to}/estado"))


def run_export_department_summary_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the department summary, then publish it as JSON records."""
    run_department_summary(spark, tables_dir)
    export = export_summary_json(spark, lake_path(spark, REFINED_DEPARTMENT_PATH),
                                 publish_to=lake_path(spark, EXPORT_DEPARTMENT_JSON_PATH))
    if export.records is None:
        raise FileNotFoundError("no data: the department summary folder holds no data file")
    return export.records
