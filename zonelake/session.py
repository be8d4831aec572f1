"""Where a job may write: the lake root and the shared working folder.

Jobs never pick a machine-local folder on a cluster. The working folder is the
application's checkpoint directory, which a cluster points at shared storage
through ``spark.checkpoint.dir``. Only a local-mode session without that setting
gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

LAKE_ROOT_CONF = "spark.zonelake.lakeRoot"
#: Spark's setting that removes a query's shuffle files as soon as the query ends.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def work_dir(spark: SparkSession) -> str:
    """The application's shared checkpoint folder, set up if the session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="zonelake-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def stored(df: DataFrame, by: str | None = None) -> DataFrame:
    """``df`` written to the shared working folder as Parquet and read back.

    Cuts the lineage, so a lost executor costs no earlier work. Unlike
    ``checkpoint()`` the plan runs once, later passes read only the columns they
    need, small files share a task, and the optimizer knows the table's size.
    Column names must be distinct. With ``by``, rows lie in one folder for each value
    of that column, so a filter on it reads no others.

    The write's shuffle files are removed at its end. Otherwise they stay until the driver
    collects garbage, and those of a job's steps add up on the executors' disks.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/stored/{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, partitionBy=by)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
    return spark.read.schema(df.schema).parquet(path)


def lake_root(spark: SparkSession) -> str:
    """Root of the raw / trusted / refined zones.

    ``spark.zonelake.lakeRoot`` names a real lake; without it each application
    gets its own lake inside its working folder.
    """
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return work_dir(spark) + "/lake"


def lake_path(spark: SparkSession, relative: str) -> str:
    return f"{lake_root(spark)}/{relative.strip('/')}"


def source_tag(path: str) -> str:
    """Short stable tag of an input folder, so stateful jobs (commit logs,
    stream checkpoints, merged targets) keep separate state per source."""
    import hashlib

    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]


#: Rows that one task sorts or joins at a time, where a job sets the number of its tasks.
ROWS_PER_TASK = 1_000_000


def tasks_for(df: DataFrame) -> int:
    """Tasks among which to deal ``df``, so that none grows with the table; counts its rows."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))
