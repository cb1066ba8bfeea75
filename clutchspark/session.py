"""Spark session settings and the shared working folder.

Analyses are plain DataFrame functions and work on any session. The settings
here are the ones the library relies on when it builds a session itself:
adaptive execution (runtime partition coalescing and skew-join splitting),
UTC session time and no web UI.

Jobs that write tables (clean kill table, season report, CSV export,
streaming checkpoints) need a folder every executor can reach. That folder is
taken from ``spark.checkpoint.dir``; only a local-mode session without one gets
a fresh temporary folder, so a cluster never writes to a machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

BASE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "clutchspark",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's settings.

    ``master`` is only needed outside spark-submit (``local[8]`` for a laptop).
    ``shuffle_partitions`` should be sized so one shuffle partition holds roughly
    100-200 MB at the target scale; locally it defaults to the core count.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in BASE_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Uses ``spark.checkpoint.dir`` when the session (or cluster) names one. A
    local session without it gets a new temporary folder, which is then
    recorded in the session so later calls agree. A cluster session without it
    is an error: a machine-local folder would be lost with its executor.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_KEY} to a folder shared by all executors "
            "(for example on the cluster's distributed file system)")
    folder = tempfile.mkdtemp(prefix="clutchspark-")
    spark.conf.set(CHECKPOINT_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A folder under the work root that no earlier run has used."""
    path = f"{work_root(spark)}/{purpose}/{uuid.uuid4().hex}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def cut_lineage(df, written: list[str] | None = None):
    """Write ``df`` as a Parquet table in the shared folder and return it read back.

    Used before overwriting a table the plan also reads, and to keep iterative
    plans (ratings) from growing without bound. The copy lives on shared
    storage (never ``localCheckpoint``), so a lost executor does not lose it.
    A written table is used rather than ``Dataset.checkpoint``: the checkpointed
    plan keeps details of the plan it replaced, and in loops that join a table
    with its own previous version that carried-over part doubles every step.
    The read-back plan starts fresh each time.

    When ``written`` is given, the new table's path is appended to it so the
    caller can remove the table with :func:`remove_written` once no plan
    reads it any more.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "lineage")
    df.write.mode("overwrite").parquet(path)
    if written is not None:
        written.append(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_written(spark: SparkSession, paths: list[str]) -> None:
    """Delete tables this run wrote with :func:`cut_lineage` and no longer reads."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for path in paths:
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(conf).delete(hadoop_path, True)
