"""Session helpers: a configured SparkSession and shared work folders.

Jobs that write intermediate or final tables (models, cleaned CSV, stream
checkpoints) put them under a *work root* on shared storage. The root is the
cluster's ``spark.checkpoint.dir``; only when the session names none do we
fall back to a folder inside the SQL warehouse, which is shared storage as
well, and register it as the checkpoint directory so that ``checkpoint()``
works too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_SUBDIR = "reelstats-work"


def build_session(
    master: str | None = None,
    app_name: str = "reelstats",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or get a session with the settings every job relies on.

    Times are interpreted in UTC, ANSI SQL stays on, adaptive execution
    coalesces small shuffles and splits skewed join partitions, and the web
    UI is off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _checkpoint_dir(spark: SparkSession) -> str | None:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/") if current else None


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs: ``spark.checkpoint.dir`` when set."""
    root = _checkpoint_dir(spark)
    if root:
        return root
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    root = f"{warehouse}/{WORK_SUBDIR}"
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to the session's shared work folder and read back.

    This cuts the lineage: a lost executor costs no more than the stages after it.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
