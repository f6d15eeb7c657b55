"""Session construction and the shared working folder for stored tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "tillbook",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """A session configured the way the jobs expect.

    Business dates are UTC, adaptive execution re-plans joins, splits skewed
    join partitions and coalesces small shuffle partitions at run time, and the
    web UI stays off.  ``extra_conf`` adds cluster settings (see the README).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    The setting is read from the session.  Only a local-mode session without
    one gets a private folder; a cluster session without it is an error,
    because machine-local folders are not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, empty folder under the shared folder for one run's stored tables."""
    return os.path.join(shared_dir(spark), "tillbook", f"{label}-{uuid.uuid4().hex[:12]}")


def stored(rows: DataFrame, label: str) -> DataFrame:
    """The rows, computed once, written to a fresh folder and read back from there.

    This cuts lineage, so a lost executor costs a re-read, and Spark knows the
    table's real size when it plans what follows.
    """
    path = new_workspace(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
