"""Session helpers.

Library functions never create or reconfigure a session they are handed;
these helpers are for command-line use and tests, and for finding the shared
folder in which jobs may write intermediate tables and stream checkpoints.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "plantlens", **conf: str) -> SparkSession:
    """A session with the settings these jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, and splits skewed join partitions; the UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    return sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name for one run of a job, under the cluster's shared checkpoint folder.

    Without a checkpoint folder the session's warehouse folder is used, which
    on a cluster is shared storage as well.
    """
    root = checkpoint_root(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/plantlens/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the session's checkpoint folder and continue from the written rows.

    For an intermediate result that several branches of one plan consume:
    each branch reads the written rows instead of recomputing them, the
    written rows keep their partitioning (so later steps on the same key need
    no new shuffle), and the lineage is cut, so a lost executor does not
    replay the whole upstream job. Without a checkpoint folder the DataFrame
    is returned unchanged and Spark recomputes it per branch.
    """
    if not df.sparkSession.sparkContext.getCheckpointDir():
        return df
    return df.checkpoint(eager=True)
