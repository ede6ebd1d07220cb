"""Session-level helpers: where jobs write."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def warehouse(spark: SparkSession) -> str:
    """The warehouse folder, which all machines of a cluster must share.

    Raises ``ValueError`` on a cluster where nobody has set it: Spark then takes a folder in the
    working directory of the driver's machine.
    """
    folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    unset = folder.removeprefix("file:").replace("//", "/") == f"{os.getcwd()}/spark-warehouse"
    if unset and not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"Set spark.sql.warehouse.dir to a folder that all machines share; {folder} is on this one only")
    return folder


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the warehouse folder when the cluster names none, and then
    records that choice so that ``DataFrame.checkpoint`` uses the same place.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    base = f"{warehouse(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(base)
    return base


def work_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh output folder for one run of ``job`` under the shared warehouse.

    On a cluster where nobody has set a warehouse it is under the checkpoint folder, which all
    machines share as well. Each run gets its own folder, so reruns never read what they overwrite.
    """
    try:
        root = warehouse(spark)
    except ValueError:
        root = checkpoint_root(spark)  # raises the same error if that isn't set either
    return f"{root}/framewise/{job}/{run_id or uuid.uuid4().hex}"
