"""Defaults shared by the jobs: report constants and session helpers."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

# Report constants of the price-history jobs.
DEFAULT_TOKEN = "Btl"
OPEN_END = dt.date(2099, 12, 31)
HOUSE_TABLES = (100, 200)
EXCLUDED_PAYMENT = "Credit"
DEFAULT_ITEM = "House Lager Btl 33cl"
DEFAULT_DAY = dt.date(2023, 5, 6)
DEFAULT_CUTOFF = dt.date(2023, 6, 30)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and scratch tables.

    It comes from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  Jobs never fall back to a machine-local folder: on a cluster
    such a folder would vanish with the executor that wrote it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/pricetrail/{name}-{uuid.uuid4().hex[:12]}"
