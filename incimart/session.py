"""Where jobs keep the tables they materialise.

Intermediate tables (checkpoints, staged extracts, published outputs) must live in a folder that
every executor can reach. The cluster names that folder in ``spark.checkpoint.dir``; we read it
from the session and only fall back to a private temporary folder when Spark runs in local mode.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job outputs, making sure checkpoints go there."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="incimart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder path, unique to this call, under the shared root."""
    return f"{shared_root(spark)}/incimart/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder, so the result survives executor loss
    and later jobs read it instead of recomputing it."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write a table that several reads share to the shared folder, as Parquet, and read it back.

    Unlike a checkpoint, later reads skip the columns that they do not need, and Spark knows the
    table's size when it chooses a join.
    """
    path = new_run_folder(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def dataset_folder(spark: SparkSession, folder: str, purpose: str) -> str:
    """The place under the shared folder where jobs keep what belongs to the dataset in ``folder``."""
    name = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/incimart/{purpose}-{name}"
