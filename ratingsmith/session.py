"""Where jobs keep intermediate state.

Jobs cut lineage and keep streaming progress, saved models and written exports under the
shared folder the cluster names in `spark.checkpoint.dir`. A local session without that
setting gets a fresh temporary folder; a cluster session without it is an error, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this application, set up on first use."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratingsmith-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the work folder for one run of one job."""
    return f"{work_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Writes `df` to the checkpoint folder and returns it read back, cutting its lineage.

    Used where a plan is consumed twice and both uses must see the same rows in the same
    partitions, and where recomputing it after an executor loss would be costly.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


#: Rows that a task is given on average where its memory grows with them.
ROWS_PER_TASK = 400_000


def deal_out(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """`df` dealt out by `keys` over as many tasks as its number of `rows` asks for.

    Spark's own shuffles have the same number of tasks for any table, so their sorts and hash tables grow with it.
    Both sides of a join must be dealt out, or Spark takes the number of tasks of the other side.
    """
    return df.repartition(max(shuffle_partitions(df.sparkSession), math.ceil(rows / ROWS_PER_TASK)), *keys)
