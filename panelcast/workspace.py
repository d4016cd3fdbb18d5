"""Where jobs put the tables they write.

Jobs write under the session's `spark.checkpoint.dir`, the shared folder the
cluster names for checkpoints and intermediate tables.  Only a local-mode
session without that setting gets a fresh private folder, so that tests and
notebooks run without configuration.  Every call gets its own run folder, so
reruns never overwrite another run's files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads `spark.checkpoint.dir` from the session.  When it is unset and the
    master is local, a fresh folder is created and registered as the Spark
    context's checkpoint directory; on a cluster a missing setting raises.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        _ensure_context_dir(spark, root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder visible to every executor"
        )
    key = id(spark.sparkContext)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="panelcast-")
        spark.conf.set("spark.checkpoint.dir", _LOCAL_ROOTS[key])
    _ensure_context_dir(spark, _LOCAL_ROOTS[key])
    return _LOCAL_ROOTS[key]


def _ensure_context_dir(spark: SparkSession, root: str) -> None:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{root.rstrip('/')}/rdd")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of `job`, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/panelcast/{job}/run-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "table") -> DataFrame:
    """Writes a DataFrame as Parquet in the shared checkpoint folder and
    returns a DataFrame reading it, which cuts its lineage.

    Used where a plan is reused by several later steps (a fit's several
    aggregations, tuning trials, iterative training): each reads the
    written table instead of recomputing from the raw tables, and a lost
    executor re-reads files rather than replaying the whole plan.  A
    columnar Parquet write is much cheaper than `checkpoint()`, which
    serialises rows one by one.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, 'intermediate')}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
