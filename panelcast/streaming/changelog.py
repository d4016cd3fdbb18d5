"""Upsert tables written by streaming queries, one folder per micro-batch.

`foreachBatch` writes the rows a micro-batch changed to
`<table>/batch_id=<n>`, replacing that folder, so a batch replayed after a
failure rewrites the same folder instead of adding a second copy (the
checkpoint decides which batches run; the folder makes each run
idempotent).  Reading the table keeps, for every key, the row of its latest
batch: the upserted state.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def batch_writer(table: str):
    """A `foreachBatch` function that writes each micro-batch to its folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    return write


def read_changes(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All rows written so far, with their batch_id; none if no batch has run yet."""
    try:
        return spark.read.parquet(table)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("batch_id", T.IntegerType())]))


def read_latest(spark: SparkSession, table: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The current rows of an upsert table: per key, the row of the latest batch."""
    log = read_changes(spark, table, schema)
    cols = [c for c in log.columns if c not in (*keys, "batch_id")]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*cols), F.col("batch_id")).alias("_r")
    )
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])
