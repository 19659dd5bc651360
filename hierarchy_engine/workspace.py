"""Where jobs keep what they write: output tables, text exports and loop state.

All of it lives below the shared folder the cluster names in
``spark.checkpoint.dir`` (or the folder set with
``SparkContext.setCheckpointDir``), so it survives the loss of any executor.
Each job run writes into a fresh folder of its own and never removes anything
it did not create in the same run.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

ROOT_NAME = "hierarchy_engine"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job state, without a trailing slash.

    It is the checkpoint folder (``spark.checkpoint.dir`` or the one set with
    ``SparkContext.setCheckpointDir``); a session with neither fails.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "No shared folder is configured: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach."
        )
    return configured.rstrip("/")


def job_root(spark: SparkSession, job: str) -> str:
    """Stable folder of one job; resumable state lives here between runs."""
    return f"{shared_root(spark)}/{ROOT_NAME}/{job}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{job_root(spark, job)}/run-{stamp}-{uuid.uuid4().hex[:12]}"


def scratch_dir(spark: SparkSession) -> str:
    """A fresh folder for an intermediate table of the current application."""
    app = spark.sparkContext.applicationId
    return f"{shared_root(spark)}/{ROOT_NAME}/_intermediate/{app}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and continue from the stored table.

    This cuts the lineage in one job: loops and results that several steps
    read never replay their history, even after an executor is lost.
    """
    path = scratch_dir(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_observed(df: DataFrame, *metrics: Column) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, also returning aggregate ``metrics`` gathered while writing."""
    observation = Observation(f"m{uuid.uuid4().hex}")
    path = scratch_dir(df.sparkSession)
    df.observe(observation, *metrics).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), observation.get


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a fresh ``path`` and return the stored table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
