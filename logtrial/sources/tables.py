"""Readers for the Parquet tables the jobs work on, and the output workspace."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

ACCESS_LINES = "access_lines"
CORPUS_LINES = "corpus_lines"
TRIALS = "trials"
CONFIGURATIONS = "configurations"
RUN_LOG = "run_log"
RACE_TRANSCRIPTS = "race_transcripts"
EXPERIMENT_TRANSCRIPTS = "experiment_transcripts"
IP_HIT_STORE = "ip_hit_store"
DOMAINS = "domains"
INSTANCES = "instances"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def workspace_root(spark: SparkSession) -> str:
    """Shared folder for job outputs: the cluster's ``spark.checkpoint.dir``.

    When a local session names none, a fresh folder is made and registered as the
    checkpoint folder, so lineage cuts and outputs share it.  On a cluster that
    is an error, since machines can't read each other's temporary folders.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all machines share")
        root = tempfile.mkdtemp(prefix="logtrial-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A folder path that no earlier run used, under the workspace root."""
    path = f"{workspace_root(spark)}/logtrial-out/{name}-{uuid.uuid4().hex}"
    if path.startswith("/"):
        os.makedirs(os.path.dirname(path), exist_ok=True)
    return path
