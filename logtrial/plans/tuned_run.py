"""Entry point for one tuned run: apply settings, run the flagship job, record it.

A tuner launches this once per (configuration, input set).  The run's cost is
its wall time in seconds, or the failure cost when the job raises; the cost
is printed as the last line, and the run is appended as a JSON record to the
daily run file dated by start time minus three hours.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtrial.operators import runs
from logtrial.plans import log_jobs
from logtrial.plans.run_jobs import read_daily_run_files
from logtrial.sources.tables import INSTANCES, new_output_dir, read_table

# Session settings a running application may change; others need a new session.
RUNTIME_SETTINGS = {
    "sqlShufflePartitions": "spark.sql.shuffle.partitions",
    "partitionOverwriteMode": "spark.sql.sources.partitionOverwriteMode",
}

_RUN_SCHEMA = T.StructType(
    [
        T.StructField("instance", T.StringType()),
        T.StructField("instance_id", T.LongType()),
        T.StructField("configuration_id", T.LongType()),
        T.StructField("parameters", T.MapType(T.StringType(), T.StringType())),
        T.StructField("begin_ts", T.TimestampNTZType()),
        T.StructField("end_ts", T.TimestampNTZType()),
        T.StructField("total_seconds", T.DoubleType()),
        T.StructField("execution_status", T.BooleanType()),
    ]
)


@contextmanager
def settings_in_force(spark: SparkSession, parameters: dict[str, str]) -> Iterator[None]:
    """Apply settings for the duration of a run and put the session's own back.

    A setting that a running session can't change raises an error, so that no cost
    is credited to a setting that wasn't in force.
    """
    unknown = sorted(set(parameters) - set(RUNTIME_SETTINGS))
    if unknown:
        raise ValueError(f"a running session can't change {', '.join(unknown)}")
    before = {RUNTIME_SETTINGS[flag]: spark.conf.get(RUNTIME_SETTINGS[flag]) for flag in parameters}
    try:
        for flag, value in parameters.items():
            spark.conf.set(RUNTIME_SETTINGS[flag], value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def tuned_run(
    spark: SparkSession,
    data_dir: str,
    instance: str,
    parameters: dict[str, str] | None = None,
    instance_id: int | None = None,
    configuration_id: int | None = None,
    runs_dir: str | None = None,
) -> DataFrame:
    """Run the flagship job on one input set, time it and append the run record."""
    parameters = dict(parameters or {})
    with settings_in_force(spark, parameters):
        begin = dt.datetime.now()
        start = time.perf_counter()
        try:
            log_jobs.ip_traffic_job(spark, data_dir, [instance]).count()
            ok = True
        except Exception:  # a failed run is a result too: it is recorded at the failure cost
            logging.getLogger(__name__).exception("the run on %s failed", instance)
            ok = False
        seconds = time.perf_counter() - start
    end = dt.datetime.now()
    total = seconds if ok else runs.FAILURE_COST
    print(total)
    record = spark.createDataFrame(
        [(instance, instance_id, configuration_id, parameters, begin, end, total, ok)], _RUN_SCHEMA
    ).withColumn("run_date", runs.run_date("begin_ts"))
    out = runs_dir or new_output_dir(spark, "runs")
    rec = F.from_json(runs.run_record_json(record), runs.RECORD_SCHEMA)
    record.select(rec.alias("_r"), "run_date").select("_r.*", "run_date").write.mode("append").partitionBy(
        "run_date"
    ).json(out)
    return read_daily_run_files(spark, out)


def tuned_run_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """One run on the first training input set under the session's settings."""
    first = (
        read_table(spark, data_dir, INSTANCES)
        .where(F.col("split") == "training")
        .agg(F.min("instance").alias("i"))
        .first()["i"]
    )
    return tuned_run(spark, data_dir, first, {"sqlShufflePartitions": spark.conf.get("spark.sql.shuffle.partitions")})
