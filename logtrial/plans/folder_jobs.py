"""Jobs over a folder of raw log files, one subfolder for each input set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtrial.functions import ip as ipf
from logtrial.operators import logs
from logtrial.plans.log_jobs import describe_addresses
from logtrial.sources import files, sinks
from logtrial.sources import keyspace as ks


def folder_traffic(spark: SparkSession, folder: str, csv_dir: str, counts_dir: str, keyspace: str, table: str) -> DataFrame:
    """Lines per input set and first address of all ``*.txt`` files in a folder's subfolders.

    The lines are read and counted once, into ``counts_dir``.  From there, the
    description of each address goes to ``csv_dir`` as CSV, replacing what was there, and
    its total over all input sets into a keyed table.
    """
    lines = files.read_input_sets(spark, folder).select("instance", ipf.first_ipv4("line").alias("word"))
    counts = logs.drop_null_groups(lines.groupBy("instance", "word").agg(F.count("*").alias("count")), ["word"])
    counts = spark.read.parquet(sinks.write_overwrite(counts, counts_dir))
    totals = counts.groupBy("word").agg(F.sum("count").alias("count"))
    sinks.write_csv(describe_addresses(totals), csv_dir)
    ks.upsert(totals, keyspace, table, ["word"])
    return counts
