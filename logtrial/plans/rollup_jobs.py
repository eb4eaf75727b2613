"""Totals per address that follow the log files, without counting all of them anew.

A keyspace holds two tables.  ``file_counts`` has the counts of every version of a file
that was ever loaded.  ``rollup`` has the totals and, for each file, the version that
they include.  Both kinds of rows are in one table, so that one upsert changes them
together: a load that breaks off leaves the totals as they were and can be repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtrial.operators import logs
from logtrial.sources import keyspace as ks

FILE, ADDRESS, NO_ADDRESS = "file", "address", "no address"
_ROLLUP = "kind string, name string, version string, load string, n bigint"


def _versions(lines: DataFrame) -> DataFrame:
    """A fingerprint of each file's numbered lines, the same in any order; repeated rows count."""
    marks = F.sum(F.xxhash64("line_no", "line").cast("decimal(20,0)")).cast("string")
    return lines.groupBy("source").agg(F.concat_ws(":", F.count("*").cast("string"), marks).alias("version"))


def load_files(lines: DataFrame, keyspace: str) -> int:
    """Take whole files into the totals; returns how many were new or changed.

    A file that comes again replaces its former version, whose counts are taken
    out of the totals.  Files that are loaded already aren't counted again.
    """
    spark, load = lines.sparkSession, uuid.uuid4().hex
    if not spark.catalog.tableExists(f"{keyspace}.rollup"):
        ks.upsert(spark.createDataFrame([], _ROLLUP), keyspace, "rollup", ["kind", "name"])
    stored = spark.table(f"{keyspace}.rollup")
    former = stored.where(F.col("kind") == FILE).select(F.col("name").alias("source"), F.col("version").alias("had"), F.col("load").alias("had_load"))
    fresh = _versions(lines).join(former, "source", "left").where(~F.col("version").eqNullSafe(F.col("had"))).checkpoint()
    n_files, loads = fresh.count(), [row[0] for row in fresh.where("had_load is not null").select("had_load").distinct().collect()]
    if not n_files:
        return 0
    counted = logs.project_log_fields(logs.delimited_log(lines.join(fresh.select("source"), "source", "left_semi"), ["source"]), ["source"])
    counts = counted.groupBy("source", "ip").agg(F.count("*").alias("n")).withColumn("load", F.lit(load))
    ks.append(counts, keyspace, "file_counts")
    # only the loads that hold a replaced version are read back
    kept = spark.table(f"{keyspace}.file_counts").where(F.col("load").isin([load, *loads]))
    gone = kept.join(fresh.select("source", F.col("had_load").alias("load")), ["source", "load"], "left_semi").withColumn("n", -F.col("n"))
    kind = F.when(F.col("ip").isNull(), NO_ADDRESS).otherwise(ADDRESS).alias("kind")
    changes = kept.where(F.col("load") == load).unionByName(gone).groupBy(kind, F.coalesce("ip", F.lit("")).alias("name")).agg(F.sum("n").alias("more"))
    totals = changes.where("more <> 0").join(stored.select("kind", "name", "n"), ["kind", "name"], "left")
    none = F.lit(None).cast("string")
    addresses = totals.select("kind", "name", none.alias("version"), none.alias("load"), (F.coalesce("n", F.lit(0)) + F.col("more")).alias("n"))
    files = fresh.select(F.lit(FILE).alias("kind"), F.col("source").alias("name"), "version", F.lit(load).alias("load"), F.lit(None).cast("bigint").alias("n"))
    ks.upsert(addresses.unionByName(files), keyspace, "rollup", ["kind", "name"])
    return n_files


def address_totals(spark: SparkSession, keyspace: str) -> DataFrame:
    """Rows (ip, count) over the newest versions of all loaded files; lines without an address count 0."""
    rows = spark.table(f"{keyspace}.rollup").where(F.col("kind").isin(ADDRESS, NO_ADDRESS) & (F.col("n") > 0))
    has_address = F.col("kind") == ADDRESS
    return rows.select(F.when(has_address, F.col("name")).alias("ip"), F.when(has_address, F.col("n")).otherwise(0).alias("count"))
