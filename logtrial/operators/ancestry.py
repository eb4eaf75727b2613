"""Descent of configurations: from each one back to the first candidate of its line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["experiment_id", "configuration_id"]


def _climb(links: DataFrame, longest: int) -> DataFrame:
    """Follow ``up`` in strides that double each round, until chains of ``longest`` members have ended.

    Each row (experiment_id, configuration_id, up, path) ends with a null ``up`` and
    the path from its founder, or keeps an ``up`` if it is on its way into a circle.
    """
    stride = 1
    while stride <= longest and not (still := links.where("up is not null")).isEmpty():
        upper = links.select("experiment_id", F.col("configuration_id").alias("up"), F.col("up").alias("next"), F.col("path").alias("before"))
        further = still.join(upper, ["experiment_id", "up"]).select(*KEY, F.col("next").alias("up"), F.concat("before", "path").alias("path"))
        links = links.where("up is null").unionByName(further).checkpoint()
        stride *= 2
    return links


def configuration_ancestry(configurations: DataFrame) -> DataFrame:
    """Founder, number of parents passed and path of ids of each configuration.

    A configuration without a parent, or whose parent isn't recorded, is a founder.
    A chain of n parents takes about log2(n) joins over all experiments.  Members of
    circles and their descendants have nulls; they are found first, by pointers
    alone, since their paths would not end.
    """
    known = configurations.select(*KEY, "parent_id").dropDuplicates(KEY)
    parents = known.select("experiment_id", F.col("configuration_id").alias("parent_id"), F.col("configuration_id").alias("up"))
    links = known.join(parents, ["experiment_id", "parent_id"], "left").select(*KEY, "up").checkpoint()
    longest = links.groupBy("experiment_id").count().agg(F.max("count")).first()[0] or 0
    pointers = _climb(links.withColumn("path", F.array().cast("array<bigint>")), longest)
    endless = pointers.where("up is not null").select(*KEY).checkpoint()
    paths = links.withColumn("path", F.array(F.col("configuration_id").cast("bigint")))
    found = _climb(paths.join(endless, KEY, "left_anti"), longest)
    ended = found.select(*KEY, F.get("path", F.lit(0)).alias("founder_id"), (F.size("path") - 1).alias("generation"), "path")
    none = [F.lit(None).cast(kind).alias(name) for name, kind in (("founder_id", "bigint"), ("generation", "int"), ("path", "array<bigint>"))]
    return ended.unionByName(endless.select(*KEY, *none))
