"""Connected components of a link table: union-find as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtrial.llm.storage import stored


def _point_to_least(links: DataFrame, upward: bool) -> DataFrame:
    """Hook the neighbours of each node to the least of them.

    Upward, a node hands its larger neighbours to the least node it knows;
    otherwise it hands over its smaller neighbours and itself.
    """
    if upward:
        links = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = links.groupBy("node").agg(F.least("node", F.min("low")).alias("least"))
    joined = links.join(least, "node")
    if upward:
        out = joined.where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low"))
    else:
        out = joined.select(F.col("low").alias("node"), F.col("least").alias("low")).unionByName(
            least.select("node", F.col("least").alias("low"))
        )
    return out.where("node > low")


def _all_stars(links: DataFrame) -> bool:
    """Whether each node has one lower neighbour or only higher ones."""
    ends = links.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("low").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Rows (node, component): the least node reachable from each linked node.

    Nodes without a link to another node have no row.  Every step is an
    aggregation and a join over all links, so a component may be as large as
    the table; the number of steps grows with the logarithm of its diameter.
    """
    now = stored(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where("node > low").distinct(), "links"
    )
    while not _all_stars(now):
        now = stored(_point_to_least(_point_to_least(now, upward=True), upward=False).distinct(), "links")
    root = now.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return now.select("node", F.col("low").alias("component")).unionByName(root)
