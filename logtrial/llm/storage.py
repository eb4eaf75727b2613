"""Intermediate tables in the folder that all machines of a cluster share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logtrial.sources.tables import new_output_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table as Parquet under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and several readers share one computation.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
