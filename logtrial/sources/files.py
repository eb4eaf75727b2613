"""Readers for folders of raw files: text logs, delimited logs, listings.

Spark's file readers skip names starting with '_' or '.', so these readers see
the same files as the table-based operators in :mod:`logtrial.operators.logs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtrial.functions import text as tf


def file_base_name(path_col: str = "_metadata.file_path", place: int = -1) -> F.Column:
    """Base name of a file path, decoded from the URL form Spark reports.

    A literal '+' is protected before decoding, so 'a+b.txt' stays 'a+b.txt'.
    With ``place`` -2 it is the name of the folder that holds the file.
    """
    last = F.element_at(F.split(F.col(path_col), "/"), place)
    return F.url_decode(F.replace(last, F.lit("+"), F.lit("%2B")))


def read_text_glob(spark: SparkSession, path: str, glob: str = "*.txt") -> DataFrame:
    """One row ``line`` per line of every file matching ``glob`` in ``path``."""
    return spark.read.option("pathGlobFilter", glob).text(path).select(F.col("value").alias("line"))


def read_text_with_source(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Lines of every file in ``path``, tagged with the file's base name."""
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    return reader.text(path).select(file_base_name().alias("source"), F.col("value").alias("line"))


def read_input_sets(spark: SparkSession, folder: str, glob: str = "*.txt") -> DataFrame:
    """Rows (instance, source, line) of the visible files in the subfolders of ``folder``.

    ``instance`` is the name of the subfolder.  Lines end at LF, CR or CRLF.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
    tagged = reader.text(folder).select(file_base_name(place=-2).alias("instance"), file_base_name().alias("source"), F.col("value").alias("line"))
    # Spark's reader leaves out most hidden files, but not those with a '=' in their name
    return tagged.where(~F.substring("source", 1, 1).isin("_", "."))


def read_delimited_log(spark: SparkSession, path: str) -> DataFrame:
    """Headerless, space-separated log files as five text columns ``_c0``.."_c4"."""
    lines = spark.read.text(path).where(~tf.is_blank("value"))
    return lines.select(tf.delimited_fields("value").alias("_f")).select("_f.*")


def list_files(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Entries of a folder with their sizes; file contents are not read."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    return reader.load(path).select("path", "length", "modificationTime")


def read_cassandra(spark: SparkSession, keyspace: str, table: str, **options: str) -> DataFrame:
    """A table by keyspace and name, through the Cassandra connector if it is on the classpath."""
    return spark.read.format("org.apache.spark.sql.cassandra").options(keyspace=keyspace, table=table, **options).load()


def read_keyed_table(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Read a whole keyed table; Parquet by default, or any source format."""
    return spark.read.format(fmt).options(**options).load(path)
