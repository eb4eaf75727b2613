"""A corpus on its way to training data, stage by stage.

Each stage works on all documents that the one before it kept:

1. ``quality_rules`` drops junk by cutoffs learnt from labelled documents.
2. ``repeated_lines`` drops lines that repeat an earlier line of the corpus.
3. ``near_duplicates`` keeps one document of each group of near copies.
4. ``benchmark_passages`` drops documents that hold passages of test sets.
5. ``sequences`` packs what is left into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtrial.llm import decontaminate, near_duplicates, packing, quality, similar_lines
from logtrial.llm.storage import stored
from logtrial.llm.tokens import tokenizer_file
from logtrial.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    return quality.keep_good(docs, read_table(spark, data_dir, "labels"))


def repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without repeated lines; one without any other line goes."""
    return similar_lines.drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("bigint"))


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the least id."""
    kept = near_duplicates.group_near_duplicates(docs).where("kept").select(F.col("doc_id").alias("_kept_id"))
    return docs.join(kept, docs.doc_id == F.col("_kept_id"), "left_semi")


def benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without any passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The tokens of all documents, with the place of each piece in a training sequence."""
    return packing.pack(packing.tokenize_pieces(docs, tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("quality_rules", quality_rules),
    ("repeated_lines", repeated_lines),
    ("near_duplicates", near_copies),
    ("benchmark_passages", benchmark_passages),
    ("sequences", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
