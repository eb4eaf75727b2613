"""Transcript jobs over the ``race_transcripts`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtrial.operators import transcripts
from logtrial.sources.tables import RACE_TRANSCRIPTS, read_table


def race_step_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return transcripts.race_step_rows(read_table(spark, data_dir, RACE_TRANSCRIPTS))


def race_elite_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return transcripts.race_elite_rows(read_table(spark, data_dir, RACE_TRANSCRIPTS))


def race_holdout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return transcripts.race_holdout_rows(read_table(spark, data_dir, RACE_TRANSCRIPTS))


def transcript_step_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return transcripts.transcript_step_check(race_step_rows(spark, data_dir))


def tuning_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary of each tuning run from its transcript."""
    return transcripts.tuning_report(transcripts.tag_lines(read_table(spark, data_dir, RACE_TRANSCRIPTS)))


def tuning_space_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much faster jobs run after tuning store settings, or both kinds, than engine settings alone."""
    return transcripts.space_comparison(transcripts.tag_lines(read_table(spark, data_dir, RACE_TRANSCRIPTS)))
