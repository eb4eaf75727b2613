"""Analyses of tuning experiments over the ``trials`` and ``instances`` tables.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtrial.operators import race, transcripts
from logtrial.operators.runs import elapsed_seconds as _elapsed
from logtrial.sources.tables import CONFIGURATIONS, EXPERIMENT_TRANSCRIPTS, INSTANCES, TRIALS, read_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, TRIALS), read_table(spark, data_dir, INSTANCES)


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    trials, instances = _inputs(spark, data_dir)
    return race.score_configurations(race.ranked_common(trials, instances))


def rank_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    trials, instances = _inputs(spark, data_dir)
    ranked = race.rank_cells(race.training_cells(trials, instances))
    return ranked.select(race.EXP, race.INST, race.CFG, "cost", "rank")


def score_configurations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scores(spark, data_dir).select(race.EXP, race.CFG, "rank_sum", "mean_cost", "n_instances")


def friedman_test(spark: SparkSession, data_dir: str, confidence: float = 0.95, min_instances: int = 5) -> DataFrame:
    tests = race.friedman_test(_scores(spark, data_dir), confidence, min_instances)
    return tests.select(race.EXP, "k", "n", "t", "critical", "tested", "rejected")


def race_survivors(spark: SparkSession, data_dir: str, confidence: float = 0.95) -> DataFrame:
    scores = _scores(spark, data_dir)
    tests = race.friedman_test(scores, confidence)
    return race.race_survivors(scores, tests, confidence).select(race.EXP, race.CFG, "rank_sum", "alive")


def rank_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    return race.rank_concordance(race.friedman_test(_scores(spark, data_dir)))


def instance_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    trials, instances = _inputs(spark, data_dir)
    return race.instance_variance(race.common_cells(race.training_cells(trials, instances)))


def best_so_far(spark: SparkSession, data_dir: str) -> DataFrame:
    trials, instances = _inputs(spark, data_dir)
    return race.best_so_far(race.training_cells(trials, instances))


def elite_configurations(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    return race.elite_configurations(_scores(spark, data_dir), limit)


def budget_usage(spark: SparkSession, data_dir: str, budget: int = 300) -> DataFrame:
    return race.budget_usage(read_table(spark, data_dir, TRIALS), budget)


def race_report(spark: SparkSession, data_dir: str) -> DataFrame:
    trials, instances = _inputs(spark, data_dir)
    return race.race_report(trials, instances)


def holdout_results(spark: SparkSession, data_dir: str) -> DataFrame:
    trials, instances = _inputs(spark, data_dir)
    return race.holdout_results(trials, instances).select(race.EXP, race.CFG, "instance", "seed", "cost")


def compare_experiments(spark: SparkSession, data_dir: str, baseline_id: int | None = None) -> DataFrame:
    trials, instances = _inputs(spark, data_dir)
    report = race.race_report(trials, instances)
    return race.compare_experiments(report, race.holdout_results(trials, instances), baseline_id)


def holdout_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    trials, instances = _inputs(spark, data_dir)
    return race.holdout_pivot(race.holdout_results(trials, instances))


def instance_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    trials, instances = _inputs(spark, data_dir)
    return race.instance_difficulty(trials, instances)


def configuration_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return race.configuration_run_stats(read_table(spark, data_dir, TRIALS))


def trial_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return race.trial_quality_report(read_table(spark, data_dir, TRIALS))


def run_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return race.run_time_quantiles(read_table(spark, data_dir, TRIALS))


def elapsed_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    trials = read_table(spark, data_dir, TRIALS)
    return trials.select(race.EXP, race.CFG, race.INST, _elapsed("begin_ts", "end_ts").alias("seconds"))


def race_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    trials, instances = _inputs(spark, data_dir)
    return race.race_replay(race.training_cells(trials, instances))


def race_replay_vs_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replayed race steps beside those that the tuner printed for the same experiment."""
    lines = read_table(spark, data_dir, EXPERIMENT_TRANSCRIPTS)
    steps = transcripts.step_rows(transcripts.tag_lines(lines, file=race.EXP))
    return race.compare_with_transcript(race_replay(spark, data_dir), steps)


def elitist_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survivors of one elimination round when earlier elites stay protected."""
    return race.elitist_survivors(_scores(spark, data_dir), read_table(spark, data_dir, CONFIGURATIONS))
