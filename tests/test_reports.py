"""Race report, experiment comparison, held-out pivot and the tuned-run entry point."""

import datetime as dt

import pytest

from logtrial.operators import race, runs
from logtrial.plans import tuned_run

TRIALS = (
    "experiment_id long, configuration_id long, instance_id long, instance string, seed long, "
    "begin_ts timestamp_ntz, end_ts timestamp_ntz, cost double, execution_status boolean"
)


def trial_rows(exp, per_instance, test_costs):
    """Training costs per instance (tuples per configuration) and held-out costs per configuration."""
    t0 = dt.datetime(2024, 11, 5)
    rows = []
    for i, costs in enumerate(per_instance, start=1):
        for c, cost in enumerate(costs, start=1):
            rows.append((exp, c, i, f"train_{i:02d}", 100 + i, t0, t0 + dt.timedelta(seconds=cost), float(cost), True))
    for c, costs in test_costs.items():
        for j, cost in enumerate(costs, start=1):
            inst = len(per_instance) + j
            rows.append((exp, c, inst, f"test_{j:02d}", 500 + j, t0, t0 + dt.timedelta(seconds=cost), float(cost), True))
    return rows


def frames(spark):
    rows = trial_rows(1, [(1, 2, 3)] * 3 + [(2, 1, 3), (1, 1, 3)], {1: [10.0, 20.0], 2: [30.0, 50.0]})
    rows += trial_rows(2, [(1, 2)] * 3 + [(2, 1)] * 2, {1: [5.0, 15.0]})
    trials = spark.createDataFrame(rows, TRIALS)
    names = sorted({r[3] for r in rows})
    instances = spark.createDataFrame([(n, "training" if n.startswith("train") else "test") for n in names], "instance string, split string")
    return trials, instances


def test_race_report_worked_cases(spark):
    trials, instances = frames(spark)
    rep = {r.experiment_id: r for r in race.race_report(trials, instances).collect()}
    assert (rep[1].k, rep[1].n, rep[1].rejected, rep[1].survivors, rep[1].winner_id) == (3, 5, True, 2, 1)
    assert rep[1].friedman_t == pytest.approx(8.315789, abs=1e-6) and rep[1].holdout_mean == pytest.approx(15.0)
    assert (rep[2].k, rep[2].n, rep[2].rejected, rep[2].survivors, rep[2].winner_id) == (2, 5, False, 2, 1)
    assert rep[2].holdout_mean == pytest.approx(10.0)


def test_compare_experiments_against_first(spark):
    trials, instances = frames(spark)
    report = race.race_report(trials, instances)
    got = {r.experiment_id: r for r in race.compare_experiments(report, race.holdout_results(trials, instances)).collect()}
    assert got[1].baseline_mean == pytest.approx(15.0) and got[1].speedup == pytest.approx(1.0)
    assert got[2].speedup == pytest.approx(1.5) and got[2].saved == pytest.approx(1 - 10.0 / 15.0)


def test_holdout_pivot_wide_form(spark):
    trials, instances = frames(spark)
    wide = {(r.experiment_id, r.instance): r for r in race.holdout_pivot(race.holdout_results(trials, instances)).collect()}
    r = wide[(1, "test_01")]
    assert (r.finalist_1, r.cost_1, r.finalist_2, r.cost_2, r.seed) == (1, 10.0, 2, 30.0, 501)
    assert wide[(2, "test_02")].finalist_2 is None


def test_tuned_run_records_one_run(spark, sf0001):
    out = tuned_run.tuned_run_entry(spark, sf0001).collect()
    assert len(out) == 1
    r = out[0]
    assert r.execution_status is True and float(r.total) > 0
    begin = dt.datetime.fromisoformat(r.begin)
    assert r.run_date == (begin - dt.timedelta(hours=3)).date()
    assert r.instance.startswith("train")


def test_failed_tuned_run_costs_the_penalty_and_restores_settings(spark, tmp_path):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    # the folder has no tables, so that the job fails
    r = tuned_run.tuned_run(spark, str(tmp_path), "train_01", {"sqlShufflePartitions": "3"}).first()
    assert r.execution_status is False and float(r.total) == runs.FAILURE_COST
    assert spark.conf.get(key) == before


def test_tuned_run_refuses_settings_it_cannot_apply(spark, tmp_path):
    with pytest.raises(ValueError, match="executorMemory"):
        tuned_run.tuned_run(spark, str(tmp_path), "train_01", {"executorMemory": "4G"})
