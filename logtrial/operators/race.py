"""Racing statistics over recorded trials (one row per evaluation).

Everything is keyed by ``experiment_id``; windows are partitioned by
(experiment, instance) or (experiment, configuration), whose size is bounded
by the tuning budget of one experiment.

Notation: ``k`` configurations, ``n`` instances, ``r`` a rank within an
instance, ``Rj`` a configuration's rank sum, ``A = sum r^2``, ``B = sum Rj^2``.
A failed run keeps its penalty cost, so it ranks last.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtrial.functions import stats
from logtrial.operators.runs import elapsed_seconds
from logtrial.operators.scan import top_k

EXP, CFG, INST = "experiment_id", "configuration_id", "instance_id"


def split_trials(trials: DataFrame, instances: DataFrame, split: str) -> DataFrame:
    """Trials on instances of one split ('training' or 'test')."""
    names = instances.where(F.col("split") == split).select("instance")
    return trials.join(names, "instance", "left_semi")


def cells(trials: DataFrame) -> DataFrame:
    """Mean cost per (experiment, configuration, instance_id) cell.

    Exact duplicate rows count once and rows with a null cost are ignored.
    """
    return (
        trials.distinct()
        .where(F.col("cost").isNotNull())
        .groupBy(EXP, CFG, INST)
        .agg(F.avg("cost").alias("cost"))
    )


def training_cells(trials: DataFrame, instances: DataFrame) -> DataFrame:
    return cells(split_trials(trials, instances, "training"))


def rank_cells(c: DataFrame, part: list[str] | None = None) -> DataFrame:
    """Rank by cost within each (experiment, instance); ties share the mean rank."""
    part = part or [EXP, INST]
    w = Window.partitionBy(*part).orderBy("cost")
    ties = Window.partitionBy(*part, "cost")
    return c.withColumn(
        "rank", (F.rank().over(w) + (F.count(F.lit(1)).over(ties) - 1) / F.lit(2.0)).cast("double")
    )


def common_cells(c: DataFrame, tried: DataFrame | None = None) -> DataFrame:
    """Cells on the instances that every candidate of the experiment completed.

    Candidates are the configurations in ``tried``, by default those with a cell.
    """
    k = (c if tried is None else tried).groupBy(EXP).agg(F.countDistinct(CFG).alias("_k"))
    per_inst = c.groupBy(EXP, INST).agg(F.count(F.lit(1)).alias("_m"))
    full = per_inst.join(k, EXP).where(F.col("_m") == F.col("_k")).select(EXP, INST)
    return c.join(full, [EXP, INST], "left_semi")


def ranked_common(trials: DataFrame, instances: DataFrame) -> DataFrame:
    return rank_cells(common_cells(training_cells(trials, instances)))


def score_configurations(ranked: DataFrame) -> DataFrame:
    """Rank sum, mean cost and instance count per configuration."""
    return ranked.groupBy(EXP, CFG).agg(
        F.sum("rank").alias("rank_sum"),
        F.avg("cost").alias("mean_cost"),
        F.count(F.lit(1)).alias("n_instances"),
        F.sum(F.col("rank") * F.col("rank")).alias("_sum_r2"),
    )


def friedman_test(scores: DataFrame, confidence: float = 0.95, min_instances: int = 5) -> DataFrame:
    """Friedman statistic per experiment with its chi-square critical value.

    ``T = (k-1)(B - n^2 k (k+1)^2 / 4) / (A - n k (k+1)^2 / 4)``, null when the
    denominator is 0 or ``k < 2``.  ``tested`` needs ``n >= min_instances``.
    """
    agg = scores.groupBy(EXP).agg(
        F.count(F.lit(1)).cast("int").alias("k"),
        F.max("n_instances").cast("int").alias("n"),
        F.sum("_sum_r2").alias("a"),
        F.sum(F.col("rank_sum") * F.col("rank_sum")).alias("b"),
    )
    k, n = F.col("k").cast("double"), F.col("n").cast("double")
    num = (k - 1) * (F.col("b") - n * n * k * (k + 1) * (k + 1) / 4)
    den = F.col("a") - n * k * (k + 1) * (k + 1) / 4
    t = F.when((F.col("k") >= 2) & (den != 0), num / den)
    out = agg.withColumn("t", t).withColumn("critical", stats.chi2_quantile(confidence, F.col("k") - 1))
    tested = F.col("n") >= min_instances
    rejected = F.coalesce(tested & (F.col("t") > F.col("critical")), F.lit(False))
    return out.select(EXP, "k", "n", "t", "critical", tested.alias("tested"), rejected.alias("rejected"), "a", "b")


def race_survivors(
    scores: DataFrame, tests: DataFrame, confidence: float = 0.95, protected: DataFrame | None = None
) -> DataFrame:
    """One elimination round: drop ``j`` when ``Rj - Rbest`` exceeds the allowed gap.

    The gap is ``t * sqrt(2 (nA - B) / d)`` with ``d = (n-1)(k-1)`` and ``t`` the
    two-sided Student quantile at ``d`` degrees.  Without a rejection, or when
    ``d = 0`` or ``nA - B <= 0``, everybody stays.  Configurations in
    ``protected`` (experiment and configuration ids), such as earlier elites, always stay.
    """
    best = scores.groupBy(EXP).agg(F.min("rank_sum").alias("_best"))
    d = (F.col("n") - 1) * (F.col("k") - 1)
    spread = F.col("n") * F.col("a") - F.col("b")
    gaps = tests.select(
        EXP,
        "rejected",
        d.alias("_d"),
        spread.alias("_s"),
        stats.t_quantile(1 - (1 - confidence) / 2, d).alias("_tq"),
    )
    gap = F.col("_tq") * F.sqrt(F.lit(2.0) * F.col("_s") / F.col("_d"))
    keep = (
        ~F.col("rejected")
        | (F.col("_d") <= 0)
        | (F.col("_s") <= 0)
        | ((F.col("rank_sum") - F.col("_best")) <= gap)
    )
    tested = scores.join(best, EXP).join(gaps, EXP)
    if protected is not None:
        tested = tested.join(protected.select(EXP, CFG, F.lit(True).alias("_safe")).distinct(), [EXP, CFG], "left")
        keep = keep | F.coalesce("_safe", F.lit(False))
    return tested.select(EXP, CFG, "rank_sum", "mean_cost", F.coalesce(keep, F.lit(True)).alias("alive"))


def rank_concordance(tests: DataFrame) -> DataFrame:
    """Kendall's ``W = T / (n (k-1))`` and Spearman's ``rho = (n W - 1) / (n - 1)``."""
    ok = (F.col("n") > 1) & F.col("t").isNotNull()
    w = F.when(ok, F.col("t") / (F.col("n") * (F.col("k") - 1)))
    rho = F.when(ok, (F.col("n") * w - 1) / (F.col("n") - 1))
    return tests.select(EXP, w.alias("w"), rho.alias("rho"))


def instance_variance(common: DataFrame) -> DataFrame:
    """Qvar: mean over configurations of the variance of instance-standardized costs."""
    moments = common.groupBy(EXP, INST).agg(F.avg("cost").alias("_mu"), F.stddev_samp("cost").alias("_sd"))
    z = F.when(F.coalesce(F.col("_sd"), F.lit(0.0)) == 0, F.lit(0.0)).otherwise(
        (F.col("cost") - F.col("_mu")) / F.col("_sd")
    )
    zc = common.join(moments, [EXP, INST]).select(EXP, CFG, INST, z.alias("z"))
    per_cfg = zc.groupBy(EXP, CFG).agg(F.var_samp("z").alias("_v"), F.count(F.lit(1)).alias("_n"))
    return per_cfg.groupBy(EXP).agg(
        F.when(F.max("_n") >= 2, F.avg("_v")).alias("qvar")
    )


def best_so_far(c: DataFrame) -> DataFrame:
    """After each instance (in ``instance_id`` order), the leader among complete candidates.

    At step ``s`` the candidates are the configurations with a cell on each of
    the first ``s`` instances; ranks and rank sums are taken among them, and
    the leader has the lowest rank sum, then lowest mean cost, then lowest id.
    A step at which no configuration is complete has no leader and no row.
    This is a replay in which nobody is tested.
    """
    return race_replay(c, min_instances=None).where("alive > 0").select(EXP, "step", INST, "alive", "best_id", "mean_best")


def elite_configurations(scores: DataFrame, limit: int = 5) -> DataFrame:
    """Top configurations by rank sum (then mean cost, then id), positions 1..limit."""
    order = [F.col("rank_sum").asc(), F.col("mean_cost").asc(), F.col(CFG).asc()]
    elites = top_k(scores, [EXP], order, limit, rank_col="position")
    return elites.select(EXP, F.col("position").cast("int"), CFG, "rank_sum", "mean_cost")


def budget_usage(trials: DataFrame, budget: int = 300) -> DataFrame:
    """Trials used and left, and running wall time, after each instance step."""
    per_step = (
        trials.distinct()
        .groupBy(EXP, INST)
        .agg(
            F.count(F.lit(1)).alias("trials"),
            F.sum(elapsed_seconds("begin_ts", "end_ts")).alias("_secs"),
        )
    )
    w = Window.partitionBy(EXP).orderBy(INST).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_step.select(
        EXP,
        INST,
        "trials",
        F.sum("trials").over(w).alias("used"),
        (F.lit(budget) - F.sum("trials").over(w)).alias("remaining"),
        F.sum("_secs").over(w).alias("wall_seconds"),
    )


def holdout_results(trials: DataFrame, instances: DataFrame) -> DataFrame:
    """Held-out cost per (experiment, configuration, test instance)."""
    test = split_trials(trials, instances, "test").distinct().where(F.col("cost").isNotNull())
    return test.groupBy(EXP, CFG, "instance").agg(F.min("seed").alias("seed"), F.avg("cost").alias("cost"))


def winners(scores: DataFrame) -> DataFrame:
    """Lowest rank sum per experiment, ties by mean cost then id."""
    return scores.groupBy(EXP).agg(F.min(F.struct("rank_sum", "mean_cost", CFG)).alias("_w")).select(
        EXP, F.col(f"_w.{CFG}").alias("winner_id")
    )


def race_report(trials: DataFrame, instances: DataFrame, confidence: float = 0.95, min_instances: int = 5) -> DataFrame:
    """One summary row per experiment: test, survivors, winner, held-out mean.

    The cells and the scores feed several branches, so each is checkpointed
    once (a reliable copy in the checkpoint folder) instead of being
    recomputed from the trials by every branch.
    """
    tc = training_cells(trials, instances).checkpoint()
    # a configuration counts as tried even if all of its costs are lost
    tried = split_trials(trials, instances, "training").select(EXP, CFG).distinct().checkpoint()
    ranked = rank_cells(common_cells(tc, tried))
    scores = score_configurations(ranked).checkpoint()
    tests = friedman_test(scores, confidence, min_instances)
    alive = race_survivors(scores, tests, confidence).groupBy(EXP).agg(
        F.sum(F.col("alive").cast("int")).cast("int").alias("survivors")
    )
    k_all = tried.groupBy(EXP).agg(F.countDistinct(CFG).cast("int").alias("k_all"))
    hold = holdout_results(trials, instances).groupBy(EXP, CFG).agg(F.avg("cost").alias("holdout_mean"))
    win = winners(scores)
    report = (
        k_all.join(tests, EXP, "left")
        .join(alive, EXP, "left")
        .join(win, EXP, "left")
        .join(hold.withColumnRenamed(CFG, "winner_id"), [EXP, "winner_id"], "left")
    )
    return report.select(
        EXP,
        F.col("k_all").alias("k"),
        F.coalesce("n", F.lit(0)).cast("int").alias("n"),
        F.col("t").alias("friedman_t"),
        F.coalesce("rejected", F.lit(False)).alias("rejected"),
        F.coalesce("survivors", F.lit(0)).cast("int").alias("survivors"),
        "winner_id",
        "holdout_mean",
    )


def compare_experiments(report: DataFrame, holdout: DataFrame, baseline_id: int | None = None) -> DataFrame:
    """Winner's mean held-out cost against a baseline experiment's."""
    # One row per experiment, checkpointed so the baseline lookup below and
    # the result share one computation of the race pipeline.
    means = (
        report.select(EXP, F.col("winner_id").alias(CFG))
        .join(holdout, [EXP, CFG], "left")
        .groupBy(EXP)
        .agg(F.avg("cost").alias("mean"))
        .checkpoint()
    )
    if baseline_id is None:
        baseline_id = means.agg(F.min(EXP)).first()[0]
    row = means.where(F.col(EXP) == F.lit(baseline_id)).select("mean").first()
    base = F.lit(row[0] if row else None).cast("double")
    return means.select(
        EXP,
        "mean",
        base.alias("baseline_mean"),
        F.try_divide(base, F.col("mean")).alias("speedup"),
        (F.lit(1.0) - F.try_divide(F.col("mean"), base)).alias("saved"),
    )


def holdout_pivot(holdout: DataFrame) -> DataFrame:
    """Held-out results in wide form: one row per (experiment, test instance).

    Finalists are numbered by configuration id within their experiment; each
    gets a ``finalist_<i>`` id column and a ``cost_<i>`` column.  There are as many
    columns as the experiment with most finalists needs, two at least.
    """
    order = Window.partitionBy(EXP).orderBy(CFG)
    finalists = holdout.select(EXP, CFG).distinct().withColumn("_pos", F.row_number().over(order))
    tagged = holdout.join(finalists, [EXP, CFG])
    most = finalists.agg(F.max("_pos")).first()[0] or 0
    aggs = []
    for i in range(1, max(2, most) + 1):
        aggs.append(F.max(F.when(F.col("_pos") == i, F.col(CFG))).alias(f"finalist_{i}"))
        aggs.append(F.max(F.when(F.col("_pos") == i, F.col("cost"))).alias(f"cost_{i}"))
    return tagged.groupBy(EXP, "instance").agg(F.min("seed").alias("seed"), *aggs)


def successful(trials: DataFrame) -> DataFrame:
    """Distinct trials that succeeded and have a cost."""
    return trials.distinct().where(F.col("execution_status") & F.col("cost").isNotNull())


def relative_cost(ok: DataFrame) -> DataFrame:
    """Add ``rel`` = cost / mean successful cost of the trial's experiment."""
    mean = ok.groupBy(EXP).agg(F.avg("cost").alias("_exp_mean"))
    return ok.join(mean, EXP).withColumn("rel", F.col("cost") / F.col("_exp_mean")).drop("_exp_mean")


def instance_difficulty(trials: DataFrame, instances: DataFrame) -> DataFrame:
    """Per input set: successful trials and their mean cost relative to the experiment."""
    rel = relative_cost(successful(trials))
    per = rel.groupBy("instance").agg(F.count(F.lit(1)).alias("trials"), F.avg("rel").alias("mean_rel"))
    return per.join(instances, "instance", "left").select("instance", "split", "trials", "mean_rel")


def configuration_run_stats(trials: DataFrame) -> DataFrame:
    """Per configuration: trials, failures, lost costs, mean successful cost, busy time."""
    t = trials.distinct()
    return t.groupBy(EXP, CFG).agg(
        F.count(F.lit(1)).alias("trials"),
        F.sum(F.when(~F.col("execution_status"), 1).otherwise(0)).cast("long").alias("failed"),
        F.sum(F.when(F.col("cost").isNull(), 1).otherwise(0)).cast("long").alias("lost"),
        F.avg(F.when(F.col("execution_status"), F.col("cost"))).alias("mean_ok_cost"),
        F.sum(elapsed_seconds("begin_ts", "end_ts")).alias("busy_seconds"),
    )


def trial_quality_report(trials: DataFrame) -> DataFrame:
    """Per experiment: rows, failed, lost, duplicated rows and retried cells."""
    raw = trials.groupBy(EXP).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(~F.col("execution_status"), 1).otherwise(0)).cast("long").alias("failed"),
        F.sum(F.when(F.col("cost").isNull(), 1).otherwise(0)).cast("long").alias("lost"),
    )
    distinct = trials.distinct()
    n_distinct = distinct.groupBy(EXP).agg(F.count(F.lit(1)).alias("_d"))
    retried = (
        distinct.groupBy(EXP, CFG, INST)
        .agg(F.count(F.lit(1)).alias("_m"))
        .where(F.col("_m") >= 2)
        .groupBy(EXP)
        .agg(F.count(F.lit(1)).alias("retried_cells"))
    )
    return (
        raw.join(n_distinct, EXP)
        .join(retried, EXP, "left")
        .select(
            EXP,
            "rows",
            "failed",
            "lost",
            (F.col("rows") - F.col("_d")).alias("duplicate_rows"),
            F.coalesce("retried_cells", F.lit(0)).cast("long").alias("retried_cells"),
        )
    )


def run_time_quantiles(trials: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of successful cost per experiment."""
    ok = trials.where(F.col("execution_status") & F.col("cost").isNotNull())
    q = F.percentile_approx("cost", [0.5, 0.95], accuracy)
    return ok.groupBy(EXP).agg(q.alias("_q")).select(EXP, F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def _ranks(costs: np.ndarray) -> np.ndarray:
    """Ranks within each column; ties share the mean rank."""
    ordered = np.sort(costs, axis=0)
    places = [np.searchsorted(own, x, "left") + np.searchsorted(own, x, "right") + 1 for own, x in zip(ordered.T, costs.T)]
    return np.array(places).T / 2


def _replay(costs: np.ndarray, ids: np.ndarray, confidence: float, min_instances: int | None) -> Iterator[tuple]:
    """One row per instance (column) of an experiment; a missing cell is NaN.

    Sums are carried on.  They are only taken anew when configurations leave,
    which changes the ranks of the others.
    """

    def tally(left: np.ndarray, start: int, end: int) -> np.ndarray:
        """Rank sums, sums of squared ranks and sums of costs over some instances."""
        own = costs[left, start:end]
        ranks = _ranks(own)
        return np.array([ranks.sum(axis=1), (ranks**2).sum(axis=1), own.sum(axis=1)])

    left, known = np.arange(len(ids)), 0
    sums = np.zeros((3, len(ids)))
    for n in range(1, costs.shape[1] + 1):
        has_cell = ~np.isnan(costs[left, n - 1])
        if not has_cell.all():
            left, known, sums = left[has_cell], 0, np.zeros((3, int(has_cell.sum())))
        if not len(left):
            yield 0, 0, None, False, None, None, None, None
            continue
        sums, known = sums + tally(left, known, n), n
        k, a, b = len(left), float(sums[1].sum()), float((sums[0] ** 2).sum())
        below = a - n * k * (k + 1) ** 2 / 4
        t = (k - 1) * (b - n * n * k * (k + 1) ** 2 / 4) / below if k >= 2 and below else None
        rejected = min_instances is not None and n >= min_instances and t is not None and t > stats.chi2_ppf(confidence, k - 1)
        best = min(zip(sums[0], sums[2] / n, ids[left]))
        freedom, spread = (n - 1) * (k - 1), n * a - b
        if rejected and freedom > 0 and spread > 0:
            near = sums[0] - sums[0].min() <= stats.t_ppf(1 - (1 - confidence) / 2, freedom) * math.sqrt(2 * spread / freedom)
            if not near.all():
                left = left[near]
                sums = tally(left, 0, n)
        after = min(zip(sums[0], sums[2] / n, ids[left]))
        yield len(left), k - len(left), t, rejected, int(best[2]), float(best[1]), int(after[2]), float(after[1])


def race_replay(c: DataFrame, confidence: float = 0.95, min_instances: int | None = 5) -> DataFrame:
    """Replay racing over recorded cells: test, discard, continue with survivors.

    Instances are taken in ``instance_id`` order within each experiment.  At
    step ``s`` a configuration stays in the race only if it is still alive
    and has a cell on the ``s``-th instance.  From ``min_instances`` on, a
    rejecting Friedman test over the survivors' first ``s`` instances drops
    those whose rank sum trails the best by more than the allowed gap (as in
    :func:`race_survivors`).  One row per (experiment, step): survivors,
    discarded count, statistic, decision, leader and its mean cost, and the same for
    the leader when only the survivors are ranked.

    Each step depends on the survivors of the one before, so an experiment is replayed
    in one task.  Its cells are few: the tuner runs an experiment's trials one at a
    time, within a budget of some hundreds.  Without ``min_instances`` nobody is tested.
    """

    def replay(cells: pa.Table) -> pa.Table:
        instances, step = np.unique(cells[INST].to_numpy(), return_inverse=True)
        ids, row = np.unique(cells[CFG].to_numpy(), return_inverse=True)
        costs = np.full((len(ids), len(instances)), np.nan)
        costs[row, step] = cells["cost"].to_numpy()
        alive, discarded, t, rejected, best, mean, best_left, mean_left = zip(*_replay(costs, ids, confidence, min_instances))
        n = len(instances)
        columns = [
            pa.array([cells[EXP][0].as_py()] * n, pa.int64()), pa.array(range(1, n + 1), pa.int32()), pa.array(instances, pa.int64()),
            pa.array(alive, pa.int32()), pa.array(discarded, pa.int32()), pa.array(t, pa.float64()), pa.array(rejected, pa.bool_()),
            pa.array(best, pa.int64()), pa.array(mean, pa.float64()), pa.array(best_left, pa.int64()), pa.array(mean_left, pa.float64()),
        ]
        return pa.table(columns, names=[EXP, "step", INST, "alive", "discarded", "t", "rejected", "best_id", "mean_best", "best_left", "mean_left"])

    rows = f"{EXP} bigint, step int, {INST} bigint, alive int, discarded int, t double, rejected boolean"
    leaders = "best_id bigint, mean_best double, best_left bigint, mean_left double"
    return c.select(EXP, CFG, INST, "cost").groupBy(EXP).applyInArrow(replay, f"{rows}, {leaders}")


def compare_with_transcript(replay: DataFrame, steps: DataFrame) -> DataFrame:
    """Replayed steps beside those that the tuner printed for the same experiments.

    ``steps`` are the step rows of transcripts whose ``file`` is the experiment's id.
    Of several lines for one instance the last counts.
    """
    last = F.max_by(F.struct("alive", "best_id", "mean_best"), "line_no").alias("printed")
    printed = steps.groupBy(F.col("file").alias(EXP), F.col("step").cast("bigint").alias(INST)).agg(last)
    ours = replay.where("alive > 0").select(EXP, INST, F.struct("alive", F.col("best_left").alias("best_id"), F.col("mean_left").alias("mean_best")).alias("replayed"))
    both = printed.join(ours.join(printed.select(EXP).distinct(), EXP, "left_semi"), [EXP, INST], "full")
    agrees = (F.col("printed.alive") == F.col("replayed.alive")) & (F.col("printed.best_id") == F.col("replayed.best_id"))
    return both.select(
        EXP,
        INST,
        F.col("printed.alive").alias("printed_alive"),
        F.col("replayed.alive").alias("replayed_alive"),
        F.col("printed.best_id").cast("bigint").alias("printed_best"),
        F.col("replayed.best_id").alias("replayed_best"),
        F.col("printed.mean_best").alias("printed_mean"),
        F.col("replayed.mean_best").alias("replayed_mean"),
        F.coalesce(agrees, F.lit(False)).alias("agrees"),
    )


def elitist_survivors(scores: DataFrame, configurations: DataFrame, confidence: float = 0.95, min_instances: int = 5) -> DataFrame:
    """One elimination round in which parents of other configurations are protected.

    ``marker`` is the tuner's sign for the step: ``.`` all are elite, ``x`` too few
    instances for a test, ``-`` some are dropped, ``!`` only elites would be, ``=`` nobody.
    """
    own_child = F.col("parent_id") == F.col(CFG)
    elites = configurations.where(F.col("parent_id").isNotNull() & ~own_child).select(EXP, F.col("parent_id").alias(CFG), F.lit(True).alias("elite")).distinct()
    tests = friedman_test(scores, confidence, min_instances)
    judged = race_survivors(scores, tests, confidence).join(elites, [EXP, CFG], "left").join(tests.select(EXP, "tested"), EXP)
    elite, drops = F.coalesce("elite", F.lit(False)), ~F.col("alive")
    whole = Window.partitionBy(EXP)
    marker = (
        F.when(F.min(elite).over(whole), ".")
        .when(~F.col("tested"), "x")
        .when(F.max(drops & ~elite).over(whole), "-")
        .when(F.max(drops).over(whole), "!")
        .otherwise("=")
    )
    return judged.select(EXP, CFG, "rank_sum", elite.alias("elite"), (F.col("alive") | elite).alias("alive"), marker.alias("marker"))
