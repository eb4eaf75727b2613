"""Racing statistics on small worked matrices and against brute force."""

import itertools
import math
import random

import pytest
from logtrial.operators import race

SCHEMA = "experiment_id long, configuration_id long, instance_id long, cost double"


def cell_frame(spark, matrices):
    """matrices: {experiment: [tuple of costs per instance]} -> cells."""
    rows = []
    for exp, per_instance in matrices.items():
        for inst, costs in enumerate(per_instance, start=1):
            for cfg, cost in enumerate(costs, start=1):
                if cost is not None:
                    rows.append((exp, cfg, inst, float(cost)))
    return spark.createDataFrame(rows, SCHEMA)


def analyse(spark, matrices, min_instances=5):
    c = race.common_cells(cell_frame(spark, matrices))
    scores = race.score_configurations(race.rank_cells(c))
    tests = race.friedman_test(scores, 0.95, min_instances)
    return c, scores, tests


def by_exp(df, col):
    return {r.experiment_id: r[col] for r in df.collect()}


def test_two_configurations_split_three_two(spark):
    m = {1: [(1, 2)] * 3 + [(2, 1)] * 2}
    c, scores, tests = analyse(spark, m)
    assert sorted(r.rank_sum for r in scores.collect()) == [7.0, 8.0]
    assert by_exp(tests, "t") == pytest.approx({1: 0.2})
    conc = race.rank_concordance(tests).collect()[0]
    assert conc.w == pytest.approx(0.04) and conc.rho == pytest.approx(-0.2)
    assert by_exp(race.instance_variance(c), "qvar") == pytest.approx({1: 0.6})
    alive = race.race_survivors(scores, tests).collect()
    assert all(r.alive for r in alive)


def test_three_configurations_third_dropped(spark):
    m = {2: [(1, 2, 3)] * 3 + [(2, 1, 3), (1, 1, 3)]}
    c, scores, tests = analyse(spark, m)
    assert sorted(r.rank_sum for r in scores.collect()) == [6.5, 8.5, 15.0]
    t = tests.collect()[0]
    assert t.t == pytest.approx(8.315789, abs=1e-6) and t.rejected
    conc = race.rank_concordance(tests).collect()[0]
    assert conc.w == pytest.approx(0.831579, abs=1e-6) and conc.rho == pytest.approx(0.789474, abs=1e-6)
    assert by_exp(race.instance_variance(c), "qvar")[2] == pytest.approx(0.135727, abs=1e-6)
    alive = {r.configuration_id: r.alive for r in race.race_survivors(scores, tests).collect()}
    assert alive == {1: True, 2: True, 3: False}
    elites = scores.where("configuration_id = 3")
    assert all(r.alive for r in race.race_survivors(scores, tests, protected=elites).collect())


def test_all_tied_and_single_instance(spark):
    m = {3: [(5, 5, 5)] * 6, 4: [(1, 2, 3)]}
    c, scores, tests = analyse(spark, m)
    t = {r.experiment_id: r for r in tests.collect()}
    assert t[3].t is None and not t[3].rejected
    assert all(r.alive for r in race.race_survivors(scores, tests).collect() if r.experiment_id == 3)
    conc = {r.experiment_id: r for r in race.rank_concordance(tests).collect()}
    assert conc[4].w is None and conc[4].rho is None
    assert by_exp(race.instance_variance(c), "qvar")[4] is None


def test_ragged_uses_common_instances_only(spark):
    m = {5: [(1, 2, 3), (3, 2, 1), (1, None, 2)]}
    c, scores, tests = analyse(spark, m)
    assert {r.configuration_id: r.n_instances for r in scores.collect()} == {1: 2, 2: 2, 3: 2}


def test_rank_sum_winner_need_not_have_lowest_mean(spark):
    m = {6: [(1, 2), (1, 2), (100, 2)]}
    _, scores, _ = analyse(spark, m)
    win = race.winners(scores).collect()[0]
    assert win.winner_id == 1
    means = {r.configuration_id: r.mean_cost for r in scores.collect()}
    assert means[1] > means[2]


def test_ranks_sum_to_triangular_number(spark):
    rnd = random.Random(1)
    m = {e: [tuple(rnd.choice([1, 2, 3, 4]) for _ in range(rnd.randint(2, 6))) for _ in range(4)] for e in range(5)}
    ranked = race.rank_cells(cell_frame(spark, m)).collect()
    sums = {}
    for r in ranked:
        sums.setdefault((r.experiment_id, r.instance_id), []).append(r.rank)
    for ranks in sums.values():
        k = len(ranks)
        assert sum(ranks) == pytest.approx(k * (k + 1) / 2)


def brute_best_so_far(matrix):
    """matrix: {cfg: {step: cost}} with steps 1..n -> [(step, alive, best, mean)]."""
    steps = sorted({s for v in matrix.values() for s in v})
    out = []
    for s in steps:
        alive = [c for c, v in matrix.items() if all(i in v for i in steps[: steps.index(s) + 1])]
        if not alive:
            continue
        rs = {c: 0.0 for c in alive}
        for i in steps[: steps.index(s) + 1]:
            for c in alive:
                x = matrix[c][i]
                rs[c] += 1 + sum(matrix[o][i] < x for o in alive) + 0.5 * sum(matrix[o][i] == x for o in alive if o != c)
        mean = {c: sum(matrix[c][i] for i in steps[: steps.index(s) + 1]) / (steps.index(s) + 1) for c in alive}
        best = min(alive, key=lambda c: (rs[c], mean[c], c))
        out.append((s, len(alive), best, mean[best]))
    return out


def test_best_so_far_matches_brute_force(spark):
    rnd = random.Random(5)
    rows, expect = [], {}
    for e in range(6):
        k, n = rnd.randint(2, 6), rnd.randint(1, 8)
        matrix = {}
        for c in range(1, k + 1):
            stop = rnd.randint(1, n)
            matrix[c] = {i: float(rnd.choice([1, 2, 3, 5, 8])) for i in range(1, n + 1) if i <= stop or rnd.random() < 0.2}
        matrix[1] = {i: float(rnd.choice([1, 2, 3])) for i in range(1, n + 1)}
        for c, v in matrix.items():
            rows += [(e, c, i, x) for i, x in v.items()]
        expect[e] = brute_best_so_far(matrix)
    got = race.best_so_far(spark.createDataFrame(rows, SCHEMA)).collect()
    for e, want in expect.items():
        mine = sorted((r.step, r.alive, r.best_id, r.mean_best) for r in got if r.experiment_id == e)
        assert [(s, a, b) for s, a, b, _ in mine] == [(s, a, b) for s, a, b, _ in want]
        for (_, _, _, m1), (_, _, _, m2) in zip(mine, want):
            assert (m1 is None and m2 is None) or math.isclose(m1, m2)


def test_race_replay_drops_clear_losers(spark):
    # Configurations 1 and 2 trade places; 3 is always last.  At step 5 the
    # rank sums are 7, 8, 15: T = 7.6 > 5.99, and the allowed gap is 3.99.
    m = {7: [(1, 2, 9), (2, 1, 9)] * 4}
    out = race.race_replay(cell_frame(spark, m)).orderBy("step").collect()
    assert [r.alive for r in out] == [3, 3, 3, 3, 2, 2, 2, 2]
    assert out[4].rejected and out[4].discarded == 1 and out[4].t == pytest.approx(7.6)
    assert not any(r.rejected for r in out[:4])


def test_permutation_invariance_of_scores(spark):
    m = {8: [tuple(p) for p in itertools.permutations([1, 2, 3])]}
    _, scores, tests = analyse(spark, m)
    assert {r.rank_sum for r in scores.collect()} == {12.0}
    assert by_exp(tests, "t")[8] == pytest.approx(0.0)


def test_pivot_keeps_every_finalist(spark):
    held = spark.createDataFrame([(1, c, "t1", 5, float(c)) for c in (4, 7, 9)], "experiment_id long, configuration_id long, instance string, seed long, cost double")
    row = race.holdout_pivot(held).first()
    assert (row.finalist_1, row.finalist_2, row.finalist_3, row.cost_3) == (4, 7, 9, 9.0)


def test_leader_among_those_left_and_printed_steps(spark):
    # Configuration 3 is dropped at step 5; before that, 2 leads by beating it more often than 1 does.
    rows = [(9, c, i, float(cost)) for i, costs in enumerate([(1, 2, 9), (2, 1, 9)] * 2 + [(1, 1, 9), (3, 2, 1)], start=1) for c, cost in enumerate(costs, start=1)]
    replay = race.race_replay(spark.createDataFrame(rows, SCHEMA))
    steps = {r.step: r for r in replay.collect()}
    assert [steps[s].alive for s in range(1, 7)] == [3, 3, 3, 3, 2, 2]
    assert steps[5].best_left == 1 and steps[5].mean_left == pytest.approx(7 / 5)
    printed = spark.createDataFrame(
        [(9, 4, 1, 3, 2, 8.0), (9, 5, 1, 3, 1, 1.0), (9, 6, 5, 2, 2, 1.4), (9, 9, 8, 2, 1, 1.0), (10, 1, 1, 4, 4, 4.0)],
        "file long, line_no long, step int, alive int, best_id int, mean_best double",
    )
    rows = {(r.experiment_id, r.instance_id): tuple(r)[2:] for r in race.compare_with_transcript(replay, printed).collect()}
    assert rows[9, 1] == (3, 3, 1, 1, 1.0, 1.0, True)  # the last of two lines counts
    assert rows[9, 5][:4] == (2, 2, 2, 1) and not rows[9, 5][-1]
    assert rows[9, 8] == (2, None, 1, None, 1.0, None, False) and rows[10, 1] == (4, None, 4, None, 4.0, None, False)
    assert set(rows) == {(9, i) for i in (1, 2, 3, 4, 5, 6, 8)} | {(10, 1)}


def test_elites_stay_and_markers_tell_why(spark):
    clear = [(1, 2, 9), (2, 1, 9)] * 4
    m = {1: clear, 2: clear, 3: [(1, 2)] * 3, 4: [(1, 2), (2, 1)] * 3, 5: clear}
    scores = race.score_configurations(race.rank_cells(cell_frame(spark, m)))
    parents = spark.createDataFrame([(1, 8, 1), (2, 8, 3), (2, 8, 3), (3, 1, 1), (5, 7, 1), (5, 8, 2), (5, 9, 3)], "experiment_id long, configuration_id long, parent_id long")
    found = {}
    for r in race.elitist_survivors(scores, parents).collect():
        found.setdefault((r.experiment_id, r.marker), set()).add((r.configuration_id, r.elite, r.alive))
    assert found == {
        (1, "-"): {(1, True, True), (2, False, True), (3, False, False)},
        (2, "!"): {(1, False, True), (2, False, True), (3, True, True)},
        (3, "x"): {(1, False, True), (2, False, True)},  # naming itself makes no elite
        (4, "="): {(1, False, True), (2, False, True)},
        (5, "."): {(1, True, True), (2, True, True), (3, True, True)},
    }
