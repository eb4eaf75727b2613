"""Ancestry of configurations on made-up chains, trees and circles."""

import random

from logtrial.operators.ancestry import configuration_ancestry

SCHEMA = "experiment_id bigint, configuration_id bigint, parent_id bigint"


def plain(rows):
    parent = {(e, c): p for e, c, p in rows}
    out = {}
    for e, c in parent:
        path = [c]
        while (e, parent[e, path[0]]) in parent and len(path) <= len(parent):
            path.insert(0, parent[e, path[0]])
        out[e, c] = (None, None, None) if len(path) > len(parent) else (path[0], len(path) - 1, path)
    return out


def test_chains_trees_and_circles(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    rng = random.Random(1)
    rows = [(1, i, i - 1 if i else None) for i in range(70)]  # one long chain
    rows += [(2, i, rng.choice([None, 999, *range(i)])) for i in range(60)]  # trees, some parents unrecorded
    rows += [(3, 1, 2), (3, 2, 3), (3, 3, 1), (3, 4, 3), (3, 5, 5), (3, 6, None), (3, 7, 6)]  # circles and a tail
    found = configuration_ancestry(spark.createDataFrame([*rows, *rows[:9]], SCHEMA))
    assert {(r[0], r[1]): tuple(r)[2:] for r in found.collect()} == plain(rows)
    assert found.count() == len(rows)
    assert configuration_ancestry(spark.createDataFrame([], SCHEMA)).collect() == []
