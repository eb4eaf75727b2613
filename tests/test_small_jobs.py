"""Hand-worked cases for jobs that only reshape or combine rows.  The tables are made up."""

import re

import pytest

from logtrial.operators import runs
from logtrial.plans import log_jobs, race_jobs


@pytest.fixture
def folder(spark, tmp_path):
    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return save


def test_counted_addresses_with_other_columns(spark, folder):
    lines = [("s", "a.txt", i, line) for i, line in enumerate(["1.1.1.1 x", "y 1.1.1.1", "2.2.2.2", "none"])]
    d = folder("access_lines", lines, "instance string, source string, line_no long, line string")
    found = log_jobs.project_columns(spark, d)
    assert found.columns == ["count", "ip"] and sorted(map(tuple, found.collect())) == [(1, "2.2.2.2"), (2, "1.1.1.1")]


def test_word_counts_of_two_groups_of_files(spark, folder):
    d = folder("corpus_lines", [("a.txt", 1, "The the"), ("b", 1, "the"), ("b", 2, ""), ("_c", 1, "the")], "source string, line_no long, line string")
    assert sorted(map(tuple, log_jobs.union_all(spark, d).select("source", "word", "count").collect())) == [("a.txt", "the", 2), ("b", "the", 1)]
    assert [(r.word, r["count"]) for r in log_jobs.top_words(spark, d).collect()] == [("the", 3)]


def test_instances_need_a_cost_of_every_tried_configuration(spark, folder):
    # configuration 3 was tried, but all of its costs are lost: no instance was completed by all
    rows = [(1, c, 1, "i", 5, None if c == 3 else float(c), c != 3) for c in (1, 2, 3)]
    d = folder("trials", rows, "experiment_id long, configuration_id long, instance_id long, instance string, seed long, cost double, execution_status boolean")
    folder("instances", [("i", "training")], "instance string, split string")
    report = race_jobs.race_report(spark, d).first()
    assert (report.k, report.n, report.winner_id, report.survivors) == (3, 0, None, 0)


def test_throughput_leaves_out_failed_runs_and_unlisted_sets(spark):
    sets = spark.createDataFrame([("a", "training"), ("b", "training"), ("c", "testing")], "instance string, split string")
    lines = spark.createDataFrame([("a", "1.txt", "é"), ("a", "1.txt", "é"), ("a", "2.txt", ""), ("b", "1.txt", "x")], "instance string, source string, line string")
    done = [("a", True, 1.0), ("a", True, 2.0), ("a", False, 1e8), ("b", True, 0.0), ("z", True, 5.0), (None, True, 5.0)]
    done = spark.createDataFrame(done, "instance string, execution_status boolean, total_seconds double")
    found = {r.instance: tuple(r)[1:] for r in runs.input_set_throughput(sets, lines, done).collect()}
    assert found == {"a": (2, 3, 7, 3, 1, 1.5, 2.0), "b": (1, 1, 2, 1, 0, 0.0, None), "c": (0, 0, 0, 0, 0, None, None)}
