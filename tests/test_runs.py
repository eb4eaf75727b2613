"""Run-record parsing, quarantine, JSON encoding and settings maps."""

import datetime as dt
import json

from pyspark.sql import functions as F

from logtrial.operators import runs

# Made-up run records for the test.
GOOD = (
    '{"instance": "training_2", "instance_id": "2", "configuration_id": "5", "parameters": {"instanceId": "2", '
    '"instance": "training_2", "configId": "5", "seed": 11, "executorMemory": "4G"}, "begin": "2024-01-02 02:59:50", '
    '"end": "2024-01-02 03:00:21.500000", "total": "31.5", "execution_status": true}'
)
FAILED = (
    '{"instance": "t", "instance_id": null, "configuration_id": "x", "parameters": {}, "begin": "2024-01-02 10:00:00", '
    '"total": 100000000, "execution_status": false, "host": "n1"}'
)
LINES = [
    ("runs/run-metadata-2024-01-01.txt", GOOD),
    ("runs/run-metadata-2024-01-01.txt", GOOD),
    ("runs/run-metadata-2024-01-02.txt", FAILED),
    ("runs/run-metadata-2024-01-02.txt", ""),
    ("runs/run-metadata-2024-01-02.txt", "   "),
    ("runs/run-metadata-2024-01-02.txt", GOOD[:60]),
    ("runs/run-metadata-2024-01-02.txt", '{"instance": "t", "total": "3"}'),
    ("runs/run-metadata-2024-01-02.txt", "[1, 2]"),
]


def log(spark):
    return spark.createDataFrame(LINES, "file string, line string")


def test_ingest_typed_rows(spark):
    rows = {r.instance: r for r in runs.ingest_run_log(log(spark)).collect()}
    assert set(rows) == {"training_2", "t"}
    g = rows["training_2"]
    assert (g.instance_id, g.configuration_id, g.total_seconds, g.execution_status) == (2, 5, 31.5, True)
    assert g.begin_ts == dt.datetime(2024, 1, 2, 2, 59, 50) and g.end_ts == dt.datetime(2024, 1, 2, 3, 0, 21, 500000)
    assert g.run_date == dt.date(2024, 1, 1)
    assert g.parameters["seed"] == "11" and g.parameters["executorMemory"] == "4G"
    f = rows["t"]
    assert f.instance_id is None and f.configuration_id is None and f.end_ts is None
    assert f.total_seconds == 100000000.0 and f.execution_status is False


def test_quarantine_reasons(spark):
    got = sorted((r.line[:10], r.reason) for r in runs.quarantine(log(spark)).collect())
    assert [reason for _, reason in got].count("empty") == 2
    assert [reason for _, reason in got].count("malformed") == 2
    assert [reason for _, reason in got].count("missing_field") == 1


def test_penalized_cost_and_elapsed(spark):
    df = spark.createDataFrame(
        [(True, 3.5), (False, 3.5), (None, 3.5)], "s boolean, x double"
    ).select(runs.penalized_cost("s", "x").alias("c"))
    assert [r.c for r in df.collect()] == [3.5, 100000000.0, None]
    t = spark.createDataFrame(
        [(dt.datetime(2024, 1, 2, 2, 59, 50), dt.datetime(2024, 1, 2, 3, 0, 21, 500000))], "b timestamp_ntz, e timestamp_ntz"
    )
    assert t.select(runs.elapsed_seconds("b", "e")).first()[0] == 31.5


def test_json_round_trip(spark):
    typed = runs.ingest_run_log(log(spark))
    encoded = typed.select("*", runs.run_record_json(typed).alias("json")).collect()
    for r in encoded:
        obj = json.loads(r.json)
        assert set(obj) == {"instance", "instance_id", "configuration_id", "parameters", "begin", "end", "total", "execution_status"}
        assert obj["instance"] == r.instance
        assert (obj["instance_id"] is None) == (r.instance_id is None)
        assert float(obj["total"]) == r.total_seconds
        assert obj["execution_status"] == r.execution_status
        assert dt.datetime.fromisoformat(obj["begin"]) == r.begin_ts
        if r.instance == "training_2":
            assert obj["end"] == "2024-01-02 03:00:21.500000" and obj["begin"] == "2024-01-02 02:59:50"


def test_normalize_parameters(spark):
    df = spark.createDataFrame([({"executorMemory": "4", "a": "", "b": None, "c": "1"},), ({"executorMemory": "4G"},)],
                               "p map<string,string>")
    got = [r[0] for r in df.select(runs.normalize_parameters("p")).collect()]
    assert got == [{"executorMemory": "4G", "c": "1"}, {"executorMemory": "4G"}]


def test_run_date_offset(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 2, 59, 50),), (dt.datetime(2024, 1, 2, 3, 0),)], "b timestamp_ntz")
    assert [r[0] for r in df.select(runs.run_date("b")).collect()] == [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    assert [r[0] for r in df.select(runs.run_date("b", 0)).collect()] == [dt.date(2024, 1, 2)] * 2


def test_run_metadata_ids_are_v4_uuids(spark):
    md = runs.run_metadata_rows(runs.ingest_run_log(log(spark)))
    ids = [r.id for r in md.collect()]
    assert len(set(ids)) == len(ids)
    assert md.where(~F.col("id").rlike("^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")).count() == 0


def test_text_after_an_object_is_malformed(spark):
    # made-up run records: one alone, one followed by text, two on a line
    record = '{"begin": "2024-11-06 10:00:00", "total": "3.5"}'
    log = spark.createDataFrame([("f", record), ("f", record + " x"), ("f", record + record), ("f", f"{record},{record}")], "file string, line string")
    assert [r.reason for r in runs.quarantine(log).collect()] == ["malformed"] * 3
    assert runs.ingest_run_log(log).count() == 1
