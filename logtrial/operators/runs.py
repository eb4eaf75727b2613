"""Run records: the JSON lines a job launcher appends once per run.

A record looks like::

    {"instance": "train_02", "instance_id": "2", "configuration_id": "5",
     "parameters": {"configId": "5", "seed": 11, "executorMemory": "4G"},
     "begin": "2024-01-02 02:59:50", "end": "2024-01-02 03:00:21.500000",
     "total": "31.5", "execution_status": true}

Lines are parsed with a declared schema (never inferred).  Lines that are
empty, are not one JSON object, or lack ``begin`` / ``total`` are set aside
with a reason instead of being loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtrial.functions import text as tf
from logtrial.operators.scan import fence

# Cost of a failed run, so that it ranks behind every real run time.
FAILURE_COST = 100000000.0

# Text form of every field, as written; ids and times are converted afterwards.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("instance", T.StringType()),
        T.StructField("instance_id", T.StringType()),
        T.StructField("configuration_id", T.StringType()),
        T.StructField("parameters", T.MapType(T.StringType(), T.StringType())),
        T.StructField("begin", T.StringType()),
        T.StructField("end", T.StringType()),
        T.StructField("total", T.StringType()),
        T.StructField("execution_status", T.BooleanType()),
    ]
)

RUN_COLUMNS = [
    "file",
    "instance",
    "instance_id",
    "configuration_id",
    "parameters",
    "begin_ts",
    "end_ts",
    "total_seconds",
    "execution_status",
    "run_date",
]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def integer_text(text: Column | str) -> Column:
    """Long value of decimal integer text; null for anything else."""
    t = F.trim(_c(text))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("long"))


def parse_time(text: Column | str) -> Column:
    """Timezone-free time from 'YYYY-MM-DD HH:MM:SS' with an optional fraction."""
    t = _c(text)
    return F.when(
        t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"),
        t.try_cast("timestamp_ntz"),
    )


def format_time(ts: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM:SS', plus '.ffffff' only when the fraction is not zero."""
    ts = _c(ts)
    frac = F.date_format(ts, "SSSSSS")
    return F.concat(
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss"),
        F.when(frac != "000000", F.concat(F.lit("."), frac)).otherwise(F.lit("")),
    )


def seconds_text(x: Column | str) -> Column:
    """Seconds as text in Python's float spelling for whole values ('31.0')."""
    x = _c(x)
    whole = (x == F.floor(x)) & (F.abs(x) < F.lit(1e15))
    return F.when(whole, F.format_string("%.1f", x)).otherwise(x.cast("string"))


def run_date(ts: Column | str, offset_hours: int = 3) -> Column:
    """Calendar date of a start time minus ``offset_hours``, with no zone conversion."""
    return F.to_date(_c(ts) - F.make_dt_interval(hours=F.lit(offset_hours)))


def elapsed_seconds(begin: Column | str, end: Column | str) -> Column:
    """End minus begin in fractional seconds (microsecond resolution)."""
    return F.timestamp_diff("MICROSECOND", _c(begin), _c(end)) / F.lit(1_000_000.0)


def penalized_cost(status: Column | str, seconds: Column | str) -> Column:
    """Seconds for a successful run, the failure cost for a failed one."""
    status = _c(status)
    return F.when(status, _c(seconds)).when(~status, F.lit(FAILURE_COST))


def classify_lines(run_log: DataFrame) -> DataFrame:
    """Attach the parsed record ``_r`` and ``reason`` (null for a loadable line)."""
    keys = F.json_object_keys("line")
    # Fenced so that filters on the parsed record do not re-parse the line.
    parsed = fence(run_log.select("*", F.from_json("line", RECORD_SCHEMA).alias("_r"), keys.alias("_keys")))
    # as the only element of an array, an object followed by other text is no JSON
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), "line", F.lit("]"))) == 1, F.lit(False))
    reason = (
        F.when(tf.is_blank("line"), F.lit("empty"))
        .when(F.col("_keys").isNull() | ~alone, F.lit("malformed"))
        .when(F.col("_r.begin").isNull() | F.col("_r.total").isNull(), F.lit("missing_field"))
    )
    return parsed.withColumn("reason", reason).drop("_keys")


def quarantine(run_log: DataFrame) -> DataFrame:
    """Lines that cannot be loaded, with reason empty / malformed / missing_field."""
    return classify_lines(run_log).where(F.col("reason").isNotNull()).select("file", "line", "reason")


def typed_runs(classified: DataFrame, offset_hours: int = 3) -> DataFrame:
    """Typed run table from classified lines (loadable ones only)."""
    r = classified.where(F.col("reason").isNull())
    begin_ts = parse_time("_r.begin")
    return r.select(
        "file",
        F.col("_r.instance").alias("instance"),
        integer_text("_r.instance_id").alias("instance_id"),
        integer_text("_r.configuration_id").alias("configuration_id"),
        F.col("_r.parameters").alias("parameters"),
        begin_ts.alias("begin_ts"),
        parse_time("_r.end").alias("end_ts"),
        F.col("_r.total").try_cast("double").alias("total_seconds"),
        F.col("_r.execution_status").alias("execution_status"),
        run_date(begin_ts, offset_hours).alias("run_date"),
    )


def ingest_run_log(run_log: DataFrame, offset_hours: int = 3) -> DataFrame:
    """One typed row per distinct loadable line; repeated lines load once."""
    return typed_runs(classify_lines(run_log.dropDuplicates(["file", "line"])), offset_hours)


def run_record_json(runs: DataFrame) -> Column:
    """The launcher's JSON line for a typed run row; ids and times as text."""
    rec = F.struct(
        F.col("instance").alias("instance"),
        F.col("instance_id").cast("string").alias("instance_id"),
        F.col("configuration_id").cast("string").alias("configuration_id"),
        F.col("parameters").alias("parameters"),
        format_time("begin_ts").alias("begin"),
        format_time("end_ts").alias("end"),
        seconds_text("total_seconds").alias("total"),
        F.col("execution_status").alias("execution_status"),
    )
    return F.to_json(rec, {"ignoreNullFields": "false"})


def run_metadata_rows(runs: DataFrame, execution_id: int | None = 1) -> DataFrame:
    """Rows of the run-metadata table, each with a fresh random UUID.

    ``parameters`` is the record's parameters object as JSON text.
    """
    return runs.select(
        F.expr("uuid()").alias("id"),
        F.lit(execution_id).cast("int").alias("execution_id"),
        F.col("instance_id").try_cast("int").alias("instance_id"),
        F.col("configuration_id").try_cast("int").alias("configuration_id"),
        F.to_json("parameters").alias("parameters"),
        F.col("begin_ts").alias("begin_timestamp"),
        F.col("end_ts").alias("end_timestamp"),
        F.col("total_seconds").cast("double").alias("total_time_seconds"),
        F.col("execution_status").alias("execution_status"),
    )


def normalize_parameters(params: Column | str, memory_flag: str = "executorMemory") -> Column:
    """Drop unset entries; give the memory value its 'G' suffix exactly once."""
    kept = F.map_filter(_c(params), lambda k, v: v.isNotNull() & (v != ""))
    return F.transform_values(
        kept,
        lambda k, v: F.when((k == memory_flag) & ~v.endswith("G"), F.concat(v, F.lit("G"))).otherwise(v),
    )


def input_set_throughput(input_sets: DataFrame, lines: DataFrame, runs: DataFrame) -> DataFrame:
    """How fast runs get through each input set, to plan runs on larger ones.

    One row per row of ``input_sets``, also without files or runs.  ``bytes`` counts
    one line end per line.  Failed runs are counted, but their time isn't: it is a
    penalty.  Lines and runs are counted before they are joined.
    """
    size = F.sum(F.octet_length("line").cast("bigint") + 1)
    sizes = lines.groupBy("instance").agg(F.countDistinct("source").alias("files"), F.count("*").alias("lines"), size.alias("bytes"))
    times = runs.groupBy("instance").agg(
        F.count("*").alias("runs"),
        F.count_if(~F.col("execution_status")).alias("failed"),
        F.avg(F.when(F.col("execution_status"), F.col("total_seconds"))).alias("mean_seconds"),
    )
    joined = input_sets.select("instance").join(sizes, "instance", "left").join(times, "instance", "left")
    counts = [F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("files", "lines", "bytes", "runs", "failed")]
    # a mean of zero seconds gives no rate
    return joined.select("instance", *counts, "mean_seconds").withColumn("lines_per_second", F.col("lines") / F.nullif("mean_seconds", F.lit(0.0)))
