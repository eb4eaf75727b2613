"""Log ETL jobs over a data folder holding the ``access_lines`` and related tables.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame; jobs
that write (CSV exports, the keyed store, the logs tables) write into a fresh
folder under the session's checkpoint folder and return what they wrote, read
back from storage.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtrial.functions import ip as ipf
from logtrial.functions import text as tf
from logtrial.operators import logs, words
from logtrial.operators.scan import fence
from logtrial.sources import sinks
from logtrial.sources.tables import (
    ACCESS_LINES,
    CORPUS_LINES,
    INSTANCES,
    IP_HIT_STORE,
    new_output_dir,
    read_table,
)

DESCRIPTION_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in ipf.INFO_FIELDS])
FLAT_FIELDS = ["word", "network", "version", "is_private", "broadcast", "net_address", "netmask"]
FLAT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in FLAT_FIELDS])


def access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ACCESS_LINES)


def ip_counts(spark: SparkSession, data_dir: str, instances: list[str] | None = None) -> DataFrame:
    """``(word, count)`` over the ``*.txt`` files of the chosen input sets."""
    lines = logs.select_instances(access_lines(spark, data_dir), instances)
    return logs.count_ip_hits(logs.txt_files(lines))


def with_address(lines: DataFrame) -> DataFrame:
    """Input set and first address of each line."""
    return lines.select("instance", ipf.first_ipv4("line").alias("word"))


def describe_addresses(counts: DataFrame, on_invalid: str = "null") -> DataFrame:
    """The seven description columns of each counted address (count dropped)."""
    info = ipf.strict_ip_info("word") if on_invalid == "error" else ipf.ip_info("word")
    return counts.select(info.alias("ip_info")).select("ip_info.*")


def flat_descriptions(counts: DataFrame) -> DataFrame:
    """The address and six attributes under the flat column names."""
    w = F.col("word")
    return counts.select(
        "word",
        ipf.ip_network(w).alias("network"),
        F.when(ipf.ip_is_valid(w), F.lit("4")).alias("version"),
        ipf.ip_is_private(w).alias("is_private"),
        ipf.ip_broadcast(w).alias("broadcast"),
        ipf.ip_network_address(w).alias("net_address"),
        ipf.ip_netmask(w).alias("netmask"),
    )


def run_ip_traffic(
    spark: SparkSession,
    lines: DataFrame,
    stored: DataFrame,
    out_dir: str,
    on_invalid: str = "null",
) -> dict[str, str]:
    """Count lines per first address once, then export descriptions and upsert.

    The counts are written first and both outputs read that table, so the
    lines are scanned and shuffled a single time.  The two outputs do not
    depend on each other and are submitted as concurrent Spark jobs.
    """
    counts_path = f"{out_dir}/counts"
    logs.count_ip_hits(lines).write.parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    with ThreadPoolExecutor(max_workers=2) as pool:
        csv_job = pool.submit(sinks.write_csv, describe_addresses(counts, on_invalid), f"{out_dir}/ip_dataset")
        store_job = pool.submit(sinks.write_upsert, stored, counts, ["word"], f"{out_dir}/store", True)
        csv_path, store_path = csv_job.result(), store_job.result()
    return {"counts": counts_path, "ip_dataset": csv_path, "store": store_path}


def ip_traffic_job(spark: SparkSession, data_dir: str, instances: list[str] | None = None) -> DataFrame:
    """Flagship: lines per first IPv4 address of the chosen input sets.

    Writes the description CSV and upserts the counts into a new snapshot of
    the keyed store; returns the counts.
    """
    lines = logs.txt_files(logs.select_instances(access_lines(spark, data_dir), instances))
    stored = read_table(spark, data_dir, IP_HIT_STORE)
    paths = run_ip_traffic(spark, lines, stored, new_output_dir(spark, "ip_traffic"))
    return spark.read.parquet(paths["counts"])


def ip_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address descriptions of all counted addresses, written as CSV and read back."""
    out = new_output_dir(spark, "ip_dataset")
    sinks.write_csv(describe_addresses(ip_counts(spark, data_dir)), out)
    return sinks.read_csv(spark, out, DESCRIPTION_SCHEMA)


def ip_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat-named address attributes, written as CSV and read back."""
    out = new_output_dir(spark, "ip_columns")
    sinks.write_csv(flat_descriptions(ip_counts(spark, data_dir)), out)
    return sinks.read_csv(spark, out, FLAT_SCHEMA)


def ip_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each counted address with its description struct."""
    return ip_counts(spark, data_dir).select("word", ipf.ip_info("word").alias("info"))


def ip_is_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return ip_counts(spark, data_dir).select("word", ipf.ip_is_valid("word").alias("valid"))


def ip_is_private(spark: SparkSession, data_dir: str) -> DataFrame:
    return ip_counts(spark, data_dir).select("word", ipf.ip_is_private("word").alias("is_private"))


def field3_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per distinct address-field value (third field before its tab), as ``_n``."""
    rows = logs.log_rows(access_lines(spark, data_dir))
    groups = rows.groupBy(F.col("ip").alias("value")).agg(F.count(F.lit(1)).alias("_n"))
    return logs.drop_null_groups(groups, ["value"])


def field3_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct address-field values (third field before its tab)."""
    return field3_counts(spark, data_dir).select("value")


def ip_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return field3_values(spark, data_dir).select("value", ipf.ip_version("value").alias("version"))


def address_networks(spark: SparkSession, data_dir: str, extra_networks: DataFrame | None = None) -> DataFrame:
    """Lines of each valid first address, with the most specific known network that holds it.

    Known are the networks that the logs name in their address field, and those of
    ``extra_networks`` (a column ``network``), such as a list of network owners.
    """
    named = ip_network_cidr(spark, data_dir).where(F.col("value").contains("/") & F.col("network").isNotNull()).select("network")
    known = named if extra_networks is None else named.unionByName(extra_networks.select("network"))
    hits = count_ip_hits(spark, data_dir).select(F.col("word").alias("ip"), F.col("count").alias("lines"))
    return logs.match_networks(fence(hits).where(ipf.ip_is_valid("ip")), known)


def ip_network_cidr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network attributes of address-field values of the form a.b.c.d[/p]."""
    described = ipf.with_cidr_columns(field3_values(spark, data_dir), "value")
    kept = logs.drop_null_groups(described, ["prefix"])
    return kept.select("value", "prefix", "network", "network_address", "broadcast", "netmask")


def first_ipv4(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = access_lines(spark, data_dir)
    return lines.select("source", "line_no", ipf.first_ipv4("line").alias("ip"))


def scan_text_glob(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.txt_files(access_lines(spark, data_dir)).select("line")


def scan_text_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.visible_files(read_table(spark, data_dir, CORPUS_LINES)).select("source", "line")


def scan_delimited_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.delimited_log(access_lines(spark, data_dir))


def project_log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.project_log_fields(logs.delimited_log(access_lines(spark, data_dir)))


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.count_by_key(logs.log_rows(access_lines(spark, data_dir)), "ip")


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.count_rows(access_lines(spark, data_dir))


def log_ingest(spark: SparkSession, lines: DataFrame, logs_path: str) -> str:
    """Append the ``(ip, time)`` rows of all files to the logs table in one write."""
    return sinks.write_append(logs.log_rows(lines), logs_path)


def log_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    path = log_ingest(spark, access_lines(spark, data_dir), new_output_dir(spark, "logs"))
    return spark.read.parquet(path)


def log_rollup(spark: SparkSession, logs_path: str, agg_path: str) -> str:
    """Rebuild per-address totals from the logs table, replacing the aggregate table."""
    return sinks.write_overwrite(logs.count_by_key(spark.read.parquet(logs_path), "ip"), agg_path)


def log_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_output_dir(spark, "log_rollup")
    logs_path = log_ingest(spark, access_lines(spark, data_dir), f"{out}/logs")
    return spark.read.parquet(log_rollup(spark, logs_path, f"{out}/logs_agg"))


def filter_prefix(spark: SparkSession, data_dir: str, prefix: str = "44.") -> DataFrame:
    return read_table(spark, data_dir, IP_HIT_STORE).where(F.col("word").startswith(prefix))


def prefix_count_job(spark: SparkSession, data_dir: str, prefix: str = "44.") -> DataFrame:
    """Number of stored addresses (keys, not hits) starting with ``prefix``."""
    return logs.count_rows(filter_prefix(spark, data_dir, prefix))


def filter_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, IP_HIT_STORE).dropna()


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, IP_HIT_STORE)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-count schema: word text, count as a 32-bit integer (null if out of range)."""
    store = read_table(spark, data_dir, IP_HIT_STORE)
    return store.select(F.col("word").cast("string"), F.col("count").try_cast("int").alias("count"))


def sink_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert fresh counts into the keyed store, twice; the snapshot is read back."""
    out = new_output_dir(spark, "upsert")
    stored = read_table(spark, data_dir, IP_HIT_STORE)
    fresh = spark.read.parquet(sinks.write_overwrite(ip_counts(spark, data_dir), f"{out}/counts"))
    first = sinks.write_upsert(stored, fresh, ["word"], f"{out}/snapshot-1", unique=True)
    second = sinks.write_upsert(spark.read.parquet(first), fresh, ["word"], f"{out}/snapshot-2", unique=True)
    return spark.read.parquet(second)


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the keyed store as headered CSV, twice into one folder, and read it back."""
    out = new_output_dir(spark, "store_csv")
    store = read_table(spark, data_dir, IP_HIT_STORE)
    sinks.write_csv(store, out)
    sinks.write_csv(store, out)
    return sinks.read_csv(spark, out, sinks.WORD_COUNT_SCHEMA)


def store_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.store_refresh_diff(ip_counts(spark, data_dir), read_table(spark, data_dir, IP_HIT_STORE))


def scan_instances(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    """Log lines of the named input sets; by default all training sets."""
    lines = access_lines(spark, data_dir)
    if names is not None:
        return lines.where(F.col("instance").isin(list(names)))
    training = read_table(spark, data_dir, INSTANCES).where(F.col("split") == "training").select("instance")
    return lines.join(training, "instance", "left_semi")


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.file_manifest(access_lines(spark, data_dir))


def private_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.private_traffic_share(access_lines(spark, data_dir))


def top_talkers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return logs.top_talkers(access_lines(spark, data_dir), k)


def hourly_address_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.hourly_address_traffic(access_lines(spark, data_dir))


def ip_prefix_rollup(spark: SparkSession, data_dir: str, prefix: int = 24) -> DataFrame:
    """Lines per network of valid first addresses."""
    return logs.network_traffic(access_lines(spark, data_dir), prefix)


def address_visits(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Visits of each address, separated by more than half an hour of silence."""
    return logs.address_visits(access_lines(spark, data_dir), gap_seconds)


def distinct_addresses_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.distinct_addresses_approx(access_lines(spark, data_dir))


def heavy_hitters_approx(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    return logs.heavy_hitters(access_lines(spark, data_dir), share)


def late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.late_lines(access_lines(spark, data_dir))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.duplicate_lines(access_lines(spark, data_dir))


def address_file_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.address_file_spread(access_lines(spark, data_dir))


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.visible_files(read_table(spark, data_dir, CORPUS_LINES))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.count_tokens(read_table(spark, data_dir, CORPUS_LINES))


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased word counts per file, written to a replaced table and read back."""
    path = sinks.write_overwrite(words.count_words(corpus(spark, data_dir)), new_output_dir(spark, "wordcount"))
    return spark.read.parquet(path)


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file word counts of two disjoint groups of files, concatenated.

    Files are grouped by whether their name has a '.txt' extension; counts are
    per file, so the concatenation equals the one-pass word count.
    """
    lines = corpus(spark, data_dir)
    txt = lines.where(F.col("source").endswith(".txt"))
    other = lines.where(~F.col("source").endswith(".txt"))
    return words.union_all(words.count_words(txt), words.count_words(other))


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return words.top_words(corpus(spark, data_dir), k)


def count_ip_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per first address over every file of every input set (no writes)."""
    return logs.count_ip_hits(access_lines(spark, data_dir))


def filter_has_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows that carry an IPv4-looking address."""
    lines = access_lines(spark, data_dir)
    return lines.where(ipf.first_ipv4("line").isNotNull())


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per single-space token of each text line, empty pieces kept."""
    lines = read_table(spark, data_dir, CORPUS_LINES)
    return lines.select("source", "line_no", F.posexplode(tf.raw_tokens("line")).alias("position", "token"))


def filter_empty_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of the text lines without the empty pieces."""
    return tokenize(spark, data_dir).where(F.col("token") != "")


def lowercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-empty tokens with their full Unicode lower-case form."""
    toks = filter_empty_tokens(spark, data_dir).select("token").distinct()
    return toks.select("token", tf.lowercase("token").alias("lower"))


def split_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Third delimited field of each log line and its text before the first tab."""
    fields = logs.delimited_log(access_lines(spark, data_dir))
    return fields.select(F.col("_c2").alias("field"), tf.split_item("_c2").alias("item"))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted addresses with the columns renamed and reordered as the store keeps them."""
    counts = ip_counts(spark, data_dir)
    return counts.withColumnsRenamed({"word": "ip"}).select("count", "ip")


def flatten_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The description struct of each counted address lifted to seven columns."""
    return ip_info(spark, data_dir).select("info.*")


def _address_attribute(spark: SparkSession, data_dir: str, name: str, fn) -> DataFrame:
    return ip_counts(spark, data_dir).select("word", fn("word").alias(name))


def ip_network(spark: SparkSession, data_dir: str) -> DataFrame:
    return _address_attribute(spark, data_dir, "network", ipf.ip_network)


def ip_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _address_attribute(spark, data_dir, "broadcast", ipf.ip_broadcast)


def ip_network_address(spark: SparkSession, data_dir: str) -> DataFrame:
    return _address_attribute(spark, data_dir, "network_address", ipf.ip_network_address)


def ip_netmask(spark: SparkSession, data_dir: str) -> DataFrame:
    return _address_attribute(spark, data_dir, "netmask", ipf.ip_netmask)


def ip_network_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network attributes of every distinct address-field value, IPv4 or IPv6, CIDR or bare."""
    values = field3_values(spark, data_dir)
    return values.select("value", ipf.any_network("value").alias("n")).select("value", "n.*")
