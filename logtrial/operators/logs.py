"""Operators over log lines: address extraction, counts and per-file checks.

Inputs are DataFrames of lines with at least ``line`` and usually ``instance``
(input set), ``source`` (file base name) and ``line_no`` (1-based position).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtrial.functions import ip as ipf
from logtrial.functions import text as tf
from logtrial.operators.scan import fence, running_aggregate, top_k


def visible_files(lines: DataFrame) -> DataFrame:
    """Rows of files a directory reader would see: names not starting '_' or '.'."""
    s = F.col("source")
    return lines.where(~(s.startswith("_") | s.startswith(".")))


def txt_files(lines: DataFrame) -> DataFrame:
    """Rows of visible ``*.txt`` files, as a ``*.txt`` glob over a folder reads them."""
    return visible_files(lines).where(F.col("source").endswith(".txt"))


def select_instances(lines: DataFrame, names: list[str] | None) -> DataFrame:
    """Rows of the named input sets (all rows when ``names`` is None)."""
    if names is None:
        return lines
    return lines.where(F.col("instance").isin(list(names)))


def with_first_ip(lines: DataFrame, name: str = "ip") -> DataFrame:
    """Add the first IPv4-looking text of each line (null when there is none)."""
    return lines.withColumn(name, ipf.first_ipv4("line"))


def drop_null_groups(grouped: DataFrame, keys: list[str]) -> DataFrame:
    """Drop the groups whose key has a null, after the aggregation.

    Written without :func:`fence`, the ``IS NOT NULL`` test would be pushed
    below the aggregate and through the projection computing the key,
    re-running the key's regex or parser for every input line.
    """
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return fence(grouped).where(present)


def drop_unaddressed(counts: DataFrame) -> DataFrame:
    """Drop the null-address group from ``(word, count)`` rows."""
    return drop_null_groups(counts, ["word"])


def count_ip_hits(lines: DataFrame) -> DataFrame:
    """Lines per first address: ``(word, count)``; lines with no address drop out.

    The grouping key is computed before the shuffle and partial counts are
    combined map-side, so a hot address costs one row per map task.
    """
    word = ipf.first_ipv4("line")
    counts = lines.select(word.alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return drop_unaddressed(counts)


def delimited_log(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Headerless space-delimited read of non-blank lines: ``_c0`` .. ``_c4``.

    The fields pass through :func:`fence`, so later filters on them run on
    the parsed rows and the field parser runs once per line.
    """
    keep = keep or []
    nonblank = lines.where(~tf.is_blank("line"))
    parsed = nonblank.select(*keep, tf.delimited_fields("line").alias("_f"))
    return fence(parsed.select(*keep, *[F.col(f"_f.{c}").alias(c) for c in tf.DELIMITED_FIELDS]))


def project_log_fields(fields: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``ip`` = third field before its tab, ``time`` = fifth field."""
    keep = keep or []
    return fields.select(*keep, tf.split_item("_c2").alias("ip"), F.col("_c4").alias("time"))


def log_rows(lines: DataFrame) -> DataFrame:
    """The ``(ip, time)`` rows that the log loader appends for a set of lines."""
    return project_log_fields(delimited_log(lines))


def count_by_key(rows: DataFrame, key: str = "ip") -> DataFrame:
    """``count(key)`` per key value; the null group is kept and counts 0."""
    return rows.groupBy(key).agg(F.count(key).alias("count"))


def count_rows(df: DataFrame) -> DataFrame:
    """One-row global row count ``n``."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def timed_fields(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Delimited fields plus the log time written in fields four and five."""
    fields = delimited_log(lines, keep)
    return fields.select(*keep, "_c2", tf.log_time("_c3", "_c4").alias("time"))


def hourly_address_traffic(lines: DataFrame) -> DataFrame:
    """Lines per valid address and written hour: ``(ip, hour, lines)``."""
    rows = timed_fields(lines, [])
    ip = tf.split_item("_c2")
    keyed = rows.select(
        F.when(ipf.ip_is_valid(ip), ip).alias("ip"),
        F.date_trunc("hour", "time").cast("timestamp_ntz").alias("hour"),
    )
    counts = keyed.groupBy("ip", "hour").agg(F.count(F.lit(1)).alias("lines"))
    return drop_null_groups(counts, ["ip", "hour"])


def network_traffic(lines: DataFrame, prefix: int = 24) -> DataFrame:
    """Lines and distinct first addresses of each network of ``prefix`` bits.

    Lines are counted by address first, so the second count has one row for
    each address.  Lines whose first address is malformed are left out.
    """
    size = 1 << (32 - prefix)
    hits = fence(count_ip_hits(lines)).where(ipf.ip_is_valid("word"))
    lowest = ipf.ipv4_to_long("word")
    lowest = lowest - F.pmod(lowest, F.lit(size))
    counts = hits.groupBy(lowest.alias("_lowest")).agg(F.sum("count").alias("lines"), F.count(F.lit(1)).alias("addresses"))
    return counts.select(F.concat(ipf.long_to_ipv4(F.col("_lowest")), F.lit(f"/{prefix}")).alias("network"), "lines", "addresses")


def match_networks(hits: DataFrame, networks: DataFrame) -> DataFrame:
    """The most specific network that holds each address: rows (ip, network, lines).

    ``hits`` has one row for each valid address with its lines, ``networks`` a column
    ``network`` such as '10.1.0.0/16', in any order and nested as they may be.  An
    address is looked up once for each prefix length that occurs, at most 33 times,
    by its bits up to that length.  An address outside of all networks has a null.
    """
    known = networks.select(
        ipf.ipv4_to_long(F.split_part("network", F.lit("/"), F.lit(1))).alias("_low"),
        F.split_part("network", F.lit("/"), F.lit(2)).cast("int").alias("_length"),
    ).distinct()
    lengths = [row[0] for row in known.select("_length").distinct().collect()]
    if not lengths:
        return hits.select("ip", F.lit(None).cast("string").alias("network"), "lines")
    tried = hits.select("ip", "lines", ipf.ipv4_to_long("ip").alias("_value"), F.explode(F.array(*map(F.lit, lengths))).alias("_length"))
    probes = tried.select("ip", "lines", "_length", F.expr("_value - pmod(_value, shiftleft(1L, 32 - _length))").alias("_low"))
    found = probes.join(known.withColumn("_known", F.lit(True)), ["_length", "_low"], "left")
    best = F.max(F.when(F.col("_known"), F.struct("_length", "_low"))).alias("_best")
    name = F.concat(ipf.long_to_ipv4(F.col("_best._low")), F.lit("/"), F.col("_best._length").cast("string"))
    matched = found.groupBy("ip").agg(F.max("lines").alias("lines"), best)
    return matched.select("ip", F.when(F.col("_best").isNotNull(), name).alias("network"), "lines")


def address_visits(lines: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Each address's lines in visits: runs of written times at most ``gap_seconds`` apart.

    Lines are counted by address and second before they are put in order, so
    even the busiest address has no more rows than there are seconds.
    """
    ip = tf.split_item("_c2")
    keyed = timed_fields(lines, []).select(F.when(ipf.ip_is_valid(ip), ip).alias("ip"), F.col("time").cast("timestamp_ntz").alias("time"))
    counts = drop_null_groups(keyed.groupBy("ip", "time").agg(F.count(F.lit(1)).alias("n")), ["ip", "time"])
    order = Window.partitionBy("ip").orderBy("time")
    silence = F.timestamp_diff("SECOND", F.lag("time").over(order), F.col("time"))
    opened = counts.withColumn("_new", F.coalesce((silence > gap_seconds).cast("int"), F.lit(1)))
    visits = opened.withColumn("_visit", F.sum("_new").over(order)).groupBy("ip", "_visit")
    return visits.agg(F.min("time").alias("visit_start"), F.max("time").alias("visit_end"), F.sum("n").alias("lines")).drop("_visit")


def timed_lines(lines: DataFrame) -> DataFrame:
    """Each numbered line's written time, also in microseconds as ``t_us``; null if it has none.

    Rows sharing (file, line number) are copies, so duplicates are dropped after
    the projection, shuffling three small columns instead of lines.  Lines
    without a valid time stay in: filtering them here would copy the field
    parser into a pushed-down filter.
    """
    timed = timed_fields(lines, ["source", "line_no"]).select("source", "line_no", "time").dropDuplicates(["source", "line_no"])
    return timed.select("source", "line_no", "time", tf.ntz_micros("time").alias("t_us"))


def late_among(timed: DataFrame, bucket_lines: int = 1 << 20) -> DataFrame:
    """The rows of a written table of timed lines that are earlier than one before them.

    The running maximum is computed per (file, block of line numbers) and then
    across blocks, so one very large file is still spread over many tasks.  A
    column ``high_us`` gives the greatest time on lines that came before the table's.
    """
    prior = running_aggregate(timed, ["source"], "line_no", "t_us", "max", inclusive=False, bucket_size=bucket_lines, out="prior_us")
    if "high_us" in timed.columns:
        prior = prior.withColumn("prior_us", F.greatest("prior_us", "high_us"))
    lag = ((F.col("prior_us") - F.col("t_us")) / F.lit(1_000_000)).cast("long")
    return prior.where(F.col("t_us") < F.col("prior_us")).select("source", "line_no", "time", lag.alias("lag_seconds"))


def late_lines(lines: DataFrame, bucket_lines: int = 1 << 20) -> DataFrame:
    """Lines written with a time earlier than some earlier line of the same file.

    ``lag_seconds`` is the greatest earlier time minus the line's time.  Both
    branches of the running maximum read the timed lines, so these are
    checkpointed and each line is parsed once.
    """
    return late_among(timed_lines(lines).checkpoint(), bucket_lines)


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Per file: all rows, rows shipped twice, and lines re-sent on the next line.

    Rows that share (file, line number) are copies of one line, so the line
    itself never needs to be shuffled: each line number is reduced to a
    SHA-256 digest of its text.  Each digest is handed to its own line number and
    to the next one, where the two are compared, so the table is read once.
    Empty lines never count as re-sent.
    """
    keyed = lines.groupBy("source", "line_no").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first(F.sha2("line", 256)).alias("_digest"),
        F.first(F.col("line") == "").alias("_empty"),
    )
    digest = F.when(~F.col("_empty"), F.col("_digest"))
    none = F.lit(None).cast("string")
    own = F.struct("line_no", "_copies", digest.alias("_this"), none.alias("_before"))
    following = F.struct((F.col("line_no") + 1).alias("line_no"), F.lit(0).cast("long").alias("_copies"), none.alias("_this"), digest.alias("_before"))
    met = (
        keyed.select("source", F.inline(F.array(own, following)))
        .groupBy("source", "line_no")
        .agg(F.sum("_copies").alias("_copies"), F.max("_this").alias("_this"), F.max("_before").alias("_before"))
        .where("_copies > 0")
    )
    return met.groupBy("source").agg(
        F.sum("_copies").alias("rows"),
        F.sum(F.col("_copies") - 1).alias("repeated_rows"),
        F.count_if(F.col("_this") == F.col("_before")).alias("resent"),
    )


def file_manifest(lines: DataFrame) -> DataFrame:
    """Files of each input set with their line counts (unordered)."""
    return lines.groupBy("instance", "source").agg(
        F.count(F.lit(1)).alias("lines"),
        F.col("source").endswith(".txt").alias("has_txt"),
    )


def private_traffic_share(lines: DataFrame) -> DataFrame:
    """Per input set, lines by first-address class: private, public, invalid, none.

    The address and its number are computed in separate projections so each
    line runs the regex and the octet parse once.
    """
    ip = lines.select("instance", ipf.first_ipv4("line").alias("ip"))
    num = ip.select("instance", "ip", ipf.ipv4_to_long("ip").alias("n"))
    cls = (
        F.when(F.col("ip").isNull(), F.lit("none"))
        .when(F.col("n").isNull(), F.lit("invalid"))
        .when(ipf.in_private_ranges(F.col("n")), F.lit("private"))
        .otherwise(F.lit("public"))
    )
    tagged = num.select("instance", cls.alias("cls"))

    def n(name: str):
        return F.count(F.when(F.col("cls") == name, 1)).alias(name)

    return tagged.groupBy("instance").agg(n("private"), n("public"), n("invalid"), n("none"))


def top_talkers(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` addresses with most lines per input set, ranked 1..k."""
    hits = drop_unaddressed(
        with_first_ip(lines.select("instance", "line"), "word")
        .groupBy("instance", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    ranked = top_k(hits, ["instance"], [F.col("count").desc(), F.col("word").asc()], k)
    return ranked.select("instance", "rank", "word", "count")


def address_file_spread(lines: DataFrame) -> DataFrame:
    """Per address: lines, distinct files and input sets, first and last written time.

    Lines are first reduced to one row per (address, file, input set), with
    map-side combining, so the distinct counts run on that much smaller table.
    """
    parsed = lines.select(
        "source",
        "instance",
        ipf.first_ipv4("line").alias("word"),
        tf.is_blank("line").alias("_blank"),
        tf.delimited_fields("line").alias("_f"),
    )
    timed = parsed.select(
        "word",
        "source",
        "instance",
        F.when(~F.col("_blank"), tf.log_time("_f._c3", "_f._c4")).alias("time"),
    )
    per_file = drop_null_groups(
        timed.groupBy("word", "source", "instance").agg(
            F.count(F.lit(1)).alias("_n"), F.min("time").alias("_lo"), F.max("time").alias("_hi")
        ),
        ["word"],
    )
    return per_file.groupBy("word").agg(
        F.sum("_n").alias("lines"),
        F.countDistinct("source").alias("files"),
        F.countDistinct("instance").alias("input_sets"),
        F.min("_lo").alias("first_seen"),
        F.max("_hi").alias("last_seen"),
    )


def distinct_addresses_approx(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct first addresses per input set."""
    return (
        with_first_ip(lines.select("instance", "line"), "word")
        .groupBy("instance")
        .agg(F.approx_count_distinct("word", rsd).cast("long").alias("n"))
    )


def heavy_hitters(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Addresses on at least ``share`` of the lines that carry an address.

    Counts come from one map-side-combined aggregation, so the shuffle holds
    at most one row per (map task, address) and the counts are exact.  The
    counts are checkpointed once; the line total is their sum, applied as a
    literal threshold, so the lines are scanned a single time.
    """
    hits = count_ip_hits(lines).checkpoint()
    total = hits.agg(F.sum("count")).first()[0] or 0
    return hits.where(F.col("count") >= F.lit(share * total)).select("word", F.col("count").alias("est_count"))


def store_refresh_diff(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """Classify keys before an upsert: new, stale (only stored), unchanged, changed."""
    f = fresh.select("word", F.col("count").alias("new_count"), F.lit(True).alias("_in_new"))
    s = stored.select("word", F.col("count").alias("stored_count"), F.lit(True).alias("_in_old"))
    both = s.join(f, "word", "full_outer")
    status = (
        F.when(F.col("_in_old").isNull(), F.lit("new"))
        .when(F.col("_in_new").isNull(), F.lit("stale"))
        .when(F.col("stored_count").eqNullSafe(F.col("new_count")), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return both.select("word", "stored_count", "new_count", status.alias("status"))

