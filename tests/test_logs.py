"""Log operators against brute-force Python over the sf0.01 tables."""

import datetime as dt
from collections import Counter, defaultdict

from test_text import python_fields

from logtrial.functions import ip as ipf
from logtrial.operators import logs
from logtrial.plans import log_jobs


def table(spark, sf001):
    return [tuple(r) for r in spark.read.parquet(f"{sf001}/access_lines.parquet").collect()]


def log_time(f):
    if f[3] is None or f[4] is None:
        return None
    try:
        return dt.datetime.strptime(f"{f[3]} {f[4]}", "%Y-%m-%d %H:%M:%S") if len(f"{f[3]} {f[4]}") == 19 else None
    except ValueError:
        return None


def test_late_lines_match_brute_force(spark, sf001):
    rows = {(s, n): line for (_, s, n, line) in table(spark, sf001)}
    by_file = defaultdict(list)
    for (s, n), line in rows.items():
        if line.strip():
            t = log_time(python_fields(line))
            if t is not None:
                by_file[s].append((n, t))
    want = set()
    for s, items in by_file.items():
        best = None
        for n, t in sorted(items):
            if best is not None and t < best:
                want.add((s, n, t, int((best - t).total_seconds())))
            best = t if best is None or t > best else best
    got = {tuple(r) for r in log_jobs.late_lines(spark, sf001).collect()}
    assert got == want and want


def test_late_lines_small_blocks(spark):
    # Made-up log lines for the test.
    rows = [("s", i, f"a b 1.2.3.4\tu 2024-01-01 10:00:{sec:02d} x") for i, sec in enumerate([5, 3, 9, 1, 9, 8], start=1)]
    df = spark.createDataFrame([("i",) + r for r in rows], "instance string, source string, line_no long, line string")
    got = sorted((r.line_no, r.lag_seconds) for r in logs.late_lines(df, bucket_lines=2).collect())
    assert got == [(2, 2), (4, 8), (6, 1)]


def test_address_file_spread(spark, sf001):
    files, sets, lines, first = defaultdict(set), defaultdict(set), Counter(), {}
    import re

    pat = re.compile(r"[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}")
    for inst, s, n, line in table(spark, sf001):
        m = pat.search(line)
        if not m:
            continue
        w = m.group(0)
        files[w].add(s)
        sets[w].add(inst)
        lines[w] += 1
        t = log_time(python_fields(line))
        if t is not None:
            lo, hi = first.get(w, (t, t))
            first[w] = (min(lo, t), max(hi, t))
    got = {r.word: r for r in log_jobs.address_file_spread(spark, sf001).collect()}
    assert set(got) == set(lines)
    for w, r in got.items():
        assert (r.lines, r.files, r.input_sets) == (lines[w], len(files[w]), len(sets[w]))
        assert (r.first_seen, r.last_seen) == first.get(w, (None, None))


def test_hourly_traffic(spark, sf001):
    want = Counter()
    for _, _, _, line in table(spark, sf001):
        if not line.strip():
            continue
        f = python_fields(line)
        ip = f[2].split("\t")[0] if f[2] is not None else None
        t = log_time(f)
        if ip is not None and t is not None:
            import ipaddress

            try:
                ok = str(ipaddress.IPv4Address(ip)) == ip
            except ValueError:
                ok = False
            if ok:
                want[(ip, t.replace(minute=0, second=0))] += 1
    got = {(r.ip, r.hour): r.lines for r in log_jobs.hourly_address_traffic(spark, sf001).collect()}
    assert got == dict(want)


def test_distinct_addresses_within_five_percent(spark, sf001):
    import re

    pat = re.compile(r"[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}")
    exact = defaultdict(set)
    for inst, _, _, line in table(spark, sf001):
        m = pat.search(line)
        if m:
            exact[inst].add(m.group(0))
    got = {r.instance: r.n for r in log_jobs.distinct_addresses_approx(spark, sf001).collect()}
    for inst, s in exact.items():
        assert abs(got[inst] - len(s)) <= 0.05 * len(s)


def test_flagship_plan_has_one_shuffle_and_no_python(spark, sf001):
    df = logs.count_ip_hits(logs.txt_files(log_jobs.access_lines(spark, sf001)))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    assert ipf.FIRST_IPV4_PATTERN in plan


def test_parser_and_regex_run_once_per_line(spark, sf001):
    # Each expensive expression must appear once in the physical plan; a
    # pushed-down filter that copies it would make every line run it again.
    # Late lines parse before a checkpoint, so their final plan has no parser.
    checks = [
        (log_jobs.hourly_address_traffic, "regexp_extract_all(", 1),
        (log_jobs.late_lines, "regexp_extract_all(", 0),
        (log_jobs.ip_network_cidr, "regexp_extract_all(", 1),
        (log_jobs.address_file_spread, "regexp_extract_all(", 1),
        (log_jobs.ip_traffic_job, "regexp_extract_all(", 0),
        (log_jobs.count_ip_hits, ipf.FIRST_IPV4_PATTERN, 1),
        (log_jobs.top_talkers, ipf.FIRST_IPV4_PATTERN, 1),
    ]
    for fn, needle, times in checks:
        plan = fn(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert plan.count(needle) == times, (fn.__name__, plan.count(needle))


def test_flagship_counts_only_chosen_sets(spark, sf001):
    import re

    pat = re.compile(r"[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}")
    chosen = ["train_01", "test_02"]
    want = Counter()
    for inst, source, _, line in table(spark, sf001):
        if inst in chosen and source.endswith(".txt") and not source.startswith(("_", ".")):
            m = pat.search(line)
            if m:
                want[m.group(0)] += 1
    got = {r.word: r["count"] for r in log_jobs.ip_traffic_job(spark, sf001, chosen).collect()}
    assert got == dict(want)
    assert {r.word: r["count"] for r in log_jobs.ip_counts(spark, sf001, ["no_such_set"]).collect()} == {}


def test_duplicate_lines_by_hand(spark):
    rows = [("a", 1, "x"), ("a", 1, "x"), ("a", 2, "x"), ("a", 3, ""), ("a", 4, ""), ("a", 6, "y"), ("b", 1, "x"), ("b", 3, "x")]
    found = logs.duplicate_lines(spark.createDataFrame(rows, "source string, line_no bigint, line string"))
    assert sorted(map(tuple, found.collect())) == [("a", 6, 1, 1), ("b", 2, 0, 0)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1
