"""IP expressions against hand-made cases and Python's ipaddress module."""

import ipaddress
import random

from pyspark.sql import functions as F

from logtrial.functions import ip as ipf


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_first_ipv4_edge_cases(spark):
    lines = ["a 1.2.3.4 b 5.6.7.8", "1234.5.6.7", "1.2.3.4.5", "Chrome/120.0.0.0", "1.2.3.4567", "01.2.3.4", "none",
             "x ١.٢.٣.٤ y"]
    got = one_column(spark, lines, ipf.first_ipv4)
    assert got == ["1.2.3.4", "234.5.6.7", "1.2.3.4", "120.0.0.0", "1.2.3.456", "01.2.3.4", None, None]


def test_validity(spark):
    values = ["1.2.3.4", "234.5.6.7", "1.2.3.456", "01.2.3.4", "0.0.0.0", "255.255.255.255", "256.0.0.1", "1.2.3", None]
    assert one_column(spark, values, ipf.ip_is_valid) == [True, True, False, False, True, True, False, False, False]


def _boundaries():
    out = []
    for cidr in ipf.PRIVATE_IPV4_RANGES + ["100.64.0.0/10", "224.0.0.0/4"]:
        net = ipaddress.ip_network(cidr)
        lo, hi = int(net.network_address), int(net.broadcast_address)
        out += [v for v in (lo - 1, lo, lo + 1, hi - 1, hi, hi + 1) if 0 <= v < 2**32]
    out += [int(ipaddress.ip_address(h)) for h in ("192.0.0.8", "192.0.0.9", "192.0.0.10", "192.0.0.11")]
    rnd = random.Random(7)
    out += [rnd.randrange(2**32) for _ in range(3000)]
    return [str(ipaddress.ip_address(v)) for v in out]


def test_private_flag_matches_python(spark):
    values = _boundaries()
    got = one_column(spark, values, ipf.ip_is_private)
    want = [str(ipaddress.ip_address(v).is_private) for v in values]
    assert got == want


def test_descriptions(spark):
    df = spark.createDataFrame([("10.0.0.1",), ("100.64.0.1",), ("999.1.1.1",)], "word string")
    rows = df.select(ipf.ip_info("word").alias("i")).select("i.*").collect()
    assert tuple(rows[0]) == ("10.0.0.1", "10.0.0.1/32", "4", "True", "10.0.0.1", "10.0.0.1", "255.255.255.255")
    assert tuple(rows[1]) == ("100.64.0.1", "100.64.0.1/32", "4", "False", "100.64.0.1", "100.64.0.1", "255.255.255.255")
    assert tuple(rows[2]) == ("999.1.1.1", None, None, None, None, None, None)


def test_cidr_columns_against_python(spark):
    rnd = random.Random(3)
    values = ["10.1.0.0/16", "10.1.2.3/16", "10.0.0.1", "0.0.0.0/0", "1.2.3.4/33", "-", "fd00::1"]
    for _ in range(300):
        p = rnd.randrange(0, 33)
        n = rnd.randrange(2**32)
        if rnd.random() < 0.7:
            n &= (2**32 - 1) ^ ((1 << (32 - p)) - 1)
        values.append(f"{ipaddress.ip_address(n)}/{p}")
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = ipf.with_cidr_columns(df, "v").collect()
    for r in rows:
        v = r["v"]
        try:
            ipaddress.ip_address(v.split("/")[0])
            shaped = "." in v and ":" not in v
        except ValueError:
            shaped = False
        prefix_ok = shaped and ("/" not in v or 0 <= int(v.split("/")[1]) <= 32)
        if not prefix_ok:
            assert r["prefix"] is None, v
            continue
        try:
            net = ipaddress.ip_network(v, strict=True)
        except ValueError:
            assert r["network"] is None and r["netmask"] is None, v
            continue
        assert r["network"] == str(net)
        assert r["network_address"] == str(net.network_address)
        assert r["broadcast"] == str(net.broadcast_address)
        assert r["netmask"] == str(net.netmask)


def test_versions_against_python(spark):
    values = ["1.2.3.4", "fd00::a2:1", "2001:DB8:0::1", "::", "::1", "1::", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7:8:9",
              "1::2::3", "::ffff:1.2.3.4", "12345::", "g::1", "10.0.0.0/16", "-", "1:2:3:4:5:6:7::", ":1", "1:"]

    def py(v):
        try:
            return str(ipaddress.ip_address(v).version)
        except ValueError:
            return None

    assert one_column(spark, values, ipf.ip_version) == [py(v) for v in values]


def test_any_network_handles_ipv6_and_prefixes(spark):
    df = spark.createDataFrame([("2001:DB8:0::1",), ("10.1.0.0/16",), ("10.1.2.3/16",), ("fd00::/8",), ("-",)], "v string")
    rows = {r.v: r for r in df.select("v", ipf.any_network("v").alias("n")).select("v", "n.*").collect()}
    assert rows["2001:DB8:0::1"].network == "2001:db8::1/128" and rows["2001:DB8:0::1"].version == "6"
    assert rows["10.1.0.0/16"].broadcast == "10.1.255.255" and rows["10.1.0.0/16"].netmask == "255.255.0.0"
    assert rows["10.1.2.3/16"].network is None and rows["-"].version is None
    assert rows["fd00::/8"].network_address == "fd00::"


def test_most_specific_network_of_each_address(spark):
    import ipaddress
    import random

    from logtrial.operators import logs

    rng = random.Random(7)
    near = [ipaddress.ip_address(0x0A000000 + rng.randrange(1 << 12)) for _ in range(150)] + [ipaddress.ip_address(rng.randrange(1 << 32)) for _ in range(20)]
    networks = {ipaddress.ip_network(f"{rng.choice(near)}/{rng.choice([1, 8, 20, 24, 27, 30, 32])}", strict=False) for _ in range(60)}
    hits = spark.createDataFrame([(str(a), i) for i, a in enumerate(dict.fromkeys(near))], "ip string, lines long")
    known = spark.createDataFrame([(str(n),) for n in [*networks, *networks]], "network string")
    want = {}
    for a in near:
        holding = [n for n in networks if a in n]
        want[str(a)] = str(max(holding, key=lambda n: n.prefixlen)) if holding else None
    assert {r.ip: r.network for r in logs.match_networks(hits, known).collect()} == want
    everything = known.unionByName(spark.createDataFrame([("0.0.0.0/0",)], "network string"))
    assert {r.ip: r.network for r in logs.match_networks(hits, everything).collect()} == {a: n or "0.0.0.0/0" for a, n in want.items()}
    assert {r.network for r in logs.match_networks(hits, known.limit(0)).collect()} == {None}
