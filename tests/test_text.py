"""Tokenizing, lower-casing and delimited-field splitting."""

from pyspark.sql import functions as F

from logtrial.functions import ip as ipf
from logtrial.functions import text as tf
from logtrial.operators import logs


def test_raw_tokens_keep_empty_pieces(spark):
    df = spark.createDataFrame([("",), ("a  b ",), (" x",), ("t\tu v",)], "line string")
    got = [r[0] for r in df.select(tf.raw_tokens("line")).collect()]
    assert got == [[""], ["a", "", "b", ""], ["", "x"], ["t\tu", "v"]]


def test_lowercase_matches_python(spark):
    samples = ["İstanbul", "ΣΑΣ.", "Straße", "ﬁne", "Ǆemal", "é", "é", "ΑΣ Σ"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    assert [r[0] for r in df.select(tf.lowercase("s")).collect()] == [s.lower() for s in samples]


def python_fields(line):
    """Reference splitter: single spaces, double-quoted fields kept whole."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j = line.find('"', i + 1)
            j = n if j < 0 else j
            fields.append(line[i + 1 : j])
            i = j + 1
            k = line.find(" ", i)
            if k < 0:
                break
            fields[-1] += line[i:k]
            i = k + 1
        else:
            k = line.find(" ", i)
            if k < 0:
                fields.append(line[i:])
                break
            fields.append(line[i:k])
            i = k + 1
    out = [f if f != "" else None for f in fields[:5]]
    return out + [None] * (5 - len(out))


def test_delimited_fields_fixture(spark):
    # Made-up log lines for the test.
    lines = [
        "web view 44.1.2.3\tu1 2024-01-01 10:00:00",
        'web "a b" 8.8.8.8\tu2 2024-01-01 10:00:01 x y',
        "web  view 44.1.2.3\tu1 2024-01-01 10:00:00",
        "short line",
        "",
        "   ",
    ]
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    rows = logs.project_log_fields(logs.delimited_log(df)).collect()
    assert [tuple(r) for r in rows] == [
        ("44.1.2.3", "10:00:00"),
        ("8.8.8.8", "10:00:01"),
        ("view", "2024-01-01"),
        (None, None),
    ]


def test_delimited_fields_of_odd_lines(spark):
    # Made-up lines: very many pieces, a backslash before a quote, an open quote, a line end that stays.
    lines = ["a b c d e " + "x " * 30_000, 'a "b c\\" d e', 'a "b c d', "a b c d e\r", '"" b ""', 'a"b c" d "e"f g']
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i int, line string")
    rows = [list(r[0]) for r in df.orderBy("i").select(tf.delimited_fields("line")).collect()]
    assert rows == [
        ["a", "b", "c", "d", "e"],
        ["a", "b c\\", "d", "e", None],
        ["a", "b c d", None, None, None],
        ["a", "b", "c", "d", "e\r"],
        [None, "b", None, None, None],
        ['a"b', 'c"', "d", "ef", "g"],
    ]


def test_patterns_end_with_the_text(spark):
    df = spark.createDataFrame([("1.2.3.4\r",), ("1.2.3.4",)], "ip string")
    assert [r[0] for r in df.select(df.ip.rlike(ipf.VALID_IPV4_PATTERN)).collect()] == [False, True]
    times = spark.createDataFrame([("2024-11-06", "10:00:00\r")], "d string, c string")
    assert times.select(tf.log_time("d", "c")).first()[0] is None


def test_delimited_fields_match_reference_on_table(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/access_lines.parquet").select("line").distinct()
    parsed = logs.delimited_log(lines, ["line"]).collect()
    bad = [r for r in parsed if list(r[1:]) != python_fields(r["line"])]
    assert not bad, bad[:3]
    assert len(parsed) == lines.where(~tf.is_blank("line")).count()


def test_log_time_requires_valid_clock(spark):
    df = spark.createDataFrame([("2024-11-06", "00:00:06"), ("2024-13-06", "00:00:06"), ("x", None)], "d string, c string")
    got = [r[0] for r in df.select(tf.log_time("d", "c")).collect()]
    assert str(got[0]) == "2024-11-06 00:00:06" and got[1] is None and got[2] is None


def test_split_item(spark):
    df = spark.createDataFrame([("a\tb\tc",), ("abc",), (None,)], "f string")
    assert [r[0] for r in df.select(tf.split_item("f")).collect()] == ["a", "abc", None]
    assert df.select(F.lit(1)).count() == 3
