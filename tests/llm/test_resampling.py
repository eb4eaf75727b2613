"""Importance resampling against plain Python on made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from logtrial.llm import resampling

UPPER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def runs(text, longest):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(UPPER))
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain(docs, target, percent, longest, buckets, min_words):
    def place(feature):
        return zlib.crc32(feature.encode()) % buckets

    corpus, wanted = (Counter(place(f) for t in texts for f in runs(t, longest)[1]) for texts in (docs.values(), target))
    total, aim = sum(corpus.values()) + buckets, sum(wanted.values()) + buckets
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * total / ((corpus[b] + 1) * aim))) for b in range(buckets)]
    out = {}
    for key, text in docs.items():
        words, features = runs(text, longest)
        weight = sum(gain[place(f)] for f in features)
        uniform = (int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        out[key] = [len(words), len(features), weight, weight + math.floor(-1000 * math.log(-math.log(uniform))), None]
    order = sorted((k for k in out if out[k][0] >= min_words), key=lambda k: (-out[k][3], k))
    for i, key in enumerate(order[: math.floor(percent * len(order) / 100)]):
        out[key][4] = i + 1
    return out


def test_equals_plain_python(documents, spark):
    rng = random.Random(3)
    vocabulary = ["data", "Straße", "CAFÉ", "x1", "é", "the", "of", "İ"]
    texts = [None, "", "?! \x00", *(" ,".join(rng.choices(vocabulary, k=rng.randrange(60))) for _ in range(400)), "the " * 30_000]
    target = [None, "the data of x1 " * 5, "café"]
    table = spark.createDataFrame([(t,) for t in target], "text string")
    for percent, longest, min_words in ((10, 1, 20), (65, 2, 5), (0.01, 1, 20), (100, 1, 0)):
        drawn = resampling.draw(documents(texts).repartition(5), table, percent, longest=longest, buckets=50, min_words=min_words)
        assert {r.doc_id: list(r)[1:] for r in drawn.collect()} == plain(dict(enumerate(texts)), target, percent, longest, 50, min_words)


def test_ranks_are_exact_with_many_ties(spark):
    rng = random.Random(4)
    rows = [(rng.choice([5, 5, 5, rng.randrange(100)]), f"k{i:05}") for i in range(3000)]
    table = spark.createDataFrame(rows, "score bigint, key string").repartition(7)
    ranked = resampling.rank_highest(table, 50, "key < 'k02900'").where("rank is not null").orderBy("rank").collect()
    want = sorted((r for r in rows if r[1] < "k02900"), key=lambda r: (-r[0], r[1]))[:1450]
    assert [tuple(r) for r in ranked] == [(*row, i + 1) for i, row in enumerate(want)]


def test_empty_tables_repeated_rows_and_own_columns(documents, spark):
    target = spark.createDataFrame([("a b c",)], "text string")
    assert resampling.draw(documents([]), target).collect() == []
    docs = documents(["a b c " * 10] * 4).withColumn("rank", resampling.F.lit("mine"))
    twice = docs.unionByName(docs)
    drawn = resampling.draw(twice, target.limit(0), percent=50)
    assert sorted(r.rank for r in drawn.collect() if r.rank) == [1, 2, 3, 4]
    kept = resampling.keep_drawn(docs, drawn)
    assert kept.columns == docs.columns and {r["rank"] for r in kept.collect()} == {"mine"}
