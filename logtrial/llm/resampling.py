"""Draws the documents that look most like a target, with noise that keeps the sample varied.

Words and runs of words are hashed into buckets.  A bucket's gain tells how much
more often it occurs in the target than in the corpus; a document's weight is the
sum of its gains, and Gumbel noise on top makes the highest scores a random draw
without replacement.  Exact ranks come from sorting by regular sampling: tasks sort
runs of rows and hand in every n-th one, these give splitters, rows are exchanged
by the segment between two splitters, and counts of the earlier segments turn a place
within a segment into a rank.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtrial.llm.storage import stored

BUCKETS = 10_000
#: Different features whose counts or gains a task holds at once.
MAX_HELD = 500_000
#: Rows in a sorted run, samples for each segment, and the most segments.
RUN_ROWS, OVERSAMPLE, MAX_SEGMENTS = 1 << 20, 8, 10_000

#: Lower-cases A-Z and turns ASCII characters other than letters and digits into spaces.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def features(text: str | None, longest: int) -> tuple[int, list[bytes]]:
    """Number of words, and all runs of 1 to ``longest`` words of a whole text."""
    words = (text or "").encode().translate(_WORD_BYTES).split()
    runs = list(words)
    for n in range(2, longest + 1):
        runs += map(b" ".join, zip(*(words[i:] for i in range(n))))
    return len(words), runs


def _texts(batch: pa.RecordBatch, column: int) -> Iterable[str | None]:
    return (value.as_py() for value in batch.column(column))


def bucket_counts(docs: DataFrame, text: str = "text", longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket's features occur in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held = np.zeros(buckets, np.int64), Counter()

        def empty() -> None:
            for feature, n in held.items():
                total[zlib.crc32(feature) % buckets] += n
            held.clear()

        for batch in batches:
            for value in _texts(batch, 0):
                held.update(features(value, longest)[1])
                if len(held) > MAX_HELD:
                    empty()
        empty()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in docs.select(text).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> list[int]:
    """Thousandths of the log ratio of a bucket's share in the target and in the corpus, one added to each count."""
    in_corpus, in_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return [math.floor(1000 * math.log((t + 1.0) * in_corpus / ((s + 1.0) * in_target))) for s, t in zip(corpus.tolist(), target.tolist())]


class _Gains(dict):
    """Gains of the features met so far."""

    def __init__(self, gains: list[int]):
        self.gains = gains

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= MAX_HELD:
            self.clear()
        gain = self[feature] = self.gains[zlib.crc32(feature) % len(self.gains)]
        return gain


def weigh(docs: DataFrame, gains: list[int], key: str = "doc_id", text: str = "text", longest: int = 1) -> DataFrame:
    """Rows (key, n_words, n_features, weight); a null or empty text has zero everywhere."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Gains(gains)
        for batch in batches:
            found = [(n, len(own), sum(map(known.__getitem__, own))) for n, own in (features(value, longest) for value in _texts(batch, 1))]
            numbers = np.array(found, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, numbers.T)], ["key", "n_words", "n_features", "weight"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"key {kind}, n_words bigint, n_features bigint, weight bigint")


def gumbel_noise(key: str, seed: int) -> F.Column:
    """Thousandths of Gumbel noise that only depends on the key and the seed."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("bigint")


_ORDER = [("score", "descending"), ("key", "ascending")]


def _splitters(rows: DataFrame, n_rows: int, segments: int) -> pa.Table:
    """Rows (score, key) that cut ``rows`` into segments of about equal size."""
    stride = max(1, n_rows // (segments * OVERSAMPLE))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, held = [], 0

        def regular() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(run)
            # runs shorter than the stride give a row as often as their length asks for
            first = zlib.crc32(repr(table.slice(0, 1).to_pylist()).encode()) % stride
            places = np.arange(first, len(table), stride)
            if len(places):
                ordered = pc.sort_indices(table, sort_keys=_ORDER, null_placement="at_start")
                yield from table.take(ordered.take(pa.array(places))).combine_chunks().to_batches()

        for batch in batches:
            run.append(batch)
            held += len(batch)
            if held >= RUN_ROWS:
                yield from regular()
                run, held = [], 0
        if held:
            yield from regular()

    table = rows.select("score", "key").mapInArrow(sample, rows.select("score", "key").schema).toArrow()
    table = table.take(pc.sort_indices(table, sort_keys=_ORDER, null_placement="at_start"))
    places = np.unique(np.linspace(0, len(table), segments + 1).astype(int)[1:-1])
    return table.take(pa.array(places[places < len(table)], pa.int64()))


def _place(rows: DataFrame, splitters: pa.Table) -> DataFrame:
    """Adds ``segment``, the number of splitters that precede a row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = pa.table({"score": batch.column("score"), "key": batch.column("key")})
            both = pa.concat_tables([own, splitters.cast(own.schema)]).append_column("late", pa.array([0] * len(own) + [1] * len(splitters)))
            order = pc.sort_indices(both, sort_keys=[*_ORDER, ("late", "ascending")], null_placement="at_start").to_numpy()
            before = np.empty(len(both), np.int64)
            before[order] = np.cumsum(order >= len(own))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(before[: len(own)])], [*batch.schema.names, "segment"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, f"{columns}, segment bigint")


def rank_highest(rows: DataFrame, percent: float, eligible: str = "true") -> DataFrame:
    """Adds ``rank`` (1, 2, ...) to the given share of the eligible rows with the highest ``score``; others get null.

    ``rows`` is a written table with the columns score (never null) and key; ties go
    to the smaller key.  Only rows of segments that may hold a rank are exchanged.
    """
    spark = rows.sparkSession
    candidates, others = rows.where(eligible), rows.where(f"not coalesce({eligible}, false)")
    n_rows = candidates.count()
    drawn = math.floor(percent * n_rows / 100)
    none = F.lit(None).cast("bigint").alias("rank")
    if not drawn:
        return rows.select("*", none)
    wanted = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = _place(candidates, _splitters(candidates, n_rows, min(MAX_SEGMENTS, math.ceil(wanted * n_rows / drawn))))
    sizes = dict(placed.groupBy("segment").count().collect())
    before, starts = 0, []
    for segment in sorted(sizes):
        if before < drawn:
            starts.append((segment, before))
        before += sizes[segment]
    last = starts[-1][0]
    start = F.broadcast(spark.createDataFrame(starts, "segment bigint, before bigint"))
    place = F.row_number().over(Window.partitionBy("segment").orderBy(F.desc("score"), "key"))
    high = placed.where(F.col("segment") <= last).withColumn("place", place).join(start, "segment")
    rank = F.col("before") + F.col("place")
    ranked = high.select(*rows.columns, F.when(rank <= drawn, rank).alias("rank"))
    low = placed.where(F.col("segment") > last).select(*rows.columns, none)
    return ranked.unionByName(low).unionByName(others.select("*", none))


def draw(
    docs: DataFrame, target: DataFrame, percent: float = 10, key: str = "doc_id", text: str = "text",
    longest: int = 1, buckets: int = BUCKETS, min_words: int = 20, seed: int = 2024,
) -> DataFrame:
    """Rows (key, n_words, n_features, weight, score, rank) of all documents; those drawn have a rank.

    ``percent`` of the documents with at least ``min_words`` words are drawn.  Counts
    cover all texts of both tables.  A null text has no words; rows with the same
    key are ranked one by one, next to each other if their texts are equal.  Without
    documents there are no rows, and with an empty target all words are equally new to it.
    """
    gains = bucket_gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, text, longest, buckets))
    weighed = weigh(docs, gains, key, text, longest)
    scored = stored(weighed.withColumn("score", F.col("weight") + F.coalesce(gumbel_noise("key", seed), F.lit(0))), "scores")
    ranked = rank_highest(scored, percent, f"n_words >= {min_words}")
    return ranked.select(F.col("key").alias(key), "n_words", "n_features", "weight", "score", "rank")


def keep_drawn(docs: DataFrame, drawn: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents that ``draw`` gave a rank, with their own columns."""
    return docs.join(drawn.where("rank is not null").select(key), key, "left_semi").select(*docs.columns)
