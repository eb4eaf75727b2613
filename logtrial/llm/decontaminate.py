"""Benchmark decontamination: documents that hold passages of test sets.

Every run of ten normalised words of a benchmark item is a key in a hash set
that is sent to all tasks; a shorter item is one key.  Tasks hash the word
windows of whole documents, look them up and compare the words of each hit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtrial.llm import text_arrays as ta
from logtrial.llm.storage import stored

WINDOW_WORDS = 10
#: Benchmark text sent to the tasks at once; larger benchmarks take several passes.
BROADCAST_BYTES = 16 << 20
_FILTER_BITS = 22


def _index(items: list[tuple[str | None, str | None]], window: int) -> dict:
    """Window hashes with the words and the items behind each, by window length."""
    texts = pa.array([text for _, text in items], pa.string())
    keys: dict[int, dict[int, list]] = defaultdict(dict)
    for block in ta.blocks(texts):
        found = ta.words(block, ta.ALPHANUMERIC, lower=True)
        data = ta.ASCII_LOWER[block.data].tobytes()
        for row, n in enumerate(np.bincount(found.row, minlength=block.rows)):
            if not n:
                continue
            own = ta.Words(*(x[found.row == row] for x in found))
            size = min(int(n), window)
            for first, h in zip(*ta.shingle_hashes(own, size)):
                text = b" ".join(data[own.start[i] : own.end[i]] for i in range(first, first + size))
                keys[size].setdefault(int(h), []).append((text, items[block.first + row][0]))
    out = {}
    for size, by_hash in keys.items():
        seen = np.zeros(1 << _FILTER_BITS, bool)
        hashes = np.array(sorted(by_hash), np.uint64)
        seen[hashes >> np.uint64(64 - _FILTER_BITS)] = True
        out[size] = (seen, hashes, by_hash)
    return out


def _scan(batches: Iterator[pa.RecordBatch], index, text: str, carry: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in ta.blocks(batch.column(text)):
            found = ta.words(block, ta.ALPHANUMERIC, lower=True)
            data = None
            firsts, lasts = [], []
            items: list[set] = [set() for _ in range(block.rows)]
            for size, (seen, hashes, by_hash) in index.value.items():
                first, h = ta.shingle_hashes(found, size)
                maybe = np.flatnonzero(seen[h >> np.uint64(64 - _FILTER_BITS)])
                at = np.searchsorted(hashes, h[maybe])
                maybe = maybe[hashes[np.minimum(at, len(hashes) - 1)] == h[maybe]]
                if len(maybe) and data is None:
                    data = ta.ASCII_LOWER[block.data].tobytes()
                for i in maybe:
                    at = int(first[i])
                    own = b" ".join(data[found.start[j] : found.end[j]] for j in range(at, at + size))
                    same = [item for words, item in by_hash[int(h[i])] if words == own]
                    if same:
                        firsts.append(at)
                        lasts.append(at + size)
                        items[found.row[at]].update(x for x in same if x is not None)
            hit = ta.covered(np.array(firsts, np.int64), np.array(lasts, np.int64), len(found.row))
            start, end = ta.runs(hit, found.row)
            row = found.row[start]
            base = np.searchsorted(found.row, np.arange(block.rows + 1))
            spans = pa.StructArray.from_arrays(
                [
                    pa.array(start - base[row], pa.int64()),
                    pa.array(end - base[row], pa.int64()),
                    pa.array(found.start[start] - block.offsets[row], pa.int64()),
                    pa.array(found.end[end - 1] - block.offsets[row], pa.int64()),
                ],
                ["first_word", "end_word", "first_byte", "end_byte"],
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).slice(block.first, block.rows) for c in carry]
                + [pa.array(np.diff(base), pa.int64()), ta.lists(spans, row, block.rows), pa.array([sorted(x) for x in items], pa.list_(pa.string()))],
                [*carry, "n_words", "spans", "items"],
            )


_SPANS = "array<struct<first_word:bigint,end_word:bigint,first_byte:bigint,end_byte:bigint>>"


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    carry: list[str] | None = None,
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Each row of ``docs`` with the benchmark passages that its text holds.

    Returns the columns of ``carry`` (default: all), n_words, spans (maximal
    runs of hit words of one pass, as word and UTF-8 byte ranges) and items
    (ids of the benchmark items hit).  A null or wordless text has no spans; an
    item with a null id hits but isn't listed.  Columns of ``docs`` named like
    the new ones are replaced.

    The benchmark's size is measured first.  Above ``broadcast_bytes`` it is
    taken in parts, one pass over the documents for each.
    """
    spark = docs.sparkSession
    carry = [c for c in (docs.columns if carry is None else carry) if c not in ("n_words", "spans", "items")]
    benchmark = benchmark.select(F.col(item).cast("string").alias("id"), F.col(item_text).alias("body")).where("body is not null")
    size = benchmark.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    parts = max(1, -(-size // broadcast_bytes))
    schema = T.StructType([docs.schema[c] for c in carry])
    schema = T.StructType(schema.fields + T.StructType.fromDDL(f"n_words bigint, spans {_SPANS}, items array<string>").fields)
    out = None
    for part in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64("id", "body"), F.lit(parts)) == part).collect()
        index = spark.sparkContext.broadcast(_index([(r.id, r.body) for r in rows], window))
        source = docs.select(*dict.fromkeys([*carry, text]))
        if out is not None:
            source = out.withColumnsRenamed({"spans": "_spans", "items": "_items"})
        keep = list(dict.fromkeys([*carry, *(["_spans", "_items"] if out is not None else []), *([text] if parts > 1 else [])]))
        fields = [source.schema[c] for c in keep] + schema.fields[-3:]
        out = source.drop("n_words").mapInArrow(lambda b, i=index, k=keep: _scan(b, i, text, k), T.StructType(fields))
        if part:
            out = out.withColumns(
                {"spans": F.concat("_spans", "spans"), "items": F.array_union("_items", "items")}
            ).drop("_spans", "_items")
        if parts > 1:
            out = stored(out, "passages")
    return out.select(*carry, "n_words", "spans", "items")


def hit_words(spans: str = "spans") -> F.Column:
    """Number of words in the union of the word ranges."""
    step = F.aggregate(
        F.array_sort(spans),
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("end")),
        lambda acc, s: F.struct(
            (acc.n + F.greatest(F.lit(0), s.end_word - F.greatest(acc.end, s.first_word))).alias("n"),
            F.greatest(acc.end, s.end_word).alias("end"),
        ),
    )
    return step.n


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark passage, with their own columns."""
    named = {"n_words", "spans", "items"} & set(docs.columns)
    source = docs.withColumnsRenamed({c: f"_own_{c}" for c in named})
    kept = find_passages(source, benchmark, **options).where(F.size("spans") == 0)
    return kept.drop("n_words", "spans", "items").withColumnsRenamed({f"_own_{c}": c for c in named}).select(*docs.columns)


def _without(text, spans):
    """The text without the UTF-8 byte ranges of its spans."""
    if not text or not spans:
        return text
    data, at, parts = text.encode(), 0, []
    for s in sorted(spans, key=lambda s: s.first_byte):
        parts.append(data[at : max(at, s.first_byte)])
        at = max(at, s.end_byte)
    return b"".join([*parts, data[at:]]).decode()


def cut_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents with the benchmark passages cut out of their text."""
    found = find_passages(docs, benchmark, text=text, **options)
    cut = F.udf(_without, "string")
    return found.withColumn(text, cut(text, "spans")).drop("n_words", "spans", "items")
