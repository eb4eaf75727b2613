"""Removal of lines that recur, word for word or nearly so, across a corpus.

A line's set holds the strings of ``SHINGLE`` characters that start at each of
its places; a shorter line is its own only string.  Equal lines are one class.
Class representatives whose MinHash bands agree are compared on their full sets,
and union-find joins the similar ones.
The first line of each component stays.  Strings are hashed and compared by tasks
as arrays; the rest is DataFrame operations on one number for each class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtrial.llm import text_arrays as ta
from logtrial.llm.linking import WORDS, add_outlines, bucket_members, link_members, set_outlines, similar_pairs
from logtrial.llm.storage import stored
from logtrial.operators.scan import fence

SHINGLE = 12
#: Each band joins three of ``LEAST`` least hashes: the i-th and those 1 and 4 places on, in a ring.
#: Two bands share at most one of them.  A pair of similarity 0.8 is missed with a probability of 7 in 1,000.
LEAST, BAND = 12, (0, 1, 4)
PERCENT = 80
#: Multiples of 2^32 over the golden ratio, whose leading bits are spread evenly.
_FLIPS = [np.uint32(i * 0x9E3779B9 % (1 << 32)) for i in range(LEAST)]
#: Bytes of text whose strings are hashed together, so that they stay in the processor's cache.
BLOCK_BYTES = 1 << 18


def _sets(block: ta.Block) -> tuple[np.ndarray, np.ndarray]:
    """The different strings of ``SHINGLE`` characters of each line, hashed; a shorter line is its own only string."""
    chars = np.append(np.flatnonzero(block.data & 0xC0 != 0x80), len(block.data))
    edges = np.searchsorted(chars, block.offsets)
    n = np.maximum(np.diff(edges) - SHINGLE + 1, 1)
    row = np.repeat(np.arange(block.rows), n)
    start = np.arange(len(row)) + (edges[:-1] - np.cumsum(n) + n)[row]
    end = np.minimum(start + SHINGLE, edges[1:][row])
    h = ta.range_hashes(ta.prefix_hashes(block.data), chars[start], chars[end])
    key = ta.row_keys(row, h)
    order = np.argsort(key)
    key = key[order]
    new = order[np.append(True, key[1:] != key[:-1])[: len(key)]]
    return row[new], h[new]


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc, n_shingles, outline): the size and outline of each line's set."""
    for batch in batches:
        for block in ta.blocks(batch.column("line")):
            row, h = _sets(block)
            words = pa.array(set_outlines(row, h, block.rows).view(np.int64))
            outline = pa.ListArray.from_arrays(pa.array(np.arange(block.rows + 1) * WORDS, pa.int32()), words)
            n = pa.array(np.bincount(row, minlength=block.rows), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc").slice(block.first, block.rows), n, outline], ["doc", "n_shingles", "outline"])


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Puts the band keys of each line in the place of its text.

    One hash of each string of ``SHINGLE`` bytes serves all orders.  A signature holds the least
    hash in each of several orders, which come from flipping different bits of the
    hash.  In ASCII text, bytes are characters; elsewhere a string of bytes spans
    fewer characters, so that similar lines agree more often, not less.
    """
    for batch in batches:
        found = []
        for block in ta.blocks(batch.column("line"), BLOCK_BYTES):
            start, end = block.offsets[:-1], block.offsets[1:]
            prefix = ta.prefix_hashes(block.data)
            strings = np.zeros(len(block.data) + 1, np.uint32)
            whole = ta.window_hashes(prefix, SHINGLE)
            strings[: len(whole)] = whole >> np.uint64(32)
            short = end - start < SHINGLE
            strings[start[short]] = ta.range_hashes(prefix, start[short], end[short]) >> np.uint64(32)
            # every other range lies between the last string of a line and the next line
            edges = np.stack([start, np.maximum(start, end - SHINGLE) + 1], axis=1).reshape(-1)
            least = [np.minimum.reduceat(strings ^ flip, edges)[::2] for flip in _FLIPS]
            bands = np.empty((block.rows, LEAST), np.uint64)
            for band in range(LEAST):
                key = np.full(block.rows, band, np.uint64)
                for step in BAND:
                    key = ta.mix(key * np.uint64(31) + least[(band + step) % LEAST])
                bands[:, band] = key
            found.append(bands.reshape(-1).view(np.int64))
        keys = pa.array(np.concatenate(found) if found else np.zeros(0, np.int64))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * LEAST, pa.int32()), keys)
        names = [name for name in batch.schema.names if name != "line"]
        yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in names), lists], [*names, "bands"])


def _classes(lines: DataFrame) -> DataFrame:
    """Rows (id, h, check, first, copies, bands): each different line with a number of its own."""
    kept = lines.select("doc", "line_no", "h", "check", "line")
    schema = T.StructType([*kept.schema.fields[:-1], T.StructField("bands", T.ArrayType(T.LongType()))])
    classes = (
        kept.mapInArrow(_bands, schema)
        .groupBy("h", "check")
        .agg(F.min(F.struct("doc", "line_no")).alias("first"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
    )
    return stored(classes.withColumn("id", F.monotonically_increasing_id()), "line-classes")


def _lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    lines = docs.select(F.col(key).alias("doc"), F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
    return lines.where(F.col("line").rlike(r"\S"))


def find_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (doc, line_no) of the lines to drop; lines count from 0.

    Lines end at line feeds.  Lines without a character other than white space
    are never dropped.  In each component of similar lines, the one with the
    least key, then the least number, stays.  Null texts have no lines.
    """
    lines = _lines(docs, key, text).withColumns({"h": F.xxhash64("line"), "check": F.hash("line")})
    classes = _classes(lines)
    members = bucket_members(classes.select(F.col("id").alias("doc"), F.explode("bands").alias("bucket")))
    near = classes.join(members.select(F.col("doc").alias("id")).distinct(), "id").select("id", "h", "check", "first.*")
    compared = lines.join(near, ["doc", "line_no", "h", "check"])
    texts = stored(compared.select(F.col("id").alias("doc"), "line").distinct(), "line-texts")
    members = add_outlines(members, texts.mapInArrow(_outlines, "doc bigint, n_shingles bigint, outline array<bigint>"))
    labels = link_members(members, lambda pairs: similar_pairs(pairs, texts, _sets, PERCENT), PERCENT)
    kept = classes.select("id", "h", "check", "copies", "first")
    if labels is not None:
        linked = stored(kept.join(labels.withColumnRenamed("node", "id"), "id"), "linked-lines")
        first = linked.groupBy("component").agg(F.min("first").alias("first"))
        joined = linked.drop("first").join(first, "component")
        alone = kept.where("copies > 1").join(labels.withColumnRenamed("node", "id"), "id", "left_anti")
        kept = joined.select("h", "check", "first").unionByName(alone.select("h", "check", "first"))
    else:
        kept = kept.where("copies > 1").select("h", "check", "first")
    found = lines.select("doc", "line_no", "h", "check").join(kept, ["h", "check"])
    return found.where(F.struct("doc", "line_no") != F.col("first")).select("doc", "line_no")


def count_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's key, n_lines, n_dropped and dropped (the numbers of the lines to drop)."""
    dropped = find_repeated_lines(docs, key, text).groupBy("doc").agg(F.array_sort(F.collect_list("line_no")).alias("dropped"))
    n_lines = F.coalesce(F.size(F.filter(F.split(text, "\n"), lambda s: s.rlike(r"\S"))), F.lit(0))
    sized = docs.select(F.col(key).alias("doc"), n_lines.cast("bigint").alias("n_lines"))
    none = F.array().cast("array<int>")
    return sized.join(dropped, "doc", "left").select(
        F.col("doc").alias(key),
        "n_lines",
        F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
        F.coalesce("dropped", none).alias("dropped"),
    )


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without repeated lines, with their own columns.

    A document that loses all of its lines is dropped; one that had none stays.
    """
    dropped = find_repeated_lines(docs, key, text).groupBy(F.col("doc").alias("_doc")).agg(F.collect_set("line_no").alias("_dropped"))
    lines = docs.join(dropped, docs[key] == F.col("_doc"), "left").withColumn("_lines", F.split(text, "\n"))
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_dropped")
    rest = F.array_join(F.transform(left, lambda i: F.get("_lines", i)), "\n")
    # a filter pushed below the new text would split the old one again for each line that stays
    joined = fence(lines.withColumn(text, F.when(F.col("_dropped").isNull(), F.col(text)).otherwise(rest)).select(*docs.columns, "_dropped"))
    return joined.where(F.col("_dropped").isNull() | F.col(text).rlike(r"\S")).select(*docs.columns)
