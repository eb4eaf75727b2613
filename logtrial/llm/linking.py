"""From shared band buckets to components of similar items, without all pairs of a bucket."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtrial.llm import text_arrays as ta
from logtrial.llm.components import connected_components
from logtrial.llm.storage import stored

#: How many times as many members of each bucket are compared in the next round.
STEP = 64
#: 64-bit words in the outline of a set.
WORDS = 16
#: Bytes of the texts whose sets are compared together.
PART_BYTES = 1 << 18

#: Takes a block of texts and returns the row and hash of each text's different elements.
Sets = Callable[[ta.Block], tuple[np.ndarray, np.ndarray]]


def bucket_members(placed: DataFrame) -> DataFrame:
    """The rows of ``placed`` (bucket, doc, ...) in buckets with two members or more, with the bucket's size."""
    sized = placed.withColumn("size", F.count("*").over(Window.partitionBy("bucket")))
    return stored(sized.where("size > 1"), "buckets")


def outline(*elements: str) -> Column:
    """Aggregates the different hashed elements of a set to its outline.

    Each element flips one bit, so two outlines differ in at most as many bits as
    their sets differ in elements.  A row may have several elements; null is none.
    """
    none = F.lit(0).cast("bigint")

    def flips(element: str, i: int) -> Column:
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftright(element, 4).bitwiseAND(63).cast("int"))
        return F.when(F.col(element).bitwiseAND(WORDS - 1) == i, bit).otherwise(none)

    return F.array(*(F.bit_xor(reduce(Column.bitwiseXOR, (flips(element, i) for element in elements))) for i in range(WORDS)))


def set_outlines(row: np.ndarray, h: np.ndarray, rows: int) -> np.ndarray:
    """The outline of each row's different elements, end to end, as ``outline`` makes them from columns."""
    out = np.zeros(rows * WORDS, np.uint64)
    np.bitwise_xor.at(out, row * WORDS + (h % np.uint64(WORDS)).astype(np.int64), np.uint64(1) << (h // np.uint64(WORDS) % np.uint64(64)))
    return out


def _overlap(batches: Iterator[pa.RecordBatch], sets: Sets) -> Iterator[pa.RecordBatch]:
    """Sizes of the intersection and union of the two texts' sets in each row."""
    for batch in batches:
        step = max(1, len(batch) * PART_BYTES // (batch.nbytes + 1))
        for at in range(0, len(batch), step):
            part = batch.slice(at, step)
            keys, sizes = [], []
            for side in ("text_a", "text_b"):
                found = [(row + block.first, h) for block in ta.blocks(part.column(side)) for row, h in [sets(block)]]
                row, h = (np.concatenate(x) for x in zip(*found))
                keys.append((row, h))
                sizes.append(np.bincount(row, minlength=len(part)))
            row, h = (np.concatenate(x) for x in zip(*keys))
            key = ta.row_keys(row, h)
            order = np.argsort(key)
            key = key[order]
            both = np.bincount(row[order[1:]][key[1:] == key[:-1]], minlength=len(part))
            yield pa.RecordBatch.from_arrays(
                [part.column("a"), part.column("b"), pa.array(both, pa.int64()), pa.array(sizes[0] + sizes[1] - both, pa.int64())],
                ["a", "b", "n_both", "n_either"],
            )


def similar_pairs(pairs: DataFrame, texts: DataFrame, sets: Sets, percent: int) -> DataFrame:
    """The candidate pairs (a, b) whose full sets, made from ``texts`` (doc, text), are similar enough."""
    kind = texts.schema["doc"].dataType.simpleString()
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    measured = both.mapInArrow(lambda batches: _overlap(batches, sets), f"a {kind}, b {kind}, n_both bigint, n_either bigint")
    return measured.where(100 * F.col("n_both") >= percent * F.col("n_either")).select("a", "b")


def add_outlines(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Adds the columns of ``sets`` (doc, n_shingles, outline) to the members, and their ``weight``.

    A member that shares buckets with many others is in the middle of a group; its weight is high.
    """
    weight = members.groupBy("doc").agg(F.sum("size").alias("weight"))
    return stored(members.join(sets.join(weight, "doc"), "doc"), "buckets")


def _able(percent: int) -> Column:
    """Whether a member and a pivot can be linked, judging by the sizes and outlines of their sets."""
    bits = sum((F.bit_count(F.get("outline", F.lit(i)).bitwiseXOR(F.get("pivot_outline", F.lit(i)))) for i in range(WORDS)), F.lit(0))
    differ = F.greatest(bits.cast("bigint"), F.abs(F.col("n_shingles") - F.col("n_pivot")))
    # of two sets that are similar enough, only this share of their summed sizes can be in one set alone
    return (100 + percent) * differ <= (100 - percent) * (F.col("n_shingles") + F.col("n_pivot"))


def link_members(members: DataFrame, confirm: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame | None:
    """Components (node, component) over the confirmed links within all buckets, or None without links.

    ``members`` comes from ``add_outlines``.  ``confirm`` takes candidate pairs
    (a, b) and returns those that are linked.  In each round, the next
    members of every bucket, those of the highest weight first, are compared with those
    members that aren't yet in the same component.  So the middle of a group takes
    in most of it at once.  Pairs whose outlines differ too much can't be
    linked and are never written.  A bucket is done when it is one
    component or all of its members were compared.
    """
    labels, done, upto = None, 0, 1
    largest = members.agg(F.max("size")).first()[0] or 0
    while done + 1 < largest:
        placed = members.where(F.col("size") > done + 1)
        if labels is None:
            placed = placed.withColumn("component", F.col("doc"))
        else:
            placed = placed.join(labels.withColumnRenamed("node", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
            split = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
            placed = placed.join(split.select("bucket"), "bucket")
        order = Window.partitionBy("bucket").orderBy(F.desc("weight"), F.xxhash64("doc"), "doc")
        pivots = (
            placed.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= upto)
            .where(F.col("rank") > done)
            .select(
                "bucket",
                F.col("doc").alias("pivot"),
                F.col("component").alias("pivot_component"),
                F.col("n_shingles").alias("n_pivot"),
                F.col("outline").alias("pivot_outline"),
            )
        )
        pairs = placed.join(pivots, "bucket").where((F.col("component") != F.col("pivot_component")) & _able(percent))
        pairs = stored(pairs.select(F.least("doc", "pivot").alias("a"), F.greatest("doc", "pivot").alias("b")).distinct(), "pairs")
        if not pairs.isEmpty():
            links = stored(confirm(pairs), "similar")
            if not links.isEmpty():
                # earlier components go in as stars, so that only new links take work
                known = links if labels is None else links.unionByName(labels.select(F.col("node").alias("a"), F.col("component").alias("b")))
                labels = stored(connected_components(known, "a", "b"), "components")
        elif placed.isEmpty():
            break
        done, upto = upto, upto * STEP
    return labels
