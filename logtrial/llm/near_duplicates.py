"""Near-duplicate documents: SuperMinHash signatures, banding, exact check, union-find.

1. Tasks hash the word shingles of whole texts and reduce each distinct set to a
   SuperMinHash signature, cut into bands.
2. Documents with equal sets form classes; one member stands for each.
3. Representatives that share a band are candidates.  In each band bucket a few
   pivots are compared with all members of other components; with every round
   there are more pivots, until no bucket holds an untested pair from two
   components.  So no link is lost within a bucket, and a bucket of
   thousands of copies takes thousands of comparisons, not millions.
   Pairs whose sets must differ too much, judging by a bit vector of each, are left out.
4. Links are confirmed on the full shingle sets, and components joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtrial.llm import text_arrays as ta
from logtrial.llm.linking import WORDS, add_outlines, bucket_members, link_members, set_outlines, similar_pairs
from logtrial.llm.storage import stored

#: 24 bands of 4 ranks miss a pair of similarity 0.8 with a probability of 3 in a million.
BANDS, BAND_RANKS = 24, 4


def _random(seed: np.ndarray, step: int) -> np.ndarray:
    return ta.mix(seed + np.uint64((step * 2 + 1) * 0x632BE59BD9B4E019 & (1 << 64) - 1))


def super_minhash(row: np.ndarray, element: np.ndarray, rows: int, size: int) -> np.ndarray:
    """Signatures (rows x size) of sets given as distinct elements sorted by row.

    Every element walks a random permutation of the positions and offers rank
    ``j + u`` to the j-th of them.  The walk of a set ends once all of its
    positions hold ranks under j, which later offers can't beat; large sets
    end after the first step.  All sets walk in step.
    """
    out = np.full((rows, size), np.inf)
    order = None
    for j in range(size):
        r = _random(element, j)
        rank = j + (r >> np.uint64(11)).astype(np.float64) / 2.0**53
        other = j + (ta.mix(r) % np.uint64(size - j)).astype(np.int64)
        if order is None:
            place = other
        else:
            i = np.arange(len(row))
            place = order[i, other].astype(np.int64)
            order[i, other] = order[:, j]
            order[i, j] = place
        np.minimum.at(out.reshape(-1), row * size + place, rank)
        going = out.max(axis=1) >= j + 1
        going = going[row]
        if not going.any():
            break
        if order is None:
            order = np.broadcast_to(np.arange(size, dtype=np.int16), (int(going.sum()), size)).copy()
            i = np.arange(len(order))
            order[i, other[going]] = 0
            order[i, 0] = other[going]
        else:
            order = order[going]
        row, element = row[going], element[going]
    return out


def _sets(block: ta.Block, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row; a text of fewer words is one shingle."""
    words = ta.words(block, ta.NOT_SPACE, lower=True)
    first, h = ta.shingle_hashes(words, shingle)
    row = words.row[first]
    n = np.bincount(words.row, minlength=block.rows)
    for size in range(1, shingle):
        few, whole = ta.shingle_hashes(words, size)
        only = n[words.row[few]] == size
        row, h = np.concatenate([row, words.row[few][only]]), np.concatenate([h, whole[only]])
    order = np.lexsort((h, row))
    row, h = row[order], h[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (row[1:] != row[:-1])
    return row[new], h[new]


def _sketch(batches: Iterator[pa.RecordBatch], key: str, text: str, shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in ta.blocks(batch.column(text)):
            row, h = _sets(block, shingle)
            n = np.bincount(row, minlength=block.rows)
            ends = np.concatenate([[0], np.cumsum(n)])
            totals = []
            for salted in (ta.mix(h), ta.mix(h ^ np.uint64(0x5851F42D4C957F2D))):
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(salted, dtype=np.uint64)])
                totals.append((total[ends[1:]] - total[ends[:-1]]).view(np.int64))
            ranks = super_minhash(row, h, block.rows, BANDS * BAND_RANKS)
            ranks = np.where(np.isinf(ranks), 0, ranks).view(np.uint64).reshape(block.rows, BANDS, BAND_RANKS)
            bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (block.rows, BANDS)).copy()
            for i in range(BAND_RANKS):
                bands = ta.mix(bands * np.uint64(31) + ranks[:, :, i])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(key).slice(block.first, block.rows),
                    pa.array(n, pa.int64()),
                    *(pa.array(x) for x in totals),
                    *(
                        pa.ListArray.from_arrays(pa.array(np.arange(block.rows + 1) * size, pa.int32()), pa.array(values.view(np.int64)))
                        for size, values in ((WORDS, set_outlines(row, h, block.rows)), (BANDS, bands.reshape(-1)))
                    ),
                ],
                ["doc", "n_shingles", "set_a", "set_b", "outline", "bands"],
            )


def _linked(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The candidate pairs whose full sets are similar enough."""
    return similar_pairs(pairs, texts, lambda block: _sets(block, shingle), percent)


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row for each document: its key, n_shingles, component_id and kept.

    Documents are linked if their sets of ``shingle``-word runs (white space
    ends words, A-Z lower-cased) have a Jaccard similarity of ``percent``
    hundredths or more.  ``component_id`` is the least key reachable over links,
    and ``kept`` marks the document with that key.  Null, empty and wordless
    texts have no set and are components of their own.  Keys must be unique;
    of rows that share a key, each gets that key's component.
    """
    sketches = stored(
        docs.select(F.col(key).alias("_doc"), F.col(text).alias("_text")).mapInArrow(
            lambda batches: _sketch(batches, "_doc", "_text", shingle),
            f"doc {docs.schema[key].dataType.simpleString()}, n_shingles bigint, set_a bigint, set_b bigint, outline array<bigint>, bands array<bigint>",
        ),
        "sketches",
    )
    classes = stored(
        sketches.where("n_shingles > 0")
        .groupBy("n_shingles", "set_a", "set_b")
        .agg(F.min_by(F.struct("doc", "outline", "bands"), "doc").alias("first"))
        .select("n_shingles", "set_a", "set_b", "first.*"),
        "set-classes",
    )
    members = bucket_members(classes.select("doc", F.explode("bands").alias("bucket")))
    members = add_outlines(members, classes.select("doc", "n_shingles", "outline"))
    texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("body")).join(members.select("doc").distinct(), "doc")
    texts = stored(texts, "candidates")
    labels = link_members(members, lambda pairs: _linked(pairs, texts, shingle, percent), percent)
    least = classes.select("n_shingles", "set_a", "set_b", F.col("doc").alias("node"))
    if labels is not None:
        least = least.join(labels, "node", "left").select("n_shingles", "set_a", "set_b", F.coalesce("component", "node").alias("component"))
    else:
        least = least.withColumnRenamed("node", "component")
    out = sketches.join(least, ["n_shingles", "set_a", "set_b"], "left").select(
        F.col("doc").alias(key), "n_shingles", F.coalesce("component", "doc").alias("component_id")
    )
    return out.withColumn("kept", F.col(key) == F.col("component_id"))
