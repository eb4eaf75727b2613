"""Packing of tokenised documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared piece lengths).  Pieces are placed from the longest to the shortest.
Each goes to the open sequence that fits all three and is left with the least
weighted norm of what remains, or else opens a new one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtrial.llm.storage import stored
from logtrial.llm.tokens import encoder

SEQUENCE_TOKENS = 4096
#: Pieces packed together.  A group leaves at most about one sequence partly empty.
GROUP_PIECES = 20_000


def tokenize_pieces(
    docs: DataFrame,
    tokenizer: str,
    key: str = "doc_id",
    text: str = "text",
    end_id: int = 1,
    size: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Pieces (key, piece, start, length, ids) of each document's ids and the end id.

    Only documents of more than ``size`` ids are cut, into pieces of ``size``.
    ``ids`` holds little-endian unsigned 32-bit ids.  A null text is empty and
    so has the end id alone.  ``tokenizer`` is the text of a tokenizer file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value).encode
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                row, piece, ids = [], [], []
                for i, own in enumerate(encode(x.as_py() for x in part.column(text))):
                    own += end
                    cut = [own[j : j + 4 * size] for j in range(0, len(own), 4 * size)]
                    row += [i] * len(cut)
                    piece += range(len(cut))
                    ids += cut
                pieces = np.array(piece)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(key).take(pa.array(row)),
                        pa.array(pieces, pa.int32()),
                        pa.array(pieces * size, pa.int64()),
                        pa.array([len(x) // 4 for x in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    [key, "piece", "start", "length", "ids"],
                )

    schema = T.StructType([docs.schema[key]] + T.StructType.fromDDL("piece int, start bigint, length bigint, ids binary").fields)
    return docs.select(key, text).mapInArrow(run, schema)


def best_fit(lengths: np.ndarray, capacity: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece.

    ``capacity`` and ``weights`` are for tokens, documents and attention cost.
    Every piece must fit an empty sequence.
    """
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    least = lengths.min(initial=capacity[0])
    left = np.empty((1024, 3))
    number = np.empty(1024, np.int64)
    n_open, n = 0, 0
    for i in order:
        need = np.array([1.0, 0.0, 0.0]) * lengths[i] + np.array([0.0, 1.0, float(lengths[i]) ** 2])
        now = left[:n_open]
        after = (now - need) / capacity
        fits = (after >= 0).all(axis=1)
        norm = np.where(fits, (after * after) @ weights, np.inf)
        best = int(norm.argmin()) if n_open else 0
        if not n_open or not fits[best]:
            if n_open == len(left):
                left, number = np.concatenate([left, left]), np.concatenate([number, number])
            best, n_open, n = n_open, n_open + 1, n + 1
            left[best], number[best] = capacity, n - 1
        sequence[i], offset[i] = number[best], capacity[0] - left[best, 0]
        left[best] -= need
        if left[best, 0] < least or left[best, 1] < 1:  # full: the last open one takes its place
            n_open -= 1
            left[best], number[best] = left[n_open], number[n_open]
    return sequence, offset


def pack(
    pieces: DataFrame,
    key: str = "doc_id",
    max_tokens: int = SEQUENCE_TOKENS,
    max_documents: int | None = None,
    max_attention: int | None = None,
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Adds sequence_id and offset (gapless from 0) to each piece.

    By default only the tokens bind.  Pieces are dealt into groups of about
    ``group_pieces`` by a hash, each packed by one task, so no task grows
    with the table.  A piece that no empty sequence can hold raises an error.
    """
    documents, attention = max_documents or max_tokens, max_attention or max_tokens**2
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    groups = max(1, -(-pieces.count() // group_pieces))
    capacity, weight = np.array([max_tokens, documents, attention], float), np.array(weights)

    def run(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy(np.int64)
        if len(lengths) and (lengths.max() > max_tokens or lengths.max() ** 2 > attention):
            raise ValueError(f"a piece of {lengths.max()} tokens fits no sequence")
        sequence, offset = best_fit(lengths, capacity, weight)
        return group.assign(sequence_id=(group["_group"].to_numpy(np.int64) << 32) + sequence, offset=offset).drop(columns="_group")

    schema = T.StructType(pieces.schema.fields + T.StructType.fromDDL("sequence_id bigint, offset bigint").fields)
    return pieces.withColumn("_group", F.pmod(F.xxhash64(key, "piece"), F.lit(groups))).groupBy("_group").applyInPandas(run, schema)


def assemble(packed: DataFrame) -> DataFrame:
    """Sequences (sequence_id, n_tokens, ids) from packed pieces that carry their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), parts.alias("parts")).select(
        "sequence_id", "n_tokens", F.aggregate("parts", F.lit(b""), lambda acc, p: F.concat(acc, p.ids)).alias("ids")
    )
