"""Removal of long byte strings that occur more than once in a corpus.

The classes of equal strings are found by doubling, as when a suffix array is
built: positions get the rank of the short string that starts there, ranks are
refined at growing lengths, and positions drop out once their string is unique.
Two measures keep this far below one row for each byte of text:

* Only sampled positions are ranked.  Each ``LENGTH``-byte window is represented
  by the least of the ranks inside it, so equal windows have equal
  representatives, and a run of windows with one representative is one row.
* A rank is a 64-bit fingerprint of the string, so it needs no global sort.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtrial.llm import text_arrays as ta
from logtrial.llm.storage import stored

LENGTH = 200
#: Lengths of the ranked strings.  At the last one, every window is decided.
RANKED = (50, 100, 150, 180, LENGTH)


def _least_in_window(ranks: np.ndarray, width: int) -> np.ndarray:
    step = 1
    while 2 * step <= width:
        ranks = np.minimum(ranks[:-step], ranks[step:])
        step *= 2
    return np.minimum(ranks[: len(ranks) - (width - step)], ranks[width - step :])


def _window_runs(block: ta.Block, ranked: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one representative, and windows that repeat within a run.

    Returns first and last window, representative and fingerprint of each run's
    text, then first and last window of the ranges already known to repeat.
    """
    none = np.zeros(0, np.int64)
    if len(block.data) < LENGTH:
        return none, none, none.view(np.uint64), none.view(np.uint64), none, none
    prefix = ta.prefix_hashes(block.data)
    width = LENGTH - ranked + 1
    ranks = ta.window_hashes(prefix, ranked)
    least = _least_in_window(ranks, width)
    inner = block.offsets[1:-1]
    across = ta.covered(np.minimum(np.maximum(inner - LENGTH + 1, 0), len(least)), np.minimum(inner, len(least)), len(least))
    window = np.flatnonzero(~across)
    if not len(window):
        return none, none, none.view(np.uint64), none.view(np.uint64), none, none
    rank = least[window]
    new = np.ones(len(window), bool)
    new[1:] = (rank[1:] != rank[:-1]) | (window[1:] != window[:-1] + 1)
    run = np.cumsum(new) - 1
    # a run that holds its representative twice may repeat itself: keep the first of its equal windows
    begins, within = np.flatnonzero(new), np.lib.stride_tricks.sliding_window_view(ranks, width)
    ends = np.append(begins[1:], len(window)) - 1
    leftmost = window[begins] + np.argmax(within[window[begins]] == rank[begins, None], axis=1)
    rightmost = window[ends] + width - 1 - np.argmax(within[window[ends], ::-1] == rank[begins, None], axis=1)
    looped = (leftmost != rightmost)[run]
    known_first, known_last = none, none
    if looped.any():
        own = window[looped]
        again, before = ta.repeats(run[looped], ta.range_hashes(prefix, own, own + LENGTH))
        a, b = ta.runs(again, run[looped])
        known_first, known_last = own[a], own[b - 1]
        keep = np.ones(len(window), bool)
        keep[np.flatnonzero(looped)[before]] = False
        window, rank, run = window[keep], rank[keep], run[keep]
        new = np.ones(len(window), bool)
        new[1:] = (run[1:] != run[:-1]) | (window[1:] != window[:-1] + 1)
        begins = np.flatnonzero(new)
        ends = np.append(begins[1:], len(window)) - 1
    first, last = window[begins], window[ends]
    return first, last, rank[begins], ta.range_hashes(prefix, first, last + LENGTH), known_first, known_last


def _rank(batches: Iterator[pa.RecordBatch], ranked: int, with_text: bool) -> Iterator[pa.RecordBatch]:
    """Rows of window runs for pieces of text (doc, at, body).

    ``known`` rows are ranges that repeat for certain.
    """
    for batch in batches:
        for block in ta.blocks(batch.column("body")):
            first, last, rank, whole, known_first, known_last = _window_runs(block, ranked)
            known = np.arange(len(first) + len(known_first)) >= len(first)
            first, last = np.concatenate([first, known_first]), np.concatenate([last, known_last])
            row = np.searchsorted(block.offsets, first, "right") - 1
            shift = batch.column("at").slice(block.first, block.rows).to_numpy()[row] - block.offsets[row]
            spread = ta.mix(known_first.astype(np.uint64))
            out = [
                batch.column("doc").take(pa.array(row + block.first)),
                pa.array(first + shift, pa.int64()),
                pa.array(last + shift, pa.int64()),
                *(pa.array(np.concatenate([x, spread]).view(np.int64)) for x in (rank, whole)),
                pa.array(known),
            ]
            names = ["doc", "first", "last", "rank", "whole", "known"]
            if with_text:
                data = block.data.tobytes()
                out.append(pa.array([None if k else data[a : b + LENGTH] for a, b, k in zip(first, last, known)], pa.binary()))
                names.append("body")
            yield pa.RecordBatch.from_arrays(out, names)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The undecided pieces (doc, at, body) of whole texts."""
    for batch in batches:
        for i in range(len(batch)):
            data = (batch.column("body")[i].as_py() or "").encode()
            places = batch.column("places")[i].as_py()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.repeat(batch.column("doc")[i], len(places)),
                    pa.array([p["first"] for p in places], pa.int64()),
                    pa.array([data[p["first"] : p["last"] + LENGTH] for p in places], pa.binary()),
                ],
                ["doc", "at", "body"],
            )


def _decide_all(ranked: DataFrame) -> DataFrame:
    """Marks runs that repeat for certain (``known``) and those that longer strings must decide (``open``).

    A run whose representative is unique has no equal anywhere and is left out.
    Runs of equal text repeat; one of them stays open if others share only part
    of it.  Counts are combined before the shuffle, so a passage that fills a
    third of the corpus costs one row for each task.
    """
    repeated = ranked.where("not known").groupBy("rank").agg(F.count("*").alias("n_rank")).where("n_rank > 1")
    alive = stored(ranked.join(repeated, "rank", "left").where("known or n_rank is not null").drop("n_rank"), "repeated-ranks")
    texts = alive.where("not known").groupBy("rank", "whole").agg(F.count("*").alias("n"), F.min(F.struct("doc", "first")).alias("one"))
    mixed = texts.groupBy("rank").agg(F.count("*").alias("kinds"))
    judged = alive.join(texts.join(mixed, "rank"), ["rank", "whole"], "left")
    is_open = ~F.col("known") & (F.col("kinds") > 1) & ((F.col("n") == 1) | (F.struct("doc", "first") == F.col("one")))
    return judged.select("doc", "first", "last", (F.col("known") | (F.col("n") > 1)).alias("known"), is_open.alias("open"))


def _decide_open(ranked: DataFrame) -> DataFrame:
    """The same for open runs that carry their text, which is moved only once.

    Equal texts were reduced to one before, so a group holds different texts only.
    """
    same_rank, same_text = Window.partitionBy("rank"), Window.partitionBy("rank", "whole")
    counted = ranked.repartition("rank").withColumns(
        {"n": F.count("*").over(same_text), "nth": F.row_number().over(same_text.orderBy("doc", "first"))}
    )
    counted = counted.withColumns({"low": F.min("whole").over(same_rank), "high": F.max("whole").over(same_rank)})
    is_open = ~F.col("known") & (F.col("low") != F.col("high")) & (F.col("nth") == 1)
    judged = counted.withColumns({"known": F.col("known") | (F.col("n") > 1), "open": is_open}).where("known or open")
    if "body" in ranked.columns:
        judged = judged.withColumn("body", F.when(F.col("open"), F.col("body")))
    return judged.drop("rank", "whole", "n", "nth", "low", "high")


def find_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Byte ranges (doc, first, last) of window starts whose ``LENGTH`` bytes occur elsewhere too."""
    kind = docs.schema[key].dataType.simpleString()
    row = f"doc {kind}, first bigint, last bigint, rank bigint, whole bigint, known boolean"
    texts = docs.select(F.col(key).alias("doc"), F.lit(0).cast("bigint").alias("at"), F.col(text).alias("body"))
    judged = stored(_decide_all(texts.mapInArrow(lambda b: _rank(b, RANKED[0], False), row)), "repeats")
    found = [judged]
    places = judged.where("open").groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("places"))
    pieces = texts.drop("at").join(places, "doc").mapInArrow(_pieces, f"doc {kind}, at bigint, body binary")
    for ranked in RANKED[1:]:
        final = ranked == LENGTH
        runs = pieces.mapInArrow(lambda b, r=ranked, f=final: _rank(b, r, not f), row + ("" if final else ", body binary"))
        judged = stored(_decide_open(runs), "repeats")
        found.append(judged)
        pieces = judged.where("open").select("doc", F.col("first").alias("at"), *([] if final else ["body"]))
    return reduce(DataFrame.unionByName, (f.where("known").select("doc", "first", "last") for f in found))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in ta.blocks(batch.column("body"), 1 << 22):
            places = batch.column("places").slice(block.first, block.rows)
            row = np.repeat(np.arange(block.rows), np.asarray(places.value_lengths().fill_null(0)))
            flat = places.flatten()
            first, last = (np.asarray(flat.field(i)) + block.offsets[row] for i in (0, 1))
            gone = ta.covered(first, last + LENGTH, len(block.data))
            place = np.searchsorted(block.offsets, np.arange(len(gone)), "right") - 1
            start, end = ta.runs(gone, place)
            total = np.concatenate([[0], np.cumsum(gone)])
            kept = block.data[~gone].tobytes()
            at = block.offsets - total[block.offsets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc").slice(block.first, block.rows),
                    pa.array(np.diff(block.offsets), pa.int64()),
                    pa.array(np.diff(total[block.offsets]), pa.int64()),
                    pa.array(np.bincount(place[start], minlength=block.rows), pa.int64()),
                    pa.array([kept[a:b] for a, b in zip(at[:-1], at[1:])], pa.binary()),
                ],
                ["doc", "n_bytes", "n_removed", "n_spans", "kept"],
            )


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: its key, n_bytes, n_removed, n_spans and kept.

    Every byte covered by a ``LENGTH``-byte string that also starts at another
    place, in the same text or another, is removed.  Strings never cross
    documents.  ``kept`` holds the remaining UTF-8 bytes; a cut may fall inside a
    character.  A null text is empty, and shorter texts stay whole.  Keys must be
    unique and not null.
    """
    places = find_repeats(docs, key, text).groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("places"))
    texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("body")).join(places, "doc", "left")
    kind = docs.schema[key].dataType.simpleString()
    cut = texts.mapInArrow(_cut, f"doc {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return cut.withColumnRenamed("doc", key)
