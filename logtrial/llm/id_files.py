"""Token ids in compact binary files, and back.

A file holds the ids of consecutive documents end to end in blocks of
``BLOCK`` ids.  A block stores its least id, and the differences to it packed at
a width that most of them fit.  The high bits of the others are listed as exceptions.

Layout, all little-endian::

    blocks     least u32, width u8, exceptions u16, packed words u64[],
               exception places u16[], exception high bits u32[]
    documents  keys i64[], numbers of ids u32[]
    index      start of each block u64[]
    footer     documents u64, ids u64, start of the documents u64, magic
"""

from __future__ import annotations

import posixpath
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtrial.llm.storage import stored
from logtrial.llm.tokens import encoder
from logtrial.sources.tables import new_output_dir

BLOCK = 4096
#: Share of a block's ids that must fit the packed width.
FITTING = 0.9
_HEAD, _FOOTER, _MAGIC = struct.Struct("<IBH"), struct.Struct("<QQQ8s"), b"tokenids"


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Blocks of values as words: 64 values of ``width`` bits fill ``width`` words."""
    if not width:
        return np.zeros((len(values), 0), np.uint64)
    lanes = np.ascontiguousarray(values.reshape(-1, 64).T).astype(np.uint64)
    out = np.zeros((width, lanes.shape[1]), np.uint64)
    for i, lane in enumerate(lanes):
        word, shift = divmod(i * width, 64)
        out[word] |= lane << np.uint64(shift)
        if shift + width > 64:
            out[word + 1] |= lane >> np.uint64(64 - shift)
    return np.ascontiguousarray(out.T).reshape(len(values), -1)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    """The values of blocks that ``_pack`` made, one row for each block."""
    lanes = np.ascontiguousarray(words.reshape(-1, width).T) if width else np.zeros((0, 0), np.uint64)
    out = np.zeros((64, words.size // width if width else 0), np.uint32)
    for i in range(64 if width else 0):
        word, shift = divmod(i * width, 64)
        value = lanes[word] >> np.uint64(shift)
        if shift + width > 64:
            value |= lanes[word + 1] << np.uint64(64 - shift)
        out[i] = value & np.uint64((1 << width) - 1)
    return np.ascontiguousarray(out.T).reshape(len(words), BLOCK)


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """The blocks of some ids; the last one is padded with its least id."""
    if not len(ids):
        return []
    rows = -(-len(ids) // BLOCK)
    table = np.full(rows * BLOCK, ids[(rows - 1) * BLOCK :].min(), np.uint32)
    table[: len(ids)] = ids
    table = table.reshape(rows, BLOCK)
    least = table.min(axis=1)
    table = table - least[:, None]
    fitting = np.partition(table, int(BLOCK * FITTING), axis=1)[:, int(BLOCK * FITTING)]
    widths = np.ceil(np.log2(fitting.astype(np.float64) + 1)).astype(np.int64)
    out: list[bytes] = [b""] * rows
    for width in map(int, np.unique(widths)):
        which = np.flatnonzero(widths == width)
        own = table[which]
        packed = _pack(own & np.uint32((1 << width) - 1), width)
        high = own >> np.uint32(width) if width < 32 else np.zeros_like(own)
        for i, block in enumerate(which):
            odd = np.flatnonzero(high[i])
            out[block] = b"".join(
                [_HEAD.pack(least[block], width, len(odd)), packed[i].tobytes(), odd.astype("<u2").tobytes(), high[i][odd].astype("<u4").tobytes()]
            )
    return out


def decode_blocks(data: bytes, starts: np.ndarray) -> np.ndarray:
    """Ids of the blocks that start at these places of ``data``."""
    heads = [_HEAD.unpack_from(data, s) for s in starts]
    widths = np.array([h[1] for h in heads], np.int64)
    out = np.zeros((len(starts), BLOCK), np.uint32)
    for width in map(int, np.unique(widths)):
        which = np.flatnonzero(widths == width)
        if width:
            words = np.stack([np.frombuffer(data, "<u8", BLOCK * width // 64, starts[i] + _HEAD.size) for i in which])
            out[which] = _unpack(words, width)
    for i, (least, width, odd) in enumerate(heads):
        at = int(starts[i]) + _HEAD.size + BLOCK * width // 8
        if odd:
            out[i, np.frombuffer(data, "<u2", odd, at)] |= np.frombuffer(data, "<u4", odd, at + 2 * odd) << np.uint32(width)
        out[i] += np.uint32(least)
    return out.reshape(-1)


class _Writer:
    """One file, written block by block; memory doesn't grow with its ids."""

    def __init__(self, out):
        self.out, self.keys, self.sizes, self.starts = out, [], [], []
        self.rest, self.waiting, self.at = [], 0, 0

    def add(self, key: int, ids: bytes) -> None:
        self.keys.append(key)
        self.sizes.append(len(ids) // 4)
        self.rest.append(ids)
        self.waiting += len(ids)
        if self.waiting >= 256 * 4 * BLOCK:
            self._flush(whole=True)

    def _flush(self, whole: bool) -> None:
        ids = b"".join(self.rest)
        cut = len(ids) // (4 * BLOCK) * 4 * BLOCK if whole else len(ids)
        self.rest, self.waiting = [ids[cut:]], len(ids) - cut
        for block in encode_blocks(np.frombuffer(ids, "<u4", cut // 4)):
            self.starts.append(self.at)
            self.at += self.out.write(block)

    def close(self) -> None:
        self._flush(whole=False)
        for values, kind in ((self.keys, "<i8"), (self.sizes, "<u4"), (self.starts, "<u8")):
            self.out.write(np.array(values, kind).tobytes())
        self.out.write(_FOOTER.pack(len(self.keys), sum(self.sizes), self.at, _MAGIC))


def read_file(source) -> Iterator[tuple[int, bytes]]:
    """Keys and ids of the documents of one open file, in its order."""
    size = source.size()
    source.seek(size - _FOOTER.size)
    documents, ids, at, magic = _FOOTER.unpack(source.read(_FOOTER.size))
    if magic != _MAGIC:
        raise ValueError("not a file of token ids")
    source.seek(at)
    tail = source.read(size - _FOOTER.size - at)
    keys = np.frombuffer(tail, "<i8", documents)
    sizes = np.frombuffer(tail, "<u4", documents, 8 * documents)
    starts = np.append(np.frombuffer(tail, "<u8", -(-ids // BLOCK), 12 * documents), at).astype(np.int64)
    buffer, first, left = b"", 0, ids
    for key, n in zip(keys.tolist(), sizes.tolist()):
        parts = [buffer]
        have = len(buffer)
        while have < 4 * n:
            last = min(first + 256, len(starts) - 1)
            source.seek(int(starts[first]))
            found = decode_blocks(source.read(int(starts[last] - starts[first])), starts[first:last] - starts[first])[:left]
            parts.append(found.astype("<u4").tobytes())
            have, left, first = have + len(parts[-1]), left - len(found), last
        buffer = b"".join(parts) if len(parts) > 1 else buffer
        yield key, buffer[: 4 * n]
        buffer = buffer[4 * n :]


def write_ids(docs: DataFrame, tokenizer: str, folder: str, key: str = "doc_id", text: str = "text", end_id: int = 2) -> DataFrame:
    """Write the ids of all documents into files in ``folder`` and list the files.

    Returns (path, first, last, n_ids): the files of the finished tasks with
    their range of keys.  Files follow the order of the integer ``key``, as do the
    documents in them.  Each document ends with ``end_id``; a null text has that
    alone.  ``folder`` must be shared by all machines.  A task that is lost and
    run again writes another file, and only the listed ones count.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = FileSystem.from_uri(folder)
        encode, path, writer = encoder(shared.value).encode, f"ids-{uuid.uuid4().hex}.bin", None
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                if writer is None:
                    files.create_dir(base, recursive=True)
                    writer = _Writer(files.open_output_stream(posixpath.join(base, path)))
                for own, ids in zip(part.column("key").to_pylist(), encode(x.as_py() for x in part.column("body"))):
                    writer.add(own, ids + end)
        if writer is not None:
            writer.close()
            writer.out.close()
            row = {"path": [path], "first": [writer.keys[0]], "last": [writer.keys[-1]], "n_ids": [sum(writer.sizes)]}
            yield pa.RecordBatch.from_pydict(row)

    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("body"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key")
    return stored(ordered.mapInArrow(run, "path string, first bigint, last bigint, n_ids bigint"), "id-files")


def read_ids(files: DataFrame, folder: str) -> DataFrame:
    """Documents (key, start, ids) of the listed files; start counts the ids before."""
    before = F.coalesce(F.sum("n_ids").over(Window.orderBy("first", "last", "path").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = FileSystem.from_uri(folder)
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist()):
                rows: dict[str, list] = {"key": [], "start": [], "ids": []}
                held = 0
                with store.open_input_file(posixpath.join(base, path)) as source:
                    for key, ids in read_file(source):
                        for name, value in zip(rows, (key, start, ids)):
                            rows[name].append(value)
                        start, held = start + len(ids) // 4, held + len(ids)
                        if held > 4 << 20:
                            yield pa.RecordBatch.from_pydict(rows)
                            rows, held = {name: [] for name in rows}, 0
                if rows["key"]:
                    yield pa.RecordBatch.from_pydict(rows)

    # one file for each task: the list itself is small
    placed = files.withColumn("before", before).select("path", "before").repartition(max(1, files.count()))
    return placed.mapInArrow(run, "key bigint, start bigint, ids binary")


def round_trip(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the ids to a new folder on shared storage and read the documents back."""
    folder = new_output_dir(docs.sparkSession, "token-ids")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    return read_ids(write_ids(docs, tokenizer, folder, key, text), folder).withColumnRenamed("key", key)
