"""Repair of chat conversations whose turns are lost, repeated, cut off or mislabelled.

A sound conversation is empty or has an optional system turn, then pairs of a user
and an assistant turn.  The cheapest edits that give one are a lightest derivation:
an item says that the first ``i`` turns are dealt with and which role came last, and
each edit derives the next item at a cost.  An agenda pops items by (cost, edits
so far).  Both only grow along a derivation, so a popped item is final, and the
search ends when the goal is popped.

Long conversations are cut into blocks.  Tasks derive the lightest edits of each
block from each role that may precede it, and one pass joins these derivations.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, REROLE, INSERT, CUT_OFF = 2, 1, 5, 5
#: States of a repaired conversation: nothing yet, and after a system, user or assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (EMPTY, ASSISTANT)
#: State after a turn whose role starts with the letter.
AFTER = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The role that an edit writes in each state, and the state after it.
WRITES = {EMPTY: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
#: No ending is cheaper from one state than from another by more than this: a lone system turn needs a pair.
MAX_LEAD = 2 * INSERT

#: Turn numbers that a task of a long conversation covers, and turns in a block.
SPAN, BLOCK = 1024, 256
_SPACE = " \t\n\v\f\r"

REPORT = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"
_ARROW_REPORT = pa.struct([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (c.split() for c in REPORT.split(", "))])
_ARROW_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


class Turn(NamedTuple):
    number: int | None
    role: str
    text: str
    fault: str | None


class Block(NamedTuple):
    """Successive turns of a conversation; ``paths`` has the lightest edits from each state, if known."""

    turns: list[Turn]
    paths: list[dict[int, tuple[int, str]]] | None


def lightest(turns: list[Turn], state: int, last: bool = False) -> dict[int, tuple[int, str]]:
    """(cost, edits) of the lightest derivation of each state after ``turns``.

    Edits are Keep, Delete, Rerole and Insert, by initial.  With ``last``, the search
    ends at the lightest complete conversation.
    """
    found: dict[int, tuple[int, str]] = {}
    final: set[tuple[int, int]] = set()
    agenda = [(0, "", 0, state)]
    while agenda:
        cost, edits, i, state = heapq.heappop(agenda)
        if (i, state) in final:
            continue
        final.add((i, state))
        role, written = WRITES[state]
        if i == len(turns):
            if not last:
                found[state] = cost, edits
            elif state in COMPLETE:
                return {state: (cost, edits)}
        else:
            turn = turns[i]
            heapq.heappush(agenda, (cost + DELETE, edits + "D", i + 1, state))
            if turn.fault not in ("blank", "duplicate"):
                kept = cost + (CUT_OFF if turn.fault else 0)
                after = AFTER.get((state, turn.role[:1]))
                if after is not None:
                    heapq.heappush(agenda, (kept, edits + "K", i + 1, after))
                heapq.heappush(agenda, (kept + REROLE, edits + "R", i + 1, written))
        heapq.heappush(agenda, (cost + INSERT, edits + "I", i, written))
    return found


def apply_edits(turns: list[Turn], edits: str, state: int) -> list[tuple[str, str]]:
    """Role and text of the turns that ``edits`` leave or add, from ``state`` on."""
    out, rest = [], iter(turns)
    for edit in edits:
        turn = next(rest) if edit != "I" else None
        if edit == "D":
            continue
        role, after = WRITES[state]
        if edit == "K":
            role, after = turn.role, AFTER[state, turn.role[:1]]
        out.append((role, turn.text if turn else ""))
        state = after
    return out


def _fault(role: str, text: str, seen: set[bytes], again: bool) -> str | None:
    shown = text.rstrip(_SPACE)
    if not shown:
        return "blank"
    key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
    if again or key in seen:
        return "duplicate"
    seen.add(key)
    return None if shown[-1] in ".!?" else "truncated"


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _blocks(rows: Iterable[tuple]) -> Iterator[list[Turn]]:
    """The turns of one task's share of a conversation, in blocks."""
    seen: set[bytes] = set()
    block: list[Turn] = []
    for _, _, number, role, text, again in rows:
        block.append(Turn(number, role, text, _fault(role, text, seen, again)))
        if len(block) == BLOCK:
            yield block
            block = []
    if block:
        yield block


class _Repair:
    """Joins the blocks of one conversation and reports on it.

    Edits are settled as soon as all states worth keeping share them, so that
    only a few blocks are held at once.
    """

    def __init__(self) -> None:
        self.live = {EMPTY: (0, "")}
        self.waiting: list[tuple[list[Turn], dict[int, tuple[int, str]]]] = []
        self.audit: list[str] = []
        self.digest, self.separator = hashlib.sha256(), ""
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.least = self.number = self.role = None
        self.distinct = 0

    def _count(self, turns: list[Turn]) -> None:
        for turn in turns:
            if turn.fault:
                self.counts[turn.fault] += 1
            role = turn.role[:1]
            self.counts["illegal"] += self.role is not None and self.role + role not in ("su", "ua", "au")
            self.role = role
            if turn.number is not None and turn.number != self.number:
                self.least = turn.number if self.least is None else self.least
                self.number, self.distinct = turn.number, self.distinct + 1

    def add(self, block: Block, last: bool) -> list[tuple[str, str]]:
        """Takes the next block; returns the repaired turns that are settled by it."""
        self._count(block.turns)
        best: dict[int, tuple[int, str]] = {}
        origin: dict[int, tuple[int, str]] = {}
        for before, (cost, edits) in self.live.items():
            paths = block.paths[before] if block.paths else lightest(block.turns, before, last)
            for after, (more, own) in paths.items():
                total = cost + more, edits + own
                if (after in COMPLETE or not last) and (after not in best or total < best[after]):
                    best[after], origin[after] = total, (before, own)
        low = min(best.values())
        self.live = {s: v for s, v in best.items() if (v == low if last else v[0] <= low[0] + MAX_LEAD)}
        self.waiting.append((block.turns, origin))
        return self._settle()

    def _settle(self) -> list[tuple[str, str]]:
        states, i = set(self.live), len(self.waiting)
        while len(states) > 1:
            i -= 1
            states = {self.waiting[i][1][state][0] for state in states}
        chosen, state = [], states.pop()
        for turns, origin in reversed(self.waiting[:i]):
            state, edits = origin[state]
            chosen.append((turns, edits, state))
        self.waiting = self.waiting[i:]
        out: list[tuple[str, str]] = []
        for turns, edits, state in reversed(chosen):
            self.audit.append(edits)
            out += apply_edits(turns, edits, state)
        done = sum(len(edits) for _, edits, _ in chosen)
        self.live = {s: (cost, edits[done:]) for s, (cost, edits) in self.live.items()}
        for role, text in out:
            self.digest.update(f"{self.separator}{role}:{text}".encode())
            self.separator = "\n"
        return out

    def report(self) -> dict:
        (cost, _), = self.live.values()
        gaps = self.number - self.least + 1 - self.distinct if self.distinct else 0
        return {"gaps": gaps, **self.counts, "cost": cost, "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


def _repair_all(conversations: Iterable[tuple[object, Iterator[Block]]], key_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """One row for each piece of a conversation; the last piece has the report."""
    rows, held = [], 0

    def batch() -> pa.RecordBatch:
        keys, pieces, turns, reports = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.array(keys, key_type), pa.array(pieces, pa.int64()), pa.array(turns, _ARROW_TURNS), pa.array(reports, _ARROW_REPORT)],
            ["conv", "piece", "turns", "report"],
        )

    for key, blocks in conversations:
        repair, piece = _Repair(), 0
        block = next(blocks)
        while block is not None:
            following = next(blocks, None)
            settled = repair.add(block, following is None)
            if settled or following is None:
                turns = [{"role": role, "text": text} for role, text in settled]
                rows.append((key, piece, turns, repair.report() if following is None else None))
                piece, held = piece + 1, held + len(settled) + 1
            block = following
            if held > 4 * BLOCK:
                yield batch()
                rows, held = [], 0
    if rows:
        yield batch()


def _repair_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = next(batches, None)
    if first is not None:
        rows = _rows(chain([first], batches))
        whole = ((key, (Block(turns, None) for turns in _blocks(own))) for key, own in groupby(rows, lambda r: r[0]))
        yield from _repair_all(whole, first.schema.field(0).type)


def _derive_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of long conversations with their lightest edits from each state."""
    first = next(batches, None)
    if first is not None:
        names = ["conv", "part", "block", "data"]
        types = [first.schema.field(0).type, pa.int64(), pa.int64(), pa.binary()]
        for (key, part), own in groupby(_rows(chain([first], batches)), lambda r: r[:2]):
            for i, turns in enumerate(_blocks(own)):
                data = pickle.dumps(([tuple(turn) for turn in turns], [lightest(turns, state) for state in range(4)]))
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((key, part, i, data), types)], names)


def _join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = next(batches, None)
    if first is not None:

        def load(own: Iterable[tuple]) -> Iterator[Block]:
            for *_, data in own:
                turns, paths = pickle.loads(data)
                yield Block([Turn(*turn) for turn in turns], paths)

        rows = _rows(chain([first], batches))
        yield from _repair_all(((key, load(own)) for key, own in groupby(rows, lambda r: r[0])), first.schema.field(0).type)


def repair(turns: DataFrame, key: str = "conv_id", number: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Repaired conversations in pieces: rows (conv, piece, turns, report).

    Turns follow by number (null first), then role and text.  A turn is at fault if
    it is blank, else if an earlier turn has the same role and text, else if its text
    doesn't end in ``.``, ``!`` or ``?``.  Keeping a turn is free, another role costs 1,
    deletion 2 (blank and repeated turns must go), an inserted empty turn 5; a turn
    left cut off adds 5.  Among equally cheap repairs, the one whose edits come first
    in the alphabet is taken.

    ``turns`` of a piece has role and text of each turn that is left.  Only the last
    piece has a report: gaps in the numbers, turns by fault, neighbours with illegal
    roles, cost, the edits' initials, and a SHA-256 checksum of the ``role:text`` lines.
    A null role or text is empty, rows without a key are one conversation, and an
    empty table gives no rows.  Conversations whose numbers stay under ``SPAN`` are
    repaired in one pass; longer ones are spread over tasks by their numbers.
    """
    part = F.greatest(F.floor(F.col(number) / SPAN), F.lit(0)).cast("bigint")
    rows = turns.select(
        F.col(key).alias("conv"),
        part.alias("part"),
        F.col(number).cast("bigint").alias("number"),
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
    kind = rows.schema["conv"].dataType.simpleString()
    pieces = f"conv {kind}, piece bigint, turns array<struct<role string, text string>>, report struct<{REPORT}>"
    order = ["part", F.asc_nulls_first("number"), "role", "text"]

    def in_one_pass(rows: DataFrame) -> DataFrame:
        sent = rows.withColumn("again", F.lit(False)).repartition("conv")
        return sent.sortWithinPartitions("conv", *order).mapInArrow(_repair_short, pieces)

    long = rows.where("part > 0").select(F.col("conv").alias("key"), F.lit(True).alias("long")).distinct()
    if long.isEmpty():
        return in_one_pass(rows)

    marked = rows.join(long, F.col("conv").eqNullSafe(F.col("key")), "left")
    parts = marked.where("long").select(*rows.columns, F.xxhash64("role", "text").alias("h"), F.hash("role", "text").alias("check"))
    # a task can't see the parts before its own, so turns that were said there are marked
    said = parts.groupBy(F.col("conv").alias("key"), F.col("h").alias("said"), F.col("check").alias("said_check")).agg(
        F.min("part").alias("first"), F.max("part").alias("last")
    )
    same = F.col("conv").eqNullSafe(F.col("key")) & (F.col("h") == F.col("said")) & (F.col("check") == F.col("said_check"))
    again = F.coalesce(F.col("first") < F.col("part"), F.lit(False)).alias("again")
    parts = parts.join(said.where("first < last"), same, "left").select(*rows.columns, again)
    sent = parts.repartition("conv", "part").sortWithinPartitions("conv", *order)
    blocks = sent.mapInArrow(_derive_blocks, f"conv {kind}, part bigint, block bigint, data binary")
    joined = blocks.repartition("conv").sortWithinPartitions("conv", "part", "block").mapInArrow(_join_blocks, pieces)
    return in_one_pass(marked.where("long is null").select(*rows.columns)).unionByName(joined)


def reports(repaired: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row for each conversation: its key and report."""
    return repaired.where("report is not null").select(F.col("conv").alias(key), "report.*")


def repaired_turns(repaired: DataFrame, key: str = "conv_id") -> DataFrame:
    """Rows (key, piece, position, role, text) of all repaired conversations."""
    return repaired.select(F.col("conv").alias(key), "piece", F.posexplode("turns").alias("position", "turn")).select(key, "piece", "position", "turn.*")
