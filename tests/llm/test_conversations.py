"""Conversation repair against all possible edits.  All turns are made up for the tests."""

import hashlib
import random
import re
from itertools import groupby, product

from logtrial.llm import conversations as conv

SCHEMA = "conv_id bigint, turn bigint, role string, text string, report string, part int"


def faults(turns):
    seen, out = set(), []
    for role, text in turns:
        shown = text.strip(" \t\n\v\f\r")
        out.append("blank" if not shown else "duplicate" if (role, text) in seen else None if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(turns, max_inserts=2):
    """Cost, edits and repaired turns, by trying every list of edits with up to two insertions at a place."""
    best = None
    for own in product("DKR", repeat=len(turns)):
        for inserts in product(range(max_inserts + 1), repeat=len(turns) + 1):
            edits = "".join("I" * n + e for n, e in zip(inserts, (*own, "")))
            cost, out, rest = 0, [], iter(zip(turns, faults(turns)))
            for edit in edits:
                (role, text), fault = next(rest) if edit != "I" else (("", ""), None)
                written = "assistant" if out and out[-1][0][:1] == "u" else "user"
                if edit == "D":
                    cost += 2
                    continue
                if fault in ("blank", "duplicate"):
                    break
                cost += {"K": 0, "R": 1, "I": 5}[edit] + 5 * (fault == "truncated")
                out.append((role if edit == "K" else written, text))
            else:
                if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or " " for role, _ in out)) and (best is None or (cost, edits) < best[:2]):
                    best = cost, edits, out
    return best


def random_turns(rng, n):
    texts = ["Yes.", "No!", "Why?", "cut of", "", " \t", "Yes.", "Fine. \n"]
    return [(rng.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), rng.choice(texts)) for _ in range(n)]


def test_equals_the_best_of_all_edits(spark):
    rng = random.Random(11)
    made = {i: random_turns(rng, rng.randrange(1, 5)) for i in range(60)}
    rows = [(i, n, role, text, "", 0) for i, turns in made.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    pieces = conv.repair(spark.createDataFrame(rows, SCHEMA))
    found = {r.conv_id: r for r in conv.reports(pieces).collect()}
    left = {i: [(r.role, r.text) for r in own] for i, own in groupby(conv.repaired_turns(pieces).orderBy("conv_id", "piece", "position").collect(), lambda r: r.conv_id)}
    assert found.keys() == made.keys()
    for i, turns in made.items():
        cost, edits, out = cheapest(turns)
        assert (found[i].cost, found[i].audit, left.get(i, [])) == (cost, edits, out), turns
        assert found[i].repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in out).encode()).hexdigest()
        counted = [faults(turns).count(kind) for kind in ("blank", "duplicate", "truncated")]
        assert [found[i].blank, found[i].duplicate, found[i].truncated] == counted


def test_blocks_give_what_one_search_gives():
    rng = random.Random(12)
    for _ in range(400):
        turns = random_turns(rng, rng.randrange(1, 14))
        marked = [conv.Turn(i, role, text, fault) for i, ((role, text), fault) in enumerate(zip(turns, faults(turns)))]
        (cost, edits), = conv.lightest(marked, conv.EMPTY, last=True).values()
        repair, left, size = conv._Repair(), [], rng.randrange(1, 5)
        for start in range(0, len(marked), size):
            block = marked[start : start + size]
            paths = [conv.lightest(block, state) for state in range(4)] if rng.random() < 0.5 else None
            left += repair.add(conv.Block(block, paths), start + size >= len(marked))
        report = repair.report()
        assert (report["cost"], report["audit"], left) == (cost, edits, conv.apply_edits(marked, edits, conv.EMPTY))


def test_long_conversations_are_repaired_in_parts(spark, monkeypatch):
    rng = random.Random(13)
    rows = [(i, n, *random_turns(rng, 1)[0], "", 0) for i in (1, 2, None) for n in range(-2, 40)] + [(4, 1, "user", "Hi.", "", 0)]
    turns = spark.createDataFrame(rows, SCHEMA)
    whole = sorted(map(str, conv.reports(conv.repair(turns)).collect()))
    monkeypatch.setattr(conv, "SPAN", 4)
    assert sorted(map(str, conv.reports(conv.repair(turns)).collect())) == whole
    assert len(whole) == 4


def test_nulls_gaps_ties_and_empty_tables(spark):
    rows = [
        (1, None, None, None), (1, 3, "user", "One."), (1, 3, "assistant", "Two."), (1, 7, "user", "One."),
        (2, None, "user", "Cut of"), (2, None, "user", "Cut of"),
    ]
    turns = spark.createDataFrame([(*row, None, None) for row in rows], SCHEMA)
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in conv.reports(conv.repair(turns)).collect()}
    # of equal numbers, the assistant's turn comes first: it takes the user's role, and the user's turn the assistant's
    assert found == {1: (3, 1, 1, 0, 2, 6, "DRRD"), 2: (0, 0, 1, 1, 1, 4, "DD")}
    assert conv.reports(conv.repair(turns.limit(0))).collect() == []
