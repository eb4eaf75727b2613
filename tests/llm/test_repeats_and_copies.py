"""Repeated strings, near copies and repeated lines against brute force on made-up texts."""

import random
from collections import Counter

import pytest

from logtrial.llm import linking, near_duplicates, repeated_substrings, similar_lines

rng = random.Random(3)
VOCABULARY = ["".join(rng.choices("abcdefghijklmnoé", k=rng.randrange(2, 9))) for _ in range(4000)]


def prose(n: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=n))


def edited(text: str, every: int) -> str:
    words = text.split(" ")
    words[::every] = rng.choices(VOCABULARY, k=len(words[::every]))
    return " ".join(words)


PASSAGE = prose(60)
BASE = prose(300)
TEXTS = [
    None,
    "",
    "  \n ",
    "word",
    "word",
    PASSAGE,
    prose(40) + PASSAGE + prose(90),
    PASSAGE + prose(30) + PASSAGE[:250] + prose(20),
    "ab " * 150,
    "x" * 201,
    prose(20) + "ab " * 80,
    BASE,
    BASE,
    *(edited(BASE, 70) for _ in range(12)),
    *(edited(BASE, 30) for _ in range(4)),
    prose(20_000),
]


@pytest.fixture(scope="module")
def docs(documents):
    return documents(TEXTS)


def test_removes_exactly_the_repeated_strings(docs):
    size = repeated_substrings.LENGTH
    data = [(text or "").encode() for text in TEXTS]
    seen = Counter(d[i : i + size] for d in data for i in range(len(d) - size + 1))
    got = {r.doc_id: r for r in repeated_substrings.remove_repeats(docs).collect()}
    assert len(got) == len(TEXTS)
    for doc, d in enumerate(data):
        gone = bytearray(len(d))
        for i in range(len(d) - size + 1):
            if seen[d[i : i + size]] > 1:
                gone[i : i + size] = b"\1" * size
        kept = bytes(b for b, g in zip(d, gone) if not g)
        runs = len(bytes(gone).replace(b"\0", b" ").split())
        assert (got[doc].n_bytes, got[doc].n_removed, got[doc].n_spans, bytes(got[doc].kept)) == (len(d), sum(gone), runs, kept), doc


def components(sets: list[set], percent: int) -> list[int]:
    root = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_groups_all_linked_documents(docs):
    sets = []
    for text in TEXTS:
        words = (text or "").split()
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    want = components(sets, 85)
    got = near_duplicates.group_near_duplicates(docs, shingle=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), want[i], want[i] == i) for i, s in enumerate(sets)
    }


def test_compares_few_pairs_of_a_group_just_under_the_threshold(documents, monkeypatch):
    words = prose(600).split(" ")
    texts = []
    for _ in range(40):
        gone = {at + i for at in rng.sample(range(0, 600, 10), 7) for i in range(8)}
        texts.append(" ".join(w for i, w in enumerate(words) if i not in gone))
    sets = [{tuple(w[i : i + 3]) for i in range(len(w) - 2)} for w in (text.split(" ") for text in texts)]
    compared, confirm = [], near_duplicates._linked

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return confirm(pairs, *rest)

    monkeypatch.setattr(near_duplicates, "_linked", counted)
    got = near_duplicates.group_near_duplicates(documents(texts), shingle=3, percent=85).collect()
    want = components(sets, 85)
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(want))
    apart = sum(a != b for i, a in enumerate(want) for b in want[:i])
    assert sum(compared) < apart / 3


def test_empty_tables(docs):
    none = docs.limit(0)
    assert near_duplicates.group_near_duplicates(none).count() == 0
    assert repeated_substrings.remove_repeats(none).count() == 0
    assert similar_lines.drop_repeated_lines(none).columns == docs.columns


def test_keeps_one_of_each_group_of_similar_lines(documents):
    first, second = prose(40), prose(30)
    docs = documents([f"{first}\nown line one", None, f"{edited(first, 25)}\n\n{second}", second, "", f"other\n{second}\n{second}"])
    docs = docs.withColumn("band_0", docs.doc_id)
    counts = {r.doc_id: (r.n_lines, r.dropped) for r in similar_lines.count_repeated_lines(docs).collect()}
    assert counts == {0: (2, []), 1: (0, []), 2: (2, [0]), 3: (1, [0]), 4: (0, []), 5: (3, [1, 2])}
    left = {r.doc_id: r.text for r in similar_lines.drop_repeated_lines(docs).collect()}
    assert left == {0: f"{first}\nown line one", 1: None, 2: f"\n{second}", 4: "", 5: "other"}


def test_splits_a_text_once_to_drop_its_lines(documents):
    docs = documents([f"{prose(20)}\n{PASSAGE}", PASSAGE])
    plan = similar_lines.drop_repeated_lines(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "lambda" in line and "split(" in line]


def test_outlines_take_several_elements_of_a_row(spark):
    elements = [rng.randrange(-(1 << 63), 1 << 63) for _ in range(299)]
    single = spark.createDataFrame([(e,) for e in elements], "e bigint").agg(linking.outline("e"))
    rows = list(zip(elements[::2], [*elements[1::2], None]))
    double = spark.createDataFrame(rows, "e bigint, f bigint").agg(linking.outline("e", "f"))
    assert single.first()[0] == double.first()[0]


def test_deals_the_members_of_buckets_once(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(linking, "stored", lambda df, name: plans.append(df._jdf.queryExecution().executedPlan().toString()) or df)
    placed = spark.createDataFrame([(1, 7), (2, 7), (3, 8), (None, 9), (4, 9)], "doc bigint, bucket bigint")
    got = linking.bucket_members(placed).select("doc", "bucket", "size").collect()
    assert set(got) == {(1, 7, 2), (2, 7, 2), (None, 9, 2), (4, 9, 2)}
    assert sum(plan.count("Exchange hashpartitioning(bucket") for plan in plans) == 1


def test_compares_whole_lines(documents):
    unbroken = "".join(VOCABULARY[:40])
    lines = [
        "https://www.example.com/a",
        "https://www.other.org/b",
        "昨日は雨が降っていたので家で本を読みました",
        "昨日は雨が降っていたのに山まで歩きました",
        unbroken,
        unbroken[:100] + "#" + unbroken[101:],
        unbroken[:20] + "".join(VOCABULARY[40:80]),
        "short",
        "shore",
        *(edited(BASE, every) for every in (20, 30, 40, 50, 70, 90)),
        BASE,
        BASE + " and an end",
    ]
    size = similar_lines.SHINGLE
    sets = [{line[i : i + size] for i in range(max(1, len(line) - size + 1))} for line in lines]
    want = components(sets, similar_lines.PERCENT)
    assert want[:9] == [0, 1, 2, 3, 4, 4, 6, 7, 8]
    dropped = {r.doc for r in similar_lines.find_repeated_lines(documents(lines)).collect()}
    assert dropped == {i for i, first in enumerate(want) if first != i}


def test_finds_nearly_all_pairs_just_above_the_threshold(documents):
    # pairs of lines that differ in one stretch, with a similarity of 0.8 to 0.85
    lines = []
    for _ in range(400):
        line = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=290))
        at = rng.randrange(20, 250)
        lines += [line, line[:at] + "#" * 15 + line[at + 15 :]]
    docs = documents(lines)
    dropped = {r.doc for r in similar_lines.find_repeated_lines(docs).collect()}
    assert all(i % 2 for i in dropped)
    assert len(dropped) >= 0.98 * 400
