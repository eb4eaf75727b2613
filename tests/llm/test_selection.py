"""Quality rules, benchmark passages and packing on made-up tables."""

import random

import numpy as np
import pytest

from logtrial.llm import decontaminate, packing, quality

rng = random.Random(5)


def prose(n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def test_counts_of_odd_texts(documents):
    docs = documents([None, "", "a b c a b c", "x#|\nx#|\n\n é!", "one\r\nONE\tone"])
    got = [tuple(r[1:]) for r in quality.count_text(docs, carry=["doc_id"]).orderBy("doc_id").collect()]
    # n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines, n_letters, n_capitals
    assert got == [(0,) * 8, (0,) * 8, (6, 6, 0, 0, 6, 1, 6, 0), (3, 8, 4, 1, 0, 3, 2, 0), (3, 9, 0, 0, 0, 2, 9, 3)]


def test_sends_each_text_once(documents, monkeypatch):
    sent, count = [], quality.count_text
    monkeypatch.setattr(quality, "count_text", lambda docs, *args: (sent.append(docs), count(docs, *args))[1])
    docs = documents([prose(60), "too short", None])
    labels = docs.selectExpr("doc_id", "1 AS quality")
    assert quality.keep_good(docs, labels).collect() == docs.where("doc_id = 0").collect()
    assert [docs.schema.json().count('"name":"text"') for docs in sent] == [1, 1]


def test_binomial_tail_is_exact():
    assert quality.binomial_tail(0, 10, 0.1) == pytest.approx(0.9**10)
    assert quality.binomial_tail(1, 3, 0.5) == pytest.approx(0.5)
    assert quality.binomial_tail(3, 3, 0.5) == 1.0


def test_rejects_junk_only_with_enough_labels(documents, spark):
    clean, junk = [prose(60) for _ in range(700)], [prose(60).replace(" ", "## ") for _ in range(60)]
    docs = documents(clean + junk)
    labels = spark.createDataFrame([(i, int(i < 700)) for i in range(760)], "doc_id bigint, quality int")
    kept = {r.doc_id for r in quality.keep_good(docs, labels).collect()}
    assert kept == set(range(700))
    few = labels.where("doc_id < 50 or doc_id > 750")
    assert quality.keep_good(docs, few).count() == 760  # nothing can be guaranteed
    assert quality.keep_good(docs, labels.limit(0)).columns == docs.columns


def test_finds_whole_and_short_items(documents, spark):
    item = prose(14)
    words = item.split()
    docs = documents([None, "", item.upper(), "start " + ", ".join(words[2:12]) + " end", " ".join(words[:9]), "the answer is forty-two!", "answer is"])
    bench = spark.createDataFrame([("b", item), ("a", item), ("short", "Answer is 'forty"), (None, None), ("none", "...")], "item_id string, text string")
    found = {r.doc_id: r for r in decontaminate.find_passages(docs, bench).withColumn("n_hit", decontaminate.hit_words()).collect()}
    assert {i: (r.n_words, r.n_hit, r["items"]) for i, r in found.items()} == {
        0: (0, 0, []), 1: (0, 0, []), 2: (14, 14, ["a", "b"]), 3: (12, 10, ["a", "b"]), 4: (9, 0, []), 5: (5, 3, ["short"]), 6: (2, 0, []),
    }
    parts = decontaminate.find_passages(docs, bench, broadcast_bytes=20)
    assert {r.doc_id: (r.n_words, r.n, sorted(r["items"])) for r in parts.withColumn("n", decontaminate.hit_words()).collect()} == {
        i: (r.n_words, r.n_hit, r["items"]) for i, r in found.items()
    }
    clean = decontaminate.drop_contaminated(docs, bench)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {0, 1, 4, 6}
    cut = {r.doc_id: r.text for r in decontaminate.cut_passages(docs, bench).collect()}
    assert cut[3] == "start  end" and cut[5] == "the -two!" and cut[0] is None


def test_best_fit_respects_every_capacity():
    lengths = np.array([rng.randrange(1, 100) for _ in range(2000)])
    capacity = np.array([100.0, 4.0, 9900.0])
    sequence, offset = packing.best_fit(lengths, capacity, np.ones(3))
    for s in np.unique(sequence):
        own = sequence == s
        assert lengths[own].sum() <= 100 and own.sum() <= 4 and (lengths[own] ** 2).sum() <= 9900
        order = np.argsort(offset[own])
        assert (offset[own][order] == np.cumsum(lengths[own][order]) - lengths[own][order]).all()


def test_packed_sequences_hold_all_tokens(documents, word_tokenizer):
    docs = documents([None, "", "Some words.", prose(3000), prose(500)] * 3)
    packed = packing.pack(packing.tokenize_pieces(docs, word_tokenizer))
    whole = packing.assemble(packed).collect()
    total = packed.agg({"length": "sum"}).first()[0]
    assert all(len(r.ids) == 4 * r.n_tokens <= 4 * 4096 for r in whole)
    assert sum(r.n_tokens for r in whole) == total and len(whole) <= total // 4096 + 2
