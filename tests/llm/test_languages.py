"""Language prediction on made-up languages, each with syllables of its own."""

import random

from logtrial.llm import languages

SYLLABLES = {"aa": ["ka", "lo", "mi", "ne", "st"], "bb": ["ühl", "ein", "sch", "ka", "or"], "cc": ["漢", "字", "語", "文", "学"]}


def made_up(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(2, 6))).capitalize() for _ in range(n))


def test_held_out_texts_and_new_words(documents, spark):
    rng = random.Random(8)
    labelled = [(made_up(rng, lang, 30), lang) for lang in SYLLABLES for _ in range(60)]
    model = languages.learn(spark.createDataFrame([*labelled, (None, "aa"), ("ka ka", None), ("", "bb")], "text string, lang string"))
    assert model.languages == ["aa", "bb", "cc"]
    truth = [rng.choice(list(SYLLABLES)) for _ in range(200)]
    found = languages.predict(documents([made_up(rng, lang, 5) for lang in truth]), model).orderBy("doc_id").collect()
    assert sum(r.lang_pred == lang for r, lang in zip(found, truth)) >= 196
    assert all(0 <= r.score <= 1 for r in found)


def test_small_models_fall_back_to_letter_runs(documents, spark):
    rng = random.Random(9)
    labelled = spark.createDataFrame([(made_up(rng, lang, 30), lang) for lang in SYLLABLES for _ in range(60)], "text string, lang string")
    model = languages.learn(labelled, max_entries=120)
    assert len(model.entries) <= 120
    truth = [rng.choice(list(SYLLABLES)) for _ in range(100)]
    found = languages.predict(documents([made_up(rng, lang, 8) for lang in truth]), model, carry=["doc_id"]).orderBy("doc_id").collect()
    assert sum(r.lang_pred == lang for r, lang in zip(found, truth)) >= 95


def test_odd_texts(documents, spark):
    model = languages.learn(spark.createDataFrame([("ka lo", "aa"), ("ühl ein", "bb")], "text string, lang string"))
    texts = [None, "", "12 ²_ ½ ?!", "ka", "KA_2", "ka" * 50_000, "ж"]
    found = languages.predict(documents(texts), model, carry=["doc_id", "source"]).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["und", "und", "und", "aa", "aa", "aa", "aa"]
    assert [r.score for r in found][:3] == [0, 0, 0] and found[6].score == 0.5
    none = languages.learn(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in languages.predict(documents(texts), none).collect()} == {"und"}
    assert languages.predict(documents([]), model).collect() == []
