"""Language of a text, by its words first and by shorter and shorter letter runs where words are new.

The model holds how often each language uses its most frequent words, and letter
runs of one to ``LONGEST`` characters within them.  A known word counts with the
logarithm of its frequency in each language.  An unseen word counts with the mean
over its known runs of the greatest length that has any.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtrial.llm.storage import stored

UNKNOWN = "und"
LONGEST = 5
#: Entries of a model over all languages, half of them words and half letter runs.
MAX_ENTRIES = 400_000
#: Different words that a task counts or remembers at once.
MAX_HELD = 300_000
#: Texts whose words a task holds at once.
SLICE = 128
_TOKENS = re.compile(r"\w+").findall
#: Letters side by side; longer runs, as in scripts without spaces, are cut into pieces.
_PIECES = re.compile(r"[^\W\d_]{1,32}").findall


def _is_word(token: str) -> bool:
    return len(token) <= 32 and token.isalpha()


class Model(NamedTuple):
    """Log frequencies of words and of letter runs (marked by a leading space) in each language."""

    languages: list[str]
    entries: list[str]
    logs: np.ndarray


def letter_runs(word: str, n: int) -> list[str]:
    """The runs of ``n`` characters of a word with its ends marked."""
    marked = f"<{word}>"
    return [marked[i : i + n] for i in range(len(marked) - n + 1)] if n > 1 else list(word)


def _count_words(docs: DataFrame, lang: str, text: str) -> DataFrame:
    """Rows (lang, word, n): occurrences of each word in all texts of each language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for language, tokens in held.items():
                words: dict[str, int] = defaultdict(int)
                for token, n in tokens.items():
                    for word in (token,) if _is_word(token) else _PIECES(token):
                        words[word] += n
                columns = [pa.array([language] * len(words), pa.string()), pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "n"])
            held.clear()

        for batch in batches:
            for language, value in zip(batch.column(0), batch.column(1)):
                held.setdefault(language.as_py(), Counter()).update(_TOKENS(value.as_py().lower()))
                if sum(map(len, held.values())) > MAX_HELD:
                    yield from flush()
        yield from flush()

    known = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    return known.mapInArrow(run, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _count_runs(words: DataFrame) -> DataFrame:
    """Letter runs of all words, each as often as its word; marked by a leading space."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: dict[str, dict[str, int]] = {}
            for language, word, n in zip(*(column.to_pylist() for column in batch.columns)):
                own = held.setdefault(language, defaultdict(int))
                for size in range(1, LONGEST + 1):
                    for part in letter_runs(word, size):
                        own[part] += n
            for language, own in held.items():
                columns = [pa.array([language] * len(own), pa.string()), pa.array([f" {part}" for part in own], pa.string()), pa.array(own.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "n"])

    counted = words.select("lang", "word", "n").mapInArrow(run, "lang string, word string, n bigint")
    return counted.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def learn(docs: DataFrame, lang: str = "lang", text: str = "text", max_entries: int = MAX_ENTRIES) -> Model:
    """A model from all documents that have a language and a text.

    Counts cover all of them; the model keeps each language's most frequent entries,
    so that its size is bounded by ``max_entries`` whatever the input.
    """
    words = stored(_count_words(docs, lang, text), "word-counts")
    counts = stored(words.unionByName(_count_runs(words)), "language-counts")
    size = F.when(F.col("word").startswith(" "), F.char_length("word") - 1).otherwise(0).alias("size")
    totals = counts.groupBy("lang", size).agg(F.sum("n").alias("total")).collect()
    languages = sorted({row.lang for row in totals})
    if not languages:
        return Model([], [], np.zeros((0, 0), np.float32))
    most = Window.partitionBy("lang", F.col("word").startswith(" ")).orderBy(F.desc("n"), "word")
    kept = counts.withColumn("place", F.row_number().over(most)).where(F.col("place") <= max_entries // (2 * len(languages)))
    table = kept.select("lang", "word", "n").toArrow()
    entries = sorted(set(table["word"].to_pylist()))
    row = {word: i for i, word in enumerate(entries)}
    column = {language: i for i, language in enumerate(languages)}
    sizes = np.array([len(e) - 1 if e[0] == " " else 0 for e in entries])
    total = np.ones((LONGEST + 1, len(languages)))
    for found in totals:
        total[found.size, column[found.lang]] = found.total
    n = np.full((len(entries), len(languages)), 0.5)
    n[[row[w] for w in table["word"].to_pylist()], [column[x] for x in table["lang"].to_pylist()]] += table["n"].to_numpy()
    return Model(languages, entries, np.log(n / (total + 1)[sizes]).astype(np.float32))


class _Frequencies:
    """Log frequencies of the words met so far; new words are worked out once and held for a while."""

    def __init__(self, model: Model):
        self.model = model
        self.runs = {e[1:]: i for i, e in enumerate(model.entries) if e[0] == " "}
        self.words: dict[str, int] = {}
        self.forget()

    def forget(self) -> None:
        self.words = {e: i for i, e in enumerate(self.model.entries) if e[0] != " "}
        self.logs = self.model.logs
        self.added = 0

    def _known_runs(self, word: str) -> list[int]:
        """Rows of the longest letter runs of a word that the model has."""
        for size in range(LONGEST, 0, -1):
            found = [i for i in map(self.runs.get, letter_runs(word, size)) if i is not None]
            if found:
                return found
        return []

    def learn(self, tokens: set[str]) -> None:
        """Work out tokens that aren't words of the model; one with digits counts as its pieces."""
        new = [token for token in tokens if token not in self.words]
        if self.added + len(new) > MAX_HELD and self.added:
            self.forget()
            return self.learn(tokens)
        flat: list[int] = []
        weights: list[float] = []
        starts = []
        for token in new:
            starts.append(len(flat))
            for piece in (token,) if _is_word(token) else _PIECES(token):
                rows = [self.words[piece]] if self.words.get(piece, len(self.model.logs)) < len(self.model.logs) else self._known_runs(piece)
                flat += rows
                weights += [1 / max(1, len(rows))] * len(rows)
            # every token has a last part that weighs nothing, so that none is empty
            flat.append(0)
            weights.append(0.0)
        if new:
            parts = self.model.logs[flat] * np.array(weights, np.float32)[:, None]
            self.words.update(zip(new, range(len(self.logs), len(self.logs) + len(new))))
            self.logs = np.concatenate([self.logs, np.add.reduceat(parts, starts)])
            self.added += len(new)


def predict(docs: DataFrame, model: Model, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """The columns of ``carry`` (default: all) with ``lang_pred`` and ``score``, a probability.

    A null text, one without letters and any text under a model without languages
    are ``und`` with score 0.  Equal scores go to the first language by name.
    """
    carry = [c for c in (docs.columns if carry is None else carry) if c not in ("lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(known: _Frequencies, texts: list[str]) -> Iterator[tuple[str, float]]:
        tokens = [_TOKENS(whole.lower()) for whole in texts]
        known.learn(set().union(*tokens))
        for whole, own in zip(texts, tokens):
            if not own or not (own[0].isalpha() or any(map(str.isalpha, whole))):
                yield UNKNOWN, 0.0
                continue
            total = known.logs[[known.words[token] for token in own]].sum(axis=0, dtype=np.float64)
            best = int(total.argmax())
            yield known.model.languages[best], float(1 / np.exp(total - total[best]).sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Frequencies(shared.value)
        for batch in batches:
            found: list[tuple[str, float]] = []
            for first in range(0, len(batch), SLICE):
                texts = [whole or "" for whole in batch.column(len(carry)).slice(first, SLICE).to_pylist()]
                found += judge(known, texts) if known.model.languages else [(UNKNOWN, 0.0)] * len(texts)
            names, scores = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(carry)], pa.array(names, pa.string()), pa.array(scores, pa.float64())], [*carry, "lang_pred", "score"]
            )

    columns = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in carry)
    rows = docs.select(*carry, F.col(text).alias("text to read"))
    return rows.mapInArrow(run, f"{columns}lang_pred string, score double")
