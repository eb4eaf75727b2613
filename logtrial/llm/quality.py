"""Quality rules whose cutoffs come with a guarantee.

Each document gets a few measures of junk.  For each stratum (a language, say)
and measure, labelled documents choose the cutoff above which documents are
rejected.  A cutoff is admissible if an exact binomial test shows that it
rejects at most ``max_false_rejection`` of the good documents of its stratum.
Cutoffs are tested from the loosest to the strictest and the tests stop at the
first failure, and the error rate is divided by the number of strata and
measures, so that all chosen cutoffs hold together with probability
``1 - error_rate``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtrial.llm import text_arrays as ta
from logtrial.llm.storage import stored

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals")
#: Junk measures, each from 0 (clean) upward.
MEASURES = {
    "symbols_per_word": "n_symbols / n_words",
    "repeated_words": "n_repeat_words / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
    "capital_letters": "n_capitals / n_letters",
}
#: Cutoffs tried, from the loosest.
CUTOFFS = tuple(i / 20 for i in range(19, 0, -1))

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[ord("A") : ord("Z") + 1] = True
_LETTER = _CAPITAL.copy()
_LETTER[ord("a") : ord("z") + 1] = True


def _per_row(marked: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _counts(block: ta.Block) -> list[np.ndarray]:
    words = ta.words(block, ta.NOT_SPACE)
    data, offsets = block.data, block.offsets
    n_words = np.bincount(words.row, minlength=block.rows)
    code_points = (data & 0xC0) != 0x80
    # lines: from a text's start or a line feed to the next one
    feeds = np.flatnonzero(data == 0x0A)
    start = np.sort(np.concatenate([offsets[:-1], feeds + 1]))
    end = np.sort(np.concatenate([feeds, offsets[1:]]))
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[filled], end[filled]
    line_row = np.searchsorted(offsets, start, "right") - 1
    _, seen = ta.repeats(line_row, ta.range_hashes(ta.prefix_hashes(data), start, end))
    first, hashes = ta.shingle_hashes(words, 3)
    twice, _ = ta.repeats(words.row[first], hashes)
    in_repeat = ta.covered(first[twice], first[twice] + 3, len(words.row))
    return [
        n_words,
        _per_row(code_points & ta.NOT_SPACE[data], offsets),
        _per_row(_SYMBOL[data], offsets),
        np.bincount(line_row[seen], minlength=block.rows),
        np.bincount(words.row[in_repeat], minlength=block.rows),
        np.bincount(line_row, minlength=block.rows),
        _per_row(_LETTER[data], offsets),
        _per_row(_CAPITAL[data], offsets),
    ]


def count_text(docs: DataFrame, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """The columns of ``carry`` (default: all) and the ``COUNTS`` of each whole text.

    Words end at ASCII white space.  ``n_dup_lines`` counts lines equal to an
    earlier line of the text, ``n_repeat_words`` words in three-word runs that
    occur twice or more.  A null or empty text has zero everywhere.
    """
    carry = [c for c in (docs.columns if carry is None else carry) if c not in COUNTS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in ta.blocks(batch.column(text)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).slice(block.first, block.rows) for c in carry]
                    + [pa.array(x, pa.int64()) for x in _counts(block)],
                    [*carry, *COUNTS],
                )

    schema = T.StructType([docs.schema[c] for c in carry] + [T.StructField(c, T.LongType()) for c in COUNTS])
    return docs.select(*dict.fromkeys([*carry, text])).mapInArrow(run, schema)


def measures() -> list[F.Column]:
    return [F.coalesce(F.try_divide(*(F.col(c) for c in rule.split(" / "))), F.lit(0.0)).alias(name) for name, rule in MEASURES.items()]


def binomial_tail(k: int, n: int, p: float) -> float:
    """Probability of at most k successes in n trials."""
    if k >= n:
        return 1.0
    logs = [
        math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p)
        for i in range(k + 1)
    ]
    top = max(logs)
    return min(1.0, math.exp(top) * sum(math.exp(x - top) for x in logs))


def choose_cutoff(good: np.ndarray, bad: np.ndarray, max_false_rejection: float, error_rate: float) -> float | None:
    """The admissible cutoff of one measure that separates best, if any does.

    ``good[i]`` and ``bad[i]`` count documents above ``CUTOFFS[i]``; the last
    entry counts all.  Ties go to the looser cutoff.
    """
    best, cutoff = 0.0, None
    n_good, n_bad = int(good[-1]), int(bad[-1])
    for i, value in enumerate(CUTOFFS):
        if not n_good or not n_bad or binomial_tail(int(good[i]), n_good, max_false_rejection) > error_rate:
            break
        gain = bad[i] / n_bad - 10 * good[i] / n_good
        if gain > best + 1e-12:
            best, cutoff = gain, value
    return cutoff


def fit_cutoffs(
    counted: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    stratum: str = "lang",
    label: str = "quality",
    max_false_rejection: float = 0.01,
    error_rate: float = 0.05,
) -> DataFrame:
    """Cutoffs (stratum, measure, cutoff) from the labelled documents of each stratum.

    ``label`` is 1 for good and 0 for bad; null labels are left out, and a
    document labelled twice counts once as bad if any label is 0.  A null
    stratum is a stratum.  Where no cutoff is admissible there is no row, so
    small or one-sided strata reject nothing.  Only counts by cutoff leave the
    tasks, whatever the number of labels.
    """
    truth = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(key).alias("_key")).agg(F.min(label).alias("_good"))
    levels = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES))
    passed = sum((F.col("level.value") <= F.lit(c)).cast("int") for c in CUTOFFS)
    counts = stored(
        counted.select(F.col(key).alias("_key"), F.col(stratum).cast("string").alias("stratum"), *measures())
        .join(truth, "_key")
        .select("stratum", "_good", F.explode(levels).alias("level"))
        .groupBy("stratum", "level.measure", passed.alias("step"), "_good")
        .agg(F.count("*").alias("n")),
        "label-counts",
    )
    tests = max(1, counts.select("stratum", "measure").distinct().count())

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        above = np.zeros((2, len(CUTOFFS) + 1), np.int64)
        for step, good, n in zip(group["step"], group["_good"], group["n"]):
            above[good, step] += n
        above = np.cumsum(above, axis=1)
        cutoff = choose_cutoff(above[1], above[0], max_false_rejection, error_rate / tests)
        rows = group[["stratum", "measure"]].head(1 if cutoff is not None else 0)
        return rows.assign(cutoff=cutoff if cutoff is not None else 0.0)

    return counts.groupBy("stratum", "measure").applyInPandas(choose, "stratum string, measure string, cutoff double")


def judge(counted: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Adds ``base_failed`` (too short or mostly repeated) and ``kept``.

    ``cutoffs`` has one row for each stratum and measure at most; a document is
    kept if it passes the base rule and exceeds no cutoff of its stratum.
    """
    wide = cutoffs.groupBy(F.col("stratum").alias("_stratum")).agg(
        *(F.min(F.when(F.col("measure") == m, F.col("cutoff"))).alias(f"_max_{m}") for m in MEASURES)
    )
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    over = F.lit(False)
    for m, value in zip(MEASURES, measures()):
        over = over | F.coalesce(value > F.col(f"_max_{m}"), F.lit(False))
    plain = counted.drop("base_failed", "kept")
    joined = plain.join(wide, F.col(stratum).cast("string").eqNullSafe(F.col("_stratum")), "left")
    return joined.select(*plain.columns, base.alias("base_failed"), (~base & ~over).alias("kept"))


def rate_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", stratum: str = "lang", **options) -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` for each document, without its text."""
    counted = stored(count_text(docs, text, [key, stratum]), "text-counts")
    return judge(counted, stored(fit_cutoffs(counted, labels, key, stratum, **options), "cutoffs"), stratum)


def keep_good(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", stratum: str = "lang", **options) -> DataFrame:
    """The documents that pass, with their own columns."""
    counted = count_text(docs, text, [key, stratum])
    cutoffs = stored(fit_cutoffs(counted, labels, key, stratum, **options), "cutoffs")
    # texts are most of a row, so they go to the Python tasks once, not as a part of the row too
    whole = docs.select(F.struct(*(c for c in docs.columns if c != text)).alias("_rest"), stratum, text)
    good = judge(count_text(whole, text, ["_rest", stratum, text]), cutoffs, stratum).where("kept")
    return good.select(*(F.col(text) if c == text else F.col("_rest")[c].alias(c) for c in docs.columns))
