"""Secrets in text: known forms, and random-looking strings by character statistics.

Two Markov models give the probability of each character after the one before
it, in random strings (keys, hashes) and in ordinary words and identifiers.  A
long token whose log-likelihood ratio favours the random model is a secret.
The first is trained on made-up strings, the second on the words of all
documents.  Everything is a DataFrame operation.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Kinds with their pattern and the least length of the pattern's group.
KNOWN = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"(?<![0-9a-f])([0-9a-f]{24,})", 24),
}
#: The kind that the models find, and the tokens they judge.
LEARNT = "random"
TOKEN = r"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{16,})"
KINDS = (*KNOWN, LEARNT)
#: Log-likelihood ratio from which a token is random.
THRESHOLD = 20.0
#: Random strings made for training.
SAMPLE_STRINGS = 5000
_ALPHABET = 66


def _transitions(strings: DataFrame) -> DataFrame:
    """How often each character follows another, by label; a string counts ``n`` times."""
    pairs = F.explode(F.regexp_extract_all("s", F.lit("(?=([A-Za-z0-9+/_-]{2}))"), F.lit(1))).alias("pair")
    return strings.select("label", "n", pairs).groupBy("label", "pair").agg(F.sum("n").alias("n"))


def labelled_strings(docs: DataFrame, text: str) -> DataFrame:
    """Training strings (label, s, n): digests in three spellings are random, the corpus is ordinary.

    Each different word of the corpus comes once, with its number of occurrences.
    Words also occur in capitals, and joined as in identifiers.
    """
    digest = F.sha2(F.col("id").cast("string"), 256)
    coded = F.translate(F.base64(F.unhex(digest)), "=", "")
    made = docs.sparkSession.range(SAMPLE_STRINGS)
    random = made.select(F.lit(1).alias("label"), F.explode(F.array(digest, coded, F.upper(coded))).alias("s"), F.lit(1).cast("bigint").alias("n"))
    # secrets of known form aren't ordinary text
    plain = F.regexp_replace(text, "|".join(f"(?:{pattern})" for pattern, _ in KNOWN.values()), " ")
    words = docs.select(F.explode(F.split(plain, r"\s+")).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    joined = F.regexp_replace(F.concat(F.lit(" "), "word", F.lit(" ")), "[^A-Za-z0-9]+", "_")
    spellings = F.array("word", F.upper("word"), joined, F.initcap("word"))
    return random.unionByName(words.select(F.lit(0).alias("label"), F.explode(spellings).alias("s"), "n"))


def train(strings: DataFrame) -> list[float]:
    """Log-likelihood ratio of each transition, at 128 * first character + second.

    Only the counts of the alphabet's pairs reach the driver, at most 8,712 rows.
    Unseen transitions count as seen once.
    """
    seen: dict[tuple[int, str], int] = {(r.label, r.pair): r.n for r in _transitions(strings).collect()}
    totals: dict[tuple[int, str], int] = defaultdict(int)
    for (label, pair), n in seen.items():
        totals[label, pair[0]] += n
    ratios = [0.0] * (128 * 128)
    letters = {c for _, pair in seen for c in pair}
    for a in letters:
        for b in letters:
            share = [(seen.get((label, a + b), 0) + 1) / (totals[label, a] + _ALPHABET) for label in (0, 1)]
            ratios[128 * ord(a) + ord(b)] = math.log(share[1] / share[0])
    return ratios


def _score(token: F.Column, ratios: list[float]) -> F.Column:
    """Summed log-likelihood ratio of a token's transitions."""
    table = F.split(F.lit(",".join(f"{r:.3g}" for r in ratios)), ",").cast("array<double>")
    start = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum"))
    return F.aggregate(
        F.split(token, ""),
        start,
        lambda acc, c: F.struct(F.ascii(c).alias("last"), (acc["sum"] + F.get(table, acc["last"] * 128 + F.ascii(c))).alias("sum")),
        lambda acc: acc["sum"],
    )


def _matches(text: F.Column, pattern: str, kind: int) -> F.Column:
    """Each match with the length of the text before it, and a last entry without a match."""
    gaps = F.transform(F.split(text, pattern, -1), lambda s: F.char_length(s))
    sizes = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda s: F.char_length(s))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(1))
    zipped = F.arrays_zip(gaps.alias("gap"), sizes.alias("size"), values.alias("value"))
    rows = F.transform(
        zipped,
        lambda m, i: F.struct(F.lit(kind).alias("kind"), i.alias("i"), m["gap"].alias("gap"), m["size"].alias("size"), m["value"].alias("value")),
    )
    return F.when(text.rlike(pattern), rows).otherwise(F.array().cast("array<struct<kind:int,i:int,gap:int,size:int,value:string>>"))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's key, known and learnt: arrays of (start, kind, end) in order.

    Places count code points, ends are exclusive, and ``kind`` is a place in
    ``KINDS``.  Matches of a known form that are too short are dropped and not
    retried.  Random tokens count only where they overlap no known form.  A null or
    empty text has none.
    """
    ratios = train(labelled_strings(docs, text))
    patterns = [pattern for pattern, _ in KNOWN.values()] + [TOKEN]
    body = F.col(text)
    found = docs.select(F.col(key).alias("doc"), F.inline(F.concat(*(_matches(body, p, i) for i, p in enumerate(patterns)))))
    good = F.lit(False)
    for kind, (_, least) in enumerate(KNOWN.values()):
        good = good | ((F.col("kind") == kind) & (F.char_length("value") >= least))
    random = F.when(F.col("kind") == len(KNOWN), _score(F.col("value"), ratios) >= THRESHOLD).otherwise(good)
    judged = found.where("size is not null").select("doc", "kind", "i", (F.col("gap") + F.col("size")).alias("step"), "size", random.alias("good"))
    end = F.sum("step").over(Window.partitionBy("doc", "kind").orderBy("i")).cast("int")
    placed = judged.withColumn("end", end).where("good").select("doc", F.struct((F.col("end") - F.col("size")).alias("start"), "kind", "end").alias("span"))
    spans = placed.groupBy("doc").agg(F.array_sort(F.collect_list("span")).alias("spans"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    both = docs.select(F.col(key).alias("doc")).join(spans, "doc", "left").withColumn("spans", F.coalesce("spans", none))
    known = both.withColumn("known", F.filter("spans", lambda s: s["kind"] < len(KNOWN)))
    free = F.filter(
        "spans",
        lambda s: (s["kind"] == len(KNOWN)) & ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])),
    )
    return known.select(F.col("doc").alias(key), "known", free.alias("learnt"))


def write_spans(spans: F.Column, kinds: tuple[str, ...] = KINDS) -> F.Column:
    """Spans as kind:start:end, comma-joined in order."""
    names = F.array(*(F.lit(k) for k in kinds))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
