"""Personal data in text: fixed forms, and a semi-Markov model for the rest.

Addresses and numbers of fixed form come from patterns.  A semi-Markov
conditional random field then looks at every run of words that hold digits or an
``@``.  It scores whole candidate spans of up to ``MAX_WORDS`` words, and dynamic
programming chooses the best boundaries and kinds together.  Spans that no
pattern has found are added.
"""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache, lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone")
OTHER = "other"
_LABELS = (OTHER, *KINDS)
#: No entity is longer, so each word ends few candidates.
MAX_WORDS, MAX_CHARS = 6, 80

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARKED = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches, found from each ``@`` outward so that long words cost no more."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def known_spans(text: str) -> list[Span]:
    """Spans (start, kind, end) of fixed form, in order; places count code points."""
    out = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0")[-3:] or 0) <= 255 for part in m[0].split(".")):
            out.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            out.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                out.append((m.start(), 3, m.end()))
    return sorted(out)


@lru_cache(maxsize=1 << 16)
def _traits(span: str, n_words: int) -> tuple[str, ...]:
    """What the model sees of a whole candidate span."""
    span = span.strip(".,;:!?\"'<>[]")
    digits = re.sub("[^0-9]", "", span)
    rest = re.sub(r"[0-9 ().+-]", "", span)
    out = ["any", f"digits{min(len(digits), 20) // 2}", f"words{n_words}"]
    if re.fullmatch(r"[\w.%+-]+@[\w-]+(\.[\w-]+)*", span):
        out.append("address")
    if re.fullmatch(r"\d{1,3}([.,]\d{1,3}){3}", span) and max(map(int, re.split("[.,]", span))) <= 255:
        out.append("quad")
    if not rest and digits:
        out.append("number")
        if 13 <= len(digits) <= 19 and luhn(digits):
            out.append("checked")
        if 9 <= len(digits) <= 15 and re.match(r"\(?\+?\d{1,4}[) .-]", span) and re.fullmatch(r"\+?[ .-]?(\(?\d{2,4}\)?[ .-]?)+", span):
            out.append("dialled")
    elif rest:
        out.append("letters")
    if re.search(r"\d{4}-\d\d-\d\d|\d:\d\d|[$€%/]", span):
        out.append("date or price")
    return tuple(out)


def _candidates(words: list[str]) -> Iterator[list[tuple[int, tuple[str, ...]]]]:
    """For each end, the (start, traits) of the spans that may end there."""
    for end in range(1, len(words) + 1):
        own = []
        for start in range(end - 1, max(-1, end - 1 - MAX_WORDS), -1):
            span = " ".join(words[start:end])
            if len(span) > MAX_CHARS and start < end - 1:
                break
            own.append((start, (_traits if len(span) <= MAX_CHARS else _traits.__wrapped__)(span, end - start)))
        yield own


def _options(start: int, end: int, traits: tuple[str, ...], weights: dict) -> Iterator[tuple[str, float]]:
    """Labels of a span with their scores; words outside entities stand alone."""
    for label in _LABELS if end - start == 1 else KINDS:
        yield label, sum(weights.get((label, t), 0.0) for t in traits)


def decode(words: list[str], weights: dict) -> list[tuple[int, int, str]]:
    """The best segmentation (start, end, label) of a run of words."""
    best: list[tuple[float, int, str]] = [(0.0, 0, "")]
    for end, own in enumerate(_candidates(words), 1):
        best.append(max((best[a][0] + score, a, label) for a, traits in own for label, score in _options(a, end, traits, weights)))
    out, end = [], len(words)
    while end:
        _, start, label = best[end]
        out.append((start, end, label))
        end = start
    return out[::-1]


def _expected(candidates, weights: dict) -> dict:
    """Expected number of each (label, trait) over all segmentations, by forward and backward sums."""
    n = len(candidates)
    spans = [(a, end, traits, list(_options(a, end, traits, weights))) for end, own in enumerate(candidates, 1) for a, traits in own]
    ahead, behind = [1.0] + [0.0] * n, [0.0] * n + [1.0]
    mass = [sum(math.exp(s) for _, s in options) for *_, options in spans]
    for (a, end, *_), m in zip(spans, mass):
        ahead[end] += ahead[a] * m
    for (a, end, *_), m in sorted(zip(spans, mass), key=lambda x: -x[0][1]):
        behind[a] += behind[end] * m
    out: dict = defaultdict(float)
    for a, end, traits, options in spans:
        for label, score in options:
            p = ahead[a] * math.exp(score) * behind[end] / ahead[n]
            for t in traits:
                out[label, t] += p
    return out


def examples(n: int, seed: int = 7) -> list[list[tuple[str, str]]]:
    """Made-up runs of labelled spans for training: (text, label)."""
    rng = random.Random(seed)
    digits = lambda k: "".join(rng.choice("0123456789") for _ in range(k))

    def card() -> str:
        body = rng.choice("3456") + digits(14)
        number = next(body + d for d in "0123456789" if luhn(body + d))
        return rng.choice(["", " ", "-"]).join(number[i : i + 4] for i in range(0, 16, 4))

    def mistyped() -> str:
        """A card number with a wrong check digit is some other number."""
        number = card()
        return number[:-1] + str((int(number[-1]) + rng.randrange(1, 10)) % 10)

    makers = {
        "email": lambda: rng.choice(["jo.do", "ann_b7", "x" + digits(2)]) + "@" + rng.choice(["mail.example.org", "host" + digits(1) + ".example", "intranet"]),
        "ip": lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
        "card": card,
        "phone": lambda: rng.choice(["+{} ({}) {}-{}", "({1}) {2}-{3}", "{1}-{2}-{3}", "+{} {} {} {}"]).format(digits(1), digits(3), digits(3), digits(4)),
        OTHER: lambda: rng.choice(
            [digits(rng.randrange(1, 9)), f"{digits(1)}.{digits(1)}", f"v{digits(1)}.{digits(2)}.{digits(1)}", f"{digits(2)}.{rng.randrange(256, 999)}.{digits(2)}.{digits(1)}", f"20{digits(2)}-0{rng.randrange(1, 10)}-1{digits(1)}",
             f"1{digits(1)}:{digits(2)}", f"${digits(3)}.{digits(2)}", f"id={digits(12)}", f"{digits(24)}", f"a{digits(6)}f{digits(3)}", "@name", f"{digits(2)}%", mistyped().replace(" ", "")]
        ),
    }
    return [[(makers[k](), k) for k in rng.choices(_LABELS, (6, 1, 1, 1, 1), k=rng.randrange(1, 5))] for _ in range(n)]


@cache
def trained(n: int = 300, rounds: int = 12) -> dict:
    """Weights by stochastic gradient ascent on the likelihood of the examples."""
    data = []
    for run in examples(n):
        words, truth = [], defaultdict(float)
        for text, label in run:
            own = text.split()
            words += own
            for t in _traits(text, len(own)):
                truth[label, t] += 1
        data.append((list(_candidates(words)), truth))
    weights: dict = defaultdict(float)
    for i in range(rounds):
        rate = 0.5 / (1 + i / 4)
        for candidates, truth in data:
            for k, v in _expected(candidates, weights).items():
                weights[k] += rate * (truth.get(k, 0.0) - v - 0.001 * weights[k])
    return dict(weights)


def learnt_spans(text: str, known: list[Span], weights: dict) -> list[Span]:
    """Spans that the model finds and that overlap no known one."""
    out: list[Span] = []
    run: list[re.Match] = []

    def judge() -> None:
        for start, end, label in decode([m[0] for m in run], weights):
            if label != OTHER:
                whole = text[run[start].start() : run[end - 1].end()]
                a = run[start].start() + len(whole) - len(whole.lstrip(".,;:!?\"'<>["))
                b = run[start].start() + len(whole.rstrip(".,;:!?\"'<>]"))
                if a < b and not any(x < b and a < y for x, _, y in known):
                    out.append((a, KINDS.index(label), b))
        run.clear()

    for m in _MARKED.finditer(text):
        if run and (m.start() != run[-1].end() + 1 or text[m.start() - 1] == "\n"):
            judge()
        run.append(m)
    if run:
        judge()
    return out


_SPANS = "array<struct<start:int,kind:int,end:int>>"


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's key, known and learnt: arrays of (start, kind, end) in order.

    Places count code points, ends are exclusive, and ``kind`` is a place in
    ``KINDS``.  Matches of a pattern that fail its check are dropped and not
    retried.  A null or empty text has none.
    """
    weights = trained()
    item = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, learnt = [], []
            for value in batch.column("_text"):
                own = value.as_py() or ""
                sure = known_spans(own)
                for spans, found in ((known, sure), (learnt, learnt_spans(own, sure, weights))):
                    spans.append([dict(zip(("start", "kind", "end"), s)) for s in found])
            yield pa.RecordBatch.from_arrays([batch.column(key), *(pa.array(x, pa.list_(item)) for x in (known, learnt))], [key, "known", "learnt"])

    schema = T.StructType([docs.schema[key], *T.StructType.fromDDL(f"known {_SPANS}, learnt {_SPANS}").fields])
    return docs.select(key, docs[text].alias("_text")).mapInArrow(run, schema)
