"""Token ids of whole texts with a public tokenizer file.

A tokenizer never merges across the words of a text, and most words of a corpus
recur.  Each Python process therefore keeps the ids of the words it has met,
and only new words go through the tokenizer.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from array import array
from collections.abc import Iterable
from itertools import islice

from tokenizers import Tokenizer

#: White space as the tokenizers' patterns see it.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PUNCTUATION = ".,;:!?#$%&*|()"
#: Words held for each process, in two halves; beyond that, those that weren't met since the last change of halves are dropped.
MAX_WORDS = 600_000


def _byte_symbols() -> str:
    """The character that stands for each byte in byte-level vocabularies."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(byte if byte in shown else next(others)) for byte in range(256))


_SYMBOLS = _byte_symbols()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class Encoder:
    """Ids of texts as little-endian unsigned 32-bit values.

    Two kinds of tokenizers are cut into words: byte-level ones, whose words carry
    the space before them, and those that drop white space and end words at
    letters.  Any other tokenizer encodes whole texts.
    """

    def __init__(self, definition: str):
        rules = json.loads(definition)["pre_tokenizer"] or {}
        steps = rules.get("pretokenizers", [rules])
        self.tokenizer = Tokenizer.from_str(definition)
        self.lower = steps[0].get("type") == "Split" and steps[0].get("behavior") == "Removed"
        if self.lower:
            self.split = re.compile(f"[^{_SPACE}]+").findall
        elif steps[0].get("type") == "ByteLevel" and steps[0]["use_regex"] and not steps[0]["add_prefix_space"]:
            self.split = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+").findall
        else:
            self.split = lambda text: [text]
        self.plain = re.compile(f"( ?[{_LETTERS}]+)([{_PUNCTUATION}]*)").fullmatch
        self.words: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}

    def _learn(self, new: list[str]) -> None:
        """Letters with punctuation behind them are two parts, which skip the tokenizer's own splitting."""
        halves, others = {}, []
        for word in new:
            letters = word.rstrip(_PUNCTUATION)
            bare = letters.removeprefix(" ")
            if bare.isascii() and bare.isalpha():  # most words; the pattern is slower
                halves[word] = (letters.lower() if self.lower else letters, word[len(letters) :])
            elif found := self.plain(word):
                halves[word] = (found[1].lower() if self.lower else found[1], found[2])
            else:
                others.append(word)
        for word, encoding in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.words[word] = array("I", encoding.ids).tobytes()
        parts = list({p for both in halves.values() for p in both if p not in self.parts})
        if parts:
            # one call turns the bytes of all parts into the tokenizer's symbols
            symbols = codecs.charmap_decode("\n".join(parts).encode(), "strict", _SYMBOLS)[0]
            model = self.tokenizer.model
            for part, symbol in zip(parts, symbols.split("Ċ")):
                self.parts[part] = array("I", [t.id for t in model.tokenize(symbol)]).tobytes()
        for word, (letters, rest) in halves.items():
            self.words[word] = self.parts[letters] + self.parts[rest]

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text; a null text has none."""
        out: list[bytes] = []
        texts = iter(texts)
        while some := [self.split(text or "") for text in islice(texts, 64)]:
            if len(self.words) > MAX_WORDS // 2:
                self.words, self.earlier, self.parts = {}, self.words, {"": b""}
            missing = set().union(*some).difference(self.words)
            again = missing & self.earlier.keys()
            self.words.update((word, self.earlier[word]) for word in again)
            self._learn(list(missing - again))
            out += [b"".join(map(self.words.__getitem__, words)) for words in some]
        return out


_encoders: dict[int, Encoder] = {}


def encoder(definition: str) -> Encoder:
    """This process's encoder for a tokenizer file, kept between tasks."""
    key = hash(definition)
    if key not in _encoders:
        _encoders[key] = Encoder(definition)
    return _encoders[key]
