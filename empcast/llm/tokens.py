"""Token ids of whole texts, with the work shared between repeats of a word.

The vocabulary file's tokenizer drops white space and never joins text across a space, so the ids
of a text are those of its space-separated words, one after another. Each distinct word is encoded
once per task and looked up afterwards; ids always equal those of the tokenizer itself.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from array import array

import numpy as np
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"
#: Words whose ids one task keeps; the store starts anew beyond it, which costs time, not results.
MAX_WORDS = 200_000

# Letters, single digits and symbol runs of Latin-1 text, as the tokenizer separates them. An
# apostrophe may start a contraction, so words with one take the tokenizer's own path.
_LATIN = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[!-&(-/:-@\[-`{-~]+")
_PLAIN = re.compile(r"(?:[A-Za-zÀ-ÖØ-öø-ÿ0-9]|[!-&(-/:-@\[-`{-~])*")


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


@functools.cache
def _byte_letters() -> dict[int, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return {b: b if b in shown else next(hidden) for b in range(256)}


class WordEncoder:
    """Encode texts as arrays of ids, reusing the ids of words seen before."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        # Words that hold a token added to the vocabulary, such as "<|endoftext|>", have its id.
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or r"(?!)", re.IGNORECASE)
        self.clear()

    def clear(self) -> None:
        """Forget all words; a task does so at its end, as its process lives on for other work."""
        self.index: dict[str, int] = {}
        self.parts: dict[str, bytes] = {}
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _part(self, part: str) -> bytes:
        found = self.parts.get(part)
        if found is None:
            shown = part.encode().decode("latin-1").translate(_byte_letters())
            found = self.parts[part] = array("I", [t.id for t in self.model.tokenize(shown)]).tobytes()
        return found

    def _word(self, word: str) -> bytes:
        if _PLAIN.fullmatch(word) and not self.added.search(word):
            return b"".join(map(self._part, _LATIN.findall(word.lower())))
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _learn(self, words: set[str]) -> None:
        found = [self._word(w) for w in words]
        self.index.update(zip(words, range(len(self.index), len(self.index) + len(words))))
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), np.uint32)])
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])

    def _indices(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Word indices of all texts in a row, and how many words each text has."""
        words = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.index) > MAX_WORDS:
            self.clear()
        new = set().union(*words) - self.index.keys()
        if new:
            self._learn(new)
        counts = np.fromiter(map(len, words), np.int64, len(words))
        at = map(self.index.__getitem__, itertools.chain.from_iterable(words))
        return np.fromiter(at, np.int64, counts.sum()), counts

    def lengths(self, texts: list[str]) -> np.ndarray:
        """The number of ids of each text."""
        flat, counts = self._indices(texts)
        total = np.concatenate([[0], np.cumsum(np.diff(self.starts)[flat])])
        return np.diff(total[np.concatenate([[0], np.cumsum(counts)])])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        flat, counts = self._indices(texts)
        lengths = np.diff(self.starts)[flat]
        total = np.concatenate([[0], np.cumsum(lengths)])
        at = np.repeat(self.starts[flat] - total[:-1], lengths) + np.arange(total[-1])
        bounds = total[np.cumsum(counts)]
        return np.split(self.ids[at], bounds[:-1]) if len(texts) else []


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder per task process and vocabulary file."""
    return WordEncoder(path)
