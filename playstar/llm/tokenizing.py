"""Whole-text token ids from a tokenizer file, with each distinct word encoded once.

Byte-pair tokenizers split a text into words before merging, so the ids of a
text are the ids of its words in order. Natural text repeats its words, so a
worker keeps the ids of the words it has seen and asks the tokenizer only for
new ones. Texts in which a space is no certain word boundary (runs of white
space, control characters) go to the tokenizer whole; the ids are the same
either way.
"""

from __future__ import annotations

import os
import sys
from array import array
from itertools import chain

import numpy as np

ID = np.dtype("<u4")
# Words on which a tokenizer shows whether its model alone gives the same ids.
_PROBES = ["the", "Word", "tokenizer", "ABC", "incomprehensibilities"]
_MARKS = ".,;:!?"
CACHED_WORDS = 1_200_000  # about 250 MB in a worker; the cache starts anew beyond it
# White space besides blanks and line feeds; a search for each is faster than one pattern.
_OTHER_SPACES = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]

_loaded: dict[str, WordwiseEncoder] = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoder(path: str) -> WordwiseEncoder:
    """The encoder of a tokenizer file, loaded once per worker process."""
    if path not in _loaded:
        _loaded[path] = WordwiseEncoder(path)
    return _loaded[path]


class WordwiseEncoder:
    """``encode(texts)`` gives each text's ids as little-endian 32-bit bytes,
    equal to ``Tokenizer.encode(text, add_special_tokens=False)``.

    The tokenizer must start a new word at a single space between two
    non-space characters, as byte-level and white-space-dropping ones do.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._drops_space = not self._ids("a b")[1:-1] and not self._ids(" ")
        self._mark = "\x07" if self._drops_space else "\r"
        self._between = f" {self._mark} " if self._drops_space else self._mark
        marks = self._ids(self._mark)
        self._mark_id = marks[0] if len(marks) == 1 else None
        self._words: dict[str, bytes] = {}
        self._letters = 0  # of the words kept
        self._model = None
        self._encode_words(_PROBES)
        probes, self._words = self._words, {}
        self._model = self._tokenizer.model if sys.byteorder == "little" else None
        self._encode_words(_PROBES)
        if self._words != probes:
            self._model = None
        self._words = {}
        # Marks that follow a word or a line without a space.
        self._lone = {x: np.array(self._ids(x), dtype=ID).tobytes() for x in (*_MARKS, "\n")}

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _split(self, text: str) -> list[str] | None:
        """The words whose ids make up the text's, or None if it must be
        encoded whole. The first word has no space before it; where spaces
        count, the mark in front tells it from the same word inside a text."""
        if self._mark_id is None or not text or self._mark in text:
            return None
        if self._drops_space:
            return text.replace("\n", " ").split(" ")
        if "  " in text or " \n" in text or "\n " in text or text[0] in " \n" or text[-1] in " \n":
            return None
        for c in _OTHER_SPACES:
            if c in text:
                return None
        words = text.split(" ")
        words[0] = self._mark + words[0]
        return words

    def _compound(self, word: str) -> tuple[str, ...]:
        """The simpler words and marks that a word consists of, if any: it
        ends in a punctuation mark after a letter, or a line ends inside it."""
        if "\n" in word and not self._drops_space:
            lines = word.split("\n")
            if all(lines) and lines[0] != self._mark:
                return (lines[0], *chain.from_iterable(("\n", self._mark + x) for x in lines[1:]))
        elif len(word) > 2 and word[-1] in _MARKS and word[-2] < "\u0250" and word[-2].isalpha():
            return (word[:-1], word[-1])
        return ()

    def _learn(self, words: set[str]) -> None:
        """Add the words' ids to the known ones: compounds from their parts,
        the others in one call of the tokenizer, with marks between them."""
        compounds = []
        while words:
            parts = [(w, p) for w in words if (p := self._compound(w))]
            compounds.append(parts)
            simple = words.difference(w for w, _ in parts)
            self._encode_words(list(simple))
            words = {x for _, p in parts for x in p if x not in self._lone}.difference(self._words)
        for parts in reversed(compounds):
            for word, own in parts:
                self._words[word] = b"".join([self._lone.get(x) or self._words[x] for x in own])

    def _encode_words(self, words: list[str]) -> None:
        if self._model:
            # Plain letters are one word to the tokenizer: only its merges are left to do.
            merge = self._model.tokenize
            space = "" if self._drops_space else "\u0120"
            others = []
            for w in words:
                if w.isascii() and w.isalpha():
                    word = w.lower() if self._drops_space else space + w
                    self._words[w] = array("I", [t.id for t in merge(word)]).tobytes()
                else:
                    others.append(w)
            words = others
        if not words:
            return
        if self._drops_space:
            pieces = words
        else:
            pieces = [w[1:] if w[0] == self._mark else " " + w for w in words]
        ids = np.array(self._ids(self._between.join(pieces)), dtype=ID)
        cuts = np.flatnonzero(ids == self._mark_id)
        if len(cuts) != len(words) - 1:  # a word's own ids hold the mark's: encode one by one
            self._words.update((w, np.array(self._ids(p), dtype=ID).tobytes()) for w, p in zip(words, pieces))
            return
        raw = ids.tobytes()
        starts = chain([0], (4 * (cuts + 1)).tolist())
        ends = chain((4 * cuts).tolist(), [len(raw)])
        self._words.update((w, raw[a:b]) for w, a, b in zip(words, starts, ends))

    def encode(self, texts: list[str], cached_words: int = CACHED_WORDS) -> list[bytes]:
        """``cached_words``: how many words, of 20 letters on average, to keep
        for later texts."""
        split = [self._split(t) for t in texts]
        if len(self._words) > cached_words or self._letters > 20 * cached_words:
            self._words.clear()
            self._letters = 0
        new = set(chain.from_iterable(s for s in split if s)).difference(self._words)
        self._letters += sum(map(len, new))
        self._learn(new)
        known = self._words.__getitem__
        return [
            b"".join(map(known, s)) if s else np.array(self._ids(t), dtype=ID).tobytes()
            for s, t in zip(split, texts)
        ]


def encode_rows(path: str, texts: list[str | None], end_id: int, at_once: int = 256, cached_words: int = CACHED_WORDS):
    """Each text's ids (null: no text) followed by ``end_id``, as bytes; a
    few hundred texts are encoded at a time, so memory stays bounded."""
    end = np.array([end_id], dtype=ID).tobytes()
    own = encoder(path)
    for i in range(0, len(texts), at_once):
        for ids in own.encode([t or "" for t in texts[i : i + at_once]], cached_words):
            yield ids + end
