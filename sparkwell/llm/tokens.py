"""Token ids of whole texts from a public tokenizer file, with a cache of chunks between spaces."""

from __future__ import annotations

import functools
import os
import re
from array import array

import numpy as np

PUNCTUATION = ".,;:!?%$&*#"
# To the tokenizers, the control characters 1C to 1F aren't white space.
_UNIT = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
# The lower-case letters of western European texts beyond a to z.
LETTERS = [c for c in bytes(i for i in range(128, 256) if i not in (0x81, 0x8D, 0x8F, 0x90, 0x9D)).decode("cp1252")
           if c.isalpha() and c == c.lower()]


def _is_western(text: str) -> bool:
    """Whether ``text`` has only characters of western European texts, none of which combine
    with others or change case by their place in a word."""
    if text.isascii():
        return True
    try:
        text.encode("cp1252")
    except UnicodeEncodeError:
        return False
    return True


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of tokenizer file ``name`` in ``folder`` (default: environment variable TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class ChunkTokenizer:
    """Encodes texts by looking up each chunk between single spaces.

    Byte-pair tokenizers of this kind split a text at white space before they merge, so the
    ids of a text are the ids of its chunks in order, each chunk with the white space
    before it. Few chunks are new once the cache is warm, and only those reach the
    tokenizer itself. The cache keeps the first ``max_chunks`` chunks it meets, which hold
    nearly all common ones.
    """

    def __init__(self, path: str, max_chunks: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._cache: dict[str, bytes] = {}
        # A tokenizer that ignores case needs each word once only.
        self._folds = self._tokenizer.encode("A B").ids == self._tokenizer.encode("a b").ids
        # One that also drops white space has nothing to do for a lower-case word but merge its letters.
        self._merge = self._tokenizer.model.tokenize if self._folds and self._tokenizer.encode(" \n").ids == [] else None
        # The model knows letters beyond ASCII by the characters that stand for their bytes.
        self._letters = {ord(c): "".join(piece for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(c))
                         for c in LETTERS} if self._merge else {}
        self._max_chunks = max_chunks
        self._ending = functools.lru_cache(10_000)(
            lambda marks: array("I", self._tokenizer.encode(marks, add_special_tokens=False).ids).tobytes())

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text`` as unsigned 32-bit integers, without special tokens added."""
        if not text:
            return np.empty(0, np.uint32)
        if self._folds and "<|" not in text and _is_western(text):  # special tokens keep their case
            text = text.lower()
            if self._merge and not any(c in text for c in "\x1c\x1d\x1e\x1f"):  # split() takes them for white space
                return self._encode_words(text.split())
        if "  " in text or text[0] == " " or text[-1] == " ":
            units = _UNIT.findall(text)
        else:
            units = (" " + text.replace(" ", "\0 ")).split("\0") if "\0" not in text else _UNIT.findall(" " + text)
            units[0] = units[0][1:]
        cache = self._cache
        found = list(map(cache.get, units))
        if None in found:
            fresh = self._encode_new({unit for unit, ids in zip(units, found) if ids is None})
            found = [fresh[unit] if ids is None else ids for unit, ids in zip(units, found)]
        return np.frombuffer(b"".join(found), np.uint32)

    def _encode_words(self, words: list[str]) -> np.ndarray:
        """Ids of lower-case ``words`` that white space separates."""
        cache, merge = self._cache, self._merge
        found = list(map(cache.get, words))
        if None in found:
            new = {words[i] for i, ids in enumerate(found) if ids is None}
            fresh: dict[str, bytes] = {}
            others = []
            for word in new:
                # Punctuation after a word is encoded apart, as the tokenizer splits there too.
                stem = word.rstrip(PUNCTUATION)
                if not stem.isalpha():
                    others.append(word)
                    continue
                ids = cache.get(stem) if len(stem) < len(word) else None
                if ids is None:
                    letters = stem if stem.isascii() else stem.translate(self._letters)
                    ids = fresh[stem] = array("I", [token.id for token in merge(letters)]).tobytes()
                if len(stem) < len(word):
                    fresh[word] = ids + self._ending(word[len(stem):])
            if others:
                fresh.update((word, array("I", e.ids).tobytes()) for word, e in zip(
                    others, self._tokenizer.encode_batch_fast(others, add_special_tokens=False)))
            found = [fresh[word] if ids is None else ids for word, ids in zip(words, found)]
            if len(cache) < self._max_chunks:
                cache.update(fresh)
        return np.frombuffer(b"".join(found), np.uint32)

    def _encode_new(self, units: set[str]) -> dict[str, bytes]:
        """Ids of chunks that the cache lacks; punctuation after a letter is encoded apart,
        as the tokenizers split there too, so that a word is encoded once for all its endings."""
        cache, stems = self._cache, {}
        for unit in units:
            stem = unit.rstrip(PUNCTUATION)
            if len(stem) < len(unit) and stem[-1:].lower()[-1:].isalpha():  # lower-cased, a letter may end in a mark
                stems[unit] = stem
        needed = units.difference(stems).union(stems.values(), (unit[len(stem):] for unit, stem in stems.items()))
        new, fresh = [], {}
        for unit in needed:
            if unit not in cache:
                if self._merge and (word := unit.lstrip(" \t\r\n")).isalpha() and word.isascii() and word.islower():
                    fresh[unit] = array("I", [token.id for token in self._merge(word)]).tobytes()
                else:
                    new.append(unit)
        if new:
            fresh |= {unit: array("I", e.ids).tobytes()
                      for unit, e in zip(new, self._tokenizer.encode_batch_fast(new, add_special_tokens=False))}
        known = {**{unit: cache[unit] for unit in needed if unit in cache}, **fresh}
        fresh |= {unit: known[stem] + known[unit[len(stem):]] for unit, stem in stems.items()}
        if len(cache) < self._max_chunks:
            cache.update(fresh)
        return fresh


@functools.lru_cache(maxsize=1)
def chunk_tokenizer(path: str) -> ChunkTokenizer:
    """The process's tokenizer for ``path``; tasks that run in one worker share its cache."""
    return ChunkTokenizer(path)
