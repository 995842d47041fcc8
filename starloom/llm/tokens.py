"""Token ids of whole texts, encoding each distinct word once per worker.

A byte-level tokenizer that splits text before every word's leading space
gives a word the same ids wherever it stands. Texts are therefore cut at
single spaces between words, and only words the worker has not met are handed
to the tokenizer; the rest come from a bounded cache.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

# Words in one generation of a worker's cache, about 250 bytes each. When it is
# full it becomes the old one; words met again move on to the new one.
CACHED_WORDS = 500_000
# Longer words (text without spaces) are encoded but not kept.
CACHED_CHARS = 64
# Texts are cut into words this many characters at a time.
STEP_CHARS = 1_000_000

_SPACE_RUN = re.compile(r"\s | \s")
_WORD_BREAK = re.compile(r"(?<=\S) (?=\S)")
# New words are encoded together, this many in a text.
_TOGETHER = 50


class TextEncoder:
    """Encodes texts with a ``tokenizers`` JSON file given as a string.

    ``cached_words``, by default ``CACHED_WORDS``, trades memory for speed and changes no ids.
    """

    def __init__(self, tokenizer_json: str, end_id: int, cached_words: int | None = None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per Spark task
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._end = np.array([end_id], "<u4").tobytes()
        # Whether a token starts with a space (written as this letter in the vocabulary).
        vocabulary = self._tokenizer.get_vocab()
        self._starts_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._starts_word[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True
        self._cached_words = CACHED_WORDS if cached_words is None else cached_words
        self._cache: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text and the end id, as little-endian uint32 arrays.

        A NULL text is the empty text.
        """
        step: list[str] = []
        chars = 0
        for text in texts:
            step.append(text or "")
            chars += len(step[-1])
            if chars >= STEP_CHARS:
                yield from self._encode(step)
                step, chars = [], 0
        yield from self._encode(step)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self._cache) > self._cached_words:
            self._older, self._cache = self._cache, {}
        words = [_WORD_BREAK.split(t) if _SPACE_RUN.search(t) else t.split(" ") for t in texts]
        starts = self._ids([w.pop(0) for w in words])
        known = [list(map(self._cache.get, w)) for w in words]
        unknown = {w for ws, ids in zip(words, known) if None in ids for w, i in zip(ws, ids) if i is None}
        new = {w: self._older[w] for w in unknown & self._older.keys()}
        new |= self._new_words(list(unknown - new.keys()))
        self._cache.update((w, ids) for w, ids in new.items() if len(w) <= CACHED_CHARS)
        return [
            np.frombuffer(b"".join([start, *[new[w] if i is None else i for w, i in zip(ws, ids)], self._end]), "<u4")
            for start, ws, ids in zip(starts, words, known)
        ]

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _new_words(self, words: list[str]) -> dict[str, bytes]:
        """The ids of each word with a space before it."""
        # Empty words and words around longer runs of spaces stand alone; in a
        # text of others, the tokens that start with a space show where each begins.
        alone = [w for w in words if not w or " " in w]
        plain = [w for w in words if w and " " not in w]
        out = dict(zip(alone, self._ids([" " + w for w in alone])))
        groups = [plain[i : i + _TOGETHER] for i in range(0, len(plain), _TOGETHER)]
        for group, ids in zip(groups, self._ids([" " + " ".join(g) for g in groups])):
            begins = np.flatnonzero(self._starts_word[np.frombuffer(ids, "<u4")]) * 4
            out.update((w, ids[a:b]) for w, a, b in zip(group, begins, [*begins[1:], len(ids)], strict=True))
        return out


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str, end_id: int, cached_words: int | None = None) -> TextEncoder:
    """The encoder of this Python worker, kept between tasks."""
    return TextEncoder(tokenizer_json, end_id, cached_words)
