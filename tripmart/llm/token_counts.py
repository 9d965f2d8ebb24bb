"""Exact token counts of whole texts, however long they are.

A huge text is encoded in overlapping chunks, and the tokenizer's own offsets
tell where its words begin in each. Two chunks are spliced where both begin a
word at the same character, away from either one's edge. Tokenizers cut words
from left to right and merge nothing across them, so from such a place on both
chunks yield the same tokens. Where the chunks share no such place, the overlap
is widened and encoded again.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

_REMEMBERED_WORDS = 400_000


class _Chunk:
    """Where words begin in ``text[begin:stop]``, and how many tokens come before each."""

    def __init__(self, tokenizer: Tokenizer, text: str, begin: int, stop: int):
        found = tokenizer.encode(text[begin:stop], add_special_tokens=False)
        self.begin, self.stop, self.size = begin, min(stop, len(text)), len(found)
        words = np.array(found.word_ids, np.int64)
        first = np.flatnonzero(np.diff(words, prepend=-1))
        offsets = np.array(found.offsets, np.int64).reshape(-1, 2)
        # One character can yield two words; the first stands for the place.
        self.starts, at = np.unique(offsets[first, 0] + begin, return_index=True)
        self.before = first[at]

    def starts_within(self, low: int, high: int) -> np.ndarray:
        return self.starts[(self.starts >= low) & (self.starts <= high)]

    def tokens_before(self, place: int) -> int:
        return int(self.before[np.searchsorted(self.starts, place)])


class TokenCounter:
    """Counts the tokens of a text as ``tokenizer`` yields them, without added special tokens.

    Texts of up to ``chunk_chars`` characters are encoded at once, longer ones in chunks.
    Where the tokenizer drops white space, words of the shorter texts that come
    again are not encoded again; the memory for them is bounded.
    """

    def __init__(self, tokenizer: Tokenizer, chunk_chars: int = 1 << 16, overlap_chars: int = 1024):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer, self._chunk, self._overlap = tokenizer, chunk_chars, overlap_chars
        added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        # An edge may cut a special string in two, so nothing this near to it is trusted.
        self._edge = max(map(len, added), default=0) + 2
        self._by_word = self._drops_spaces() and not any(set(" \n") & set(t) for t in added)
        self._known: dict[str, int] = {"": 0}

    def _drops_spaces(self) -> bool:
        one, two, none = (self._tokenizer.encode(t, add_special_tokens=False) for t in ("a", " a\na ", " \n "))
        return not none.ids and two.ids == one.ids * 2 and len(set(two.word_ids)) == 2

    def __call__(self, text: str) -> int:
        if len(text) > self._chunk:
            return self._count_in_chunks(text)
        if self._by_word:
            return self._count_words(text.replace("\n", " ").split(" "))
        return len(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0])

    def _count_words(self, words: list[str]) -> int:
        if missing := list(set(words).difference(self._known)):
            if len(self._known) + len(missing) > _REMEMBERED_WORDS:
                self._known = {"": 0}
                missing = list(set(words) - {""})
            found = self._tokenizer.encode_batch_fast(missing, add_special_tokens=False)
            self._known.update(zip(missing, map(len, found)))
        return sum(map(self._known.__getitem__, words))

    def _count_in_chunks(self, text: str) -> int:
        left = _Chunk(self._tokenizer, text, 0, self._chunk)
        counted = 0  # tokens before the left chunk's trusted part, less those the chunk itself finds there
        while left.stop < len(text):
            overlap = self._overlap
            while True:
                # The overlap reaches back to a word that the left chunk is sure of.
                sure = left.starts_within(left.begin + 1, left.stop - max(overlap // 2, self._edge))
                begin = min(left.stop - overlap, int(sure[-1]) - 2 * self._edge) if sure.size else left.begin
                begin = max(begin, left.begin)
                if begin == left.begin:  # no place to splice: one chunk of twice the length takes over
                    right = _Chunk(self._tokenizer, text, begin, 2 * left.stop - begin)
                    break
                right = _Chunk(self._tokenizer, text, begin, left.stop + self._chunk)
                both = np.intersect1d(
                    left.starts_within(begin + self._edge, left.stop - self._edge), right.starts, assume_unique=True
                )
                # A mark can still join the character before it once more text is seen.
                places = [p for p in both.tolist() if not unicodedata.combining(text[p])]
                if places:
                    place = places[len(places) // 2]
                    counted += left.tokens_before(place) - right.tokens_before(place)
                    break
                overlap *= 4
            left = right
        return counted + left.size


def token_count_column(text: Column, tokenizer_json: str, chunk_chars: int = 1 << 16) -> Column:
    """Tokens of each text as a long, 0 for null; special strings in a text count as the tokenizer reads them.

    ``tokenizer_json`` is the tokenizer's definition. Its size is that of a
    vocabulary, and it travels with the tasks, so executors need no such file.
    No begin, end or padding tokens are added and no text is cut short.
    """
    made: list[TokenCounter] = []

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        if not made:
            made.append(TokenCounter(Tokenizer.from_str(tokenizer_json), chunk_chars))
        return pd.Series([made[0](t or "") for t in texts], dtype="int64")

    return count(text)
