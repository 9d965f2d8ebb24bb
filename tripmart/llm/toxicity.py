"""Toxicity scores that see through disguised words.

A word can be hidden behind look-alike signs (``1d10t``), spaces (``i d i o t``) or repeated
letters (``idiooot``). Such a token is read as a lattice of the letters each sign may stand for, in
which a space is either dropped or ends a word. The
likeliest path under a character language model restores the words, and restored
texts are scored by words that toxic documents use and others don't.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters that a sign can stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i", "|": "il"}
_HISTORY = 3
# From here on scripts have thousands of letters. Those in no word that is sought count as one, so that
# the runs to remember stay few.
_LARGE_SCRIPTS, _OTHER = "\u2e80", "\u3013"
_BEAM = 64
_WORDS = re.compile(r"[^\W\d_]+")
# A token of letters, digits and signs that has a look-alike and a letter.
_DISGUISED = re.compile(r"(?<![\w@$!|])[^\W\d_]*[013-578@$!|][\w@$!|]*")
_REPEATED = re.compile(r"\b(?=\w*?([^\W\d_])\1\1)\w+")
_REMEMBERED_LENGTH = 60
# Up to four equal signs can be letters of their own, as in m1111on.
_STRETCHED = re.compile(r"(.)\1{4,}")
_SEPARATOR = re.compile(r"[\s.,;:/*_~-]+")
# Single letters or signs with any white space or marks between them.
_SPACED = re.compile(r"(?<!\S)(?:[^\W_]|[@$!|])(?:[\s.,;:/*_~-]++(?:[^\W_]|[@$!|])(?![^\W_])){2,}+")


@dataclass(frozen=True)
class ToxicityModel:
    """How likely a document with a word is toxic, and counts of letters after letters."""

    words: dict[str, float]
    letters: dict[str, float]
    base: float


def _large_letters(words: Iterable[str]) -> list[str]:
    """Letters of large scripts in ``words``."""
    return sorted({letter for word in words for letter in word if letter >= _LARGE_SCRIPTS})


def _letter_counts(words: DataFrame, large: list[str]) -> dict[str, float]:
    """Weights of letter runs up to four long, word ends included, over ``words(word, weight)``.

    Runs of four are added up first; they hold all shorter ones. ``large`` names the letters of large scripts that count as themselves.
    """
    counted = lambda letter: F.when((letter < _LARGE_SCRIPTS) | letter.isin(large), letter).otherwise(F.lit(_OTHER))
    letters = F.transform(F.split("word", ""), counted)
    text = F.concat(F.lit("^" * _HISTORY), F.array_join(letters, ""), F.lit("$"))
    runs = words.select("weight", F.length("word").alias("size"), text.alias("text")).select(
        "weight", F.explode(F.transform(F.sequence(F.lit(1), F.col("size") + 1), lambda i: F.substring("text", i, _HISTORY + 1))).alias("run")
    )
    # Whole thousandths add up to the same sum in any order.
    sums = runs.groupBy("run").agg(F.sum(F.round(F.col("weight") * 1000).cast("long")).alias("weight"))
    counts: Counter[str] = Counter()
    for run, weight in sums.toLocalIterator():
        for start in range(_HISTORY + 1):
            counts[run[start:]] += weight
            counts[run[start:-1] + "\0"] += weight
    return {run: weight / 1000 for run, weight in counts.items()}


def fit(docs: DataFrame, labels: DataFrame, least_documents: int = 4, least_chance: float = 0.7) -> ToxicityModel:
    """Learn from all of ``docs(doc_id, text)`` that have a label in ``labels(doc_id, toxic)``.

    Words in ``least_documents`` toxic documents or more, which make a document toxic with a chance
    over ``least_chance``, are sought, and every word teaches the letters. Only a text's distinct words travel to its label.
    Learnt from two thirds of such labels and judged on the rest, 0.7 was the highest chance that still found over 95 of 100 toxic documents.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(r"\p{L}+"), 0))
    # The empty word stands in every document, and so counts them.
    units = docs.select("doc_id", F.array_join(F.array_append(words, F.lit("")), " ").alias("words"))
    labels = labels.where("toxic is not null").select("doc_id", (F.col("toxic") == 1).cast("int").alias("toxic"))
    # Labels grow with the texts, so they are never sent whole to every executor.
    labelled = units.join(labels.hint("shuffle_hash"), "doc_id")
    counts = labelled.select("toxic", F.explode(F.split("words", " ")).alias("word")).groupBy("word")
    counts = counts.agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).persist()
    try:
        every = counts.where("word = ''").first()
        base = every.t / every.n if every else 0.0
        chance = (F.col("t") + 2 * base) / (F.col("n") + 2)
        judged = counts.where("word != ''").select("word", "n", chance.alias("p"), ((F.col("t") >= least_documents) & (chance > least_chance)).alias("telling"))
        telling = {r.word: r.p for r in judged.where("telling").select("word", "p").collect()}
        # Words count by how many documents hold them, dampened; those sought count most.
        weight = F.log1p("n") * F.when(F.col("telling"), 10).otherwise(1)
        letters = _letter_counts(judged.select("word", weight.alias("weight")), _large_letters(telling))
    finally:
        counts.unpersist()
    return ToxicityModel(telling, letters, base)


class Scorer:
    """Restores disguised words and scores whole texts."""

    def __init__(self, model: ToxicityModel):
        self._model = model
        self._large = set(_large_letters(model.words))
        self._cost = lru_cache(200_000)(self._letter_cost)
        self._remembered = lru_cache(100_000)(self._restore)

    def restore(self, token: str) -> str:
        """The likeliest words behind a token. Those of short tokens are remembered."""
        return self._remembered(token) if len(token) <= _REMEMBERED_LENGTH else self._restore(token)

    def _letter(self, letter: str) -> str:
        """What a letter counts as in runs."""
        return letter if letter < _LARGE_SCRIPTS or letter in self._large else _OTHER

    def _letter_cost(self, history: str, letter: str) -> float:
        """Log probability of a letter, mixed from long to short histories."""
        chance, letters = 1e-4, self._model.letters
        for start in range(len(history), -1, -1):
            if seen := letters.get(history[start:] + "\0"):
                chance = (letters.get(history[start:] + letter, 0.0) + 2 * chance) / (seen + 2)
        return math.log(chance)

    def _restore(self, token: str) -> str:
        """Viterbi over the token's lattice of letters.

        States are the last letters, each with its score and the chain of letters that led there. A repeat
        of the letter before may also be dropped. A separator is dropped or ends a word.
        """
        start = "^" * _HISTORY
        states: dict[str, tuple[float, tuple | None]] = {start: (0.0, None)}
        before = ""
        for sign in token:
            if sign == " ":
                ended = [(score + self._cost(history, "$"), path) for history, (score, path) in states.items() if history != start]
                if ended:
                    score, path = max(ended, key=lambda s: s[0])
                    if start not in states or score > states[start][0]:
                        states[start] = score, (path, " ")
                continue
            ahead: dict[str, tuple[float, tuple | None]] = {}
            for history, (score, path) in states.items():
                for letter in LOOK_ALIKES.get(sign, sign):
                    counted = self._letter(letter)
                    key, found = (history + counted)[-_HISTORY:], score + self._cost(history, counted)
                    if key not in ahead or found > ahead[key][0]:
                        ahead[key] = found, (path, letter)
                if sign == before and history != start and (history not in ahead or score > ahead[history][0]):
                    ahead[history] = score, path
            states = ahead if len(ahead) <= _BEAM else dict(sorted(ahead.items(), key=lambda s: s[1][0], reverse=True)[:_BEAM])
            before = sign
        path = max(((score + self._cost(history, "$"), path) for history, (score, path) in states.items()), key=lambda s: s[0])[1]
        letters = []
        while path:
            path, letter = path
            letters.append(letter)
        return "".join(reversed(letters))

    def words(self, text: str) -> set[str]:
        """Words of a text in lower case, with those that were disguised."""
        text = text.lower()
        found = set(_WORDS.findall(text))
        hidden = {t for t in _DISGUISED.findall(text) if len(t) > 2 and _WORDS.search(t)}
        hidden |= {m[0] for m in _REPEATED.finditer(text)}
        hidden = {_STRETCHED.sub(r"\1\1\1\1", h) for h in hidden}
        hidden = {_SEPARATOR.sub(" ", h) for h in (*hidden, *(m[0] for m in _SPACED.finditer(text)))}
        hidden |= {h.rstrip("!|") for h in hidden}
        return found.union(*(self.restore(h).split() for h in hidden if h))

    def __call__(self, text: str | None) -> float:
        """Probability that a text is toxic, each telling word being a reason of its own."""
        known = self._model.words
        clean = 1.0
        for word in self.words(text or "") & known.keys():
            clean *= 1 - known[word]
        return 1 - clean * (1 - 0.1 * self._model.base)


def toxicity_column(text: Column, model: ToxicityModel) -> Column:
    """Scores of whole texts, from 0 to 1; null and empty texts get the lowest."""
    made: list[Scorer] = []

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not made:
            made.append(Scorer(model))
        return texts.map(made[0]).astype(float)

    return score(F.coalesce(text, F.lit("")))
