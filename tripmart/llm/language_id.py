"""Language identification by words first and character n-grams where words fail.

A known word is scored by its log frequency in each language. A word that was
never seen is scored by its longest known character n-grams, from five letters
down to one.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
LONGEST_GRAM = 5
_WORDS = re.compile(r"[^\W\d_]+")
_REMEMBERED_TOKENS = 300_000
_TOKENS_AT_ONCE = 50_000


def _letters_only(token: str) -> list[str]:
    """Runs of letters in a token, in lower case.

    The expression also takes a superscript two or a Roman numeral for letters; words with such signs are cut there.
    """
    words = _WORDS.findall(token.lower())
    if all(map(str.isalpha, words)):
        return words
    return "".join(c if c.isalpha() else " " for word in words for c in f"{word} ").split()


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies by language of words and of word parts; a row of ``logs`` for each."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    logs: np.ndarray


def _logs(counts: DataFrame, languages: list[str], largest: int) -> tuple[list[str], np.ndarray]:
    """The ``largest`` most frequent units and their smoothed log frequency in each language."""
    by_language = [F.sum(F.when(F.col("lang") == x, F.col("n")).otherwise(0)).alias(f"c{i}") for i, x in enumerate(languages)]
    table = counts.groupBy("unit").agg(F.sum("n").alias("total"), *by_language)
    sums = np.array(table.agg(*[F.sum(f"c{i}") for i in range(len(languages))]).first(), dtype=float)
    rows = table.orderBy(F.desc("total"), "unit").limit(largest).collect()
    found = np.array([r[2:] for r in rows], dtype=float).reshape(-1, len(languages))
    return [r["unit"] for r in rows], np.log((found + 0.1) / (sums + 1)).astype(np.float32)


def fit(labelled: DataFrame, documents: int = 20_000, words: int = 100_000, grams: int = 100_000) -> LanguageModel:
    """Learn from ``labelled(doc_id, text, lang)``.

    About ``documents`` rows, chosen by a hash of doc_id, are counted, and the
    most frequent ``words`` and ``grams`` kept, so the model's size is bounded
    whatever the size of the corpus. Rows without text or language teach nothing.
    """
    labelled = labelled.where("text is not null and lang is not null")
    share = min(1.0, documents / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    units = chosen.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)).alias("unit"))
    counts = units.groupBy("lang", "unit").agg(F.count("*").alias("n")).persist()
    try:
        languages = sorted(r[0] for r in counts.select("lang").distinct().collect())
        if not languages:
            return LanguageModel([], {}, {}, np.zeros((0, 0), np.float32))
        known, word_logs = _logs(counts, languages, words)
        size = F.length("unit")
        parts = F.flatten(
            F.transform(
                F.sequence(F.lit(1), F.least(size, F.lit(LONGEST_GRAM))),
                lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.substring("unit", i, n)),
            )
        )
        pieces, gram_logs = _logs(counts.select("lang", "n", F.explode(parts).alias("unit")), languages, grams)
    finally:
        counts.unpersist()
    places = {g: i + len(known) for i, g in enumerate(pieces)}
    return LanguageModel(languages, {w: i for i, w in enumerate(known)}, places, np.vstack([word_logs, gram_logs]))


class Scorer:
    """Scores texts with a model and remembers the tokens it met, a bounded number of them.

    A token is what stands between white space. The log frequencies of its
    words are added up once, so a text costs one look-up per token.
    """

    def __init__(self, model: LanguageModel):
        self._model = model
        self._places: dict[str, int] = {}
        # A row for each token: the sum for each language, and the number of words.
        self._rows = np.zeros((_REMEMBERED_TOKENS, len(model.languages) + 1), np.float32)

    def _parts(self, word: str) -> list[int]:
        """Rows of a known word, or else of its longest known parts."""
        place = self._model.words.get(word)
        if place is not None:
            return [place]
        grams = self._model.grams
        for n in range(min(LONGEST_GRAM, len(word)), 0, -1):
            found = [g for i in range(len(word) - n + 1) if (g := grams.get(word[i : i + n])) is not None]
            if found:
                return found
        return []

    def _remember(self, tokens: list[str]) -> None:
        """Add a row for each token; the parts of an unknown word share its weight."""
        owners, places, weights = [], [], []
        first = len(self._places)
        rows = self._rows[first : first + len(tokens)]
        for i, token in enumerate(tokens):
            words = _letters_only(token)
            rows[i, -1] = len(words)
            for word in words:
                parts = self._parts(word)
                owners += [i] * len(parts)
                places += parts
                weights += [1 / len(parts)] * len(parts) if parts else []
        logs = self._model.logs[np.array(places, np.int64)] * np.array(weights)[:, None]
        for language in range(logs.shape[1]):
            rows[:, language] = np.bincount(np.array(owners, np.int64), logs[:, language], len(tokens))
        self._places.update(zip(tokens, range(first, first + len(tokens))))

    def _sums(self, tokens: list[str]) -> np.ndarray:
        if new := list(set(tokens).difference(self._places)):
            self._remember(new)
        places = np.fromiter(map(self._places.__getitem__, tokens), np.int64, len(tokens))
        return self._rows[places].sum(axis=0, dtype=np.float64)

    def _totals(self, text: str | None) -> tuple[np.ndarray, float]:
        """Log frequencies of all words added up for each language, and the number of words."""
        tokens = (text or "").split()
        totals = np.zeros(len(self._model.languages) + 1)
        for start in range(0, len(tokens), _TOKENS_AT_ONCE):
            if len(self._places) + _TOKENS_AT_ONCE > _REMEMBERED_TOKENS:
                self._places.clear()
            totals += self._sums(tokens[start : start + _TOKENS_AT_ONCE])
        return totals[:-1], float(totals[-1])

    def certainty(self, text: str | None) -> float:
        """Probability of the likeliest language by the text's average word, so that length adds nothing to it."""
        logs, words = self._totals(text)
        return float(1 / np.exp((logs - logs.max()) / words).sum()) if words and len(logs) else 0.0

    def __call__(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for null or no letter."""
        logs, words = self._totals(text)
        if not words or not len(logs):
            return UNDETERMINED, 0.0
        best = int(logs.argmax())
        return self._model.languages[best], float(1 / np.exp(logs - logs[best]).sum())


def language_column(text: Column, model: LanguageModel) -> Column:
    """``struct(lang_pred string, score double)`` for each text, read whole."""
    made: list[Scorer] = []

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        if not made:
            made.append(Scorer(model))
        return pd.DataFrame([made[0](t) for t in texts], columns=["lang_pred", "score"])

    return predict(text)


def keep_identified(docs: DataFrame, model: LanguageModel, least_certainty: float = 0.7) -> DataFrame:
    """``docs`` without texts that have no letter or whose language stays in doubt; columns as they were.

    Doubt is judged by the average word. Texts in two languages and in ones that were never learned mostly
    stay below 0.7, and nearly all texts in one learned language are above it.
    """
    made: list[Scorer] = []

    @F.pandas_udf("double")
    def certainty(texts: pd.Series) -> pd.Series:
        if not made:
            made.append(Scorer(model))
        return texts.map(made[0].certainty).astype(float)

    judged = docs.select(F.struct("*").alias("doc"), certainty(F.coalesce("text", F.lit(""))).alias("certainty"))
    return judged.where(F.col("certainty") >= least_certainty).select("doc.*")
