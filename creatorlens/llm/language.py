"""Language of code-switched text by a linear-chain conditional random field.

Every word gets a language.  Its beginning, ending, inner letter groups and whether
it is a known word of a language speak for each one; learnt transitions say how
likely the language changes between words.  Forward-backward gives each word's
probabilities, and a document's language is the one most of its words are in."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.llm.words import span_hashes, utf8, word_bounds
from creatorlens.session import ship_package

UNKNOWN = "und"
#: Distinct texts of each language, the first by their hash, on which the field is fitted.
FIT_DOCUMENTS = 300
#: Hashed features; beginnings and endings of so many bytes; known words a language.
BUCKETS, AFFIXES, LEXICON = 1 << 16, (1, 2, 3), 3000
#: Fitting: sequences a step, words in each, steps.
SEQUENCES, LENGTH, STEPS = 256, 40, 250
_SLAB = 8_000_000
#: Letters, and other signs that stand for numbers, such as fractions.
_LETTER_LIKE = re.compile(r"[^\W\d_]")


def _has_letter(text: str | None) -> bool:
    return any(found[0].isalpha() for found in _LETTER_LIKE.finditer(text or ""))


def _spread(hashes: np.ndarray, kind: int) -> np.ndarray:
    return ((hashes + np.uint64(kind * 0x9E3779B1)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64)


class LanguageField:
    def __init__(self, texts: list[str], labels: list[str]):
        """Texts without letters teach nothing, so a language that has no others isn't learned."""
        usable = [_has_letter(text) for text in texts]
        texts, labels = ([x for x, fits in zip(given, usable) if fits] for given in (texts, labels))
        self.languages = sorted(set(labels))
        count = len(self.languages)
        self.weights = np.zeros((BUCKETS, count), np.float32)
        self.moves = np.zeros((count, count), np.float32)
        self.lexicon = np.zeros(0, np.uint64)
        if count < 2:
            return
        data, starts, ends, first = self._words(pa.array(texts, pa.string()))
        spoken = np.repeat(np.array([self.languages.index(x) for x in labels]), np.diff(first))
        whole = span_hashes(data, starts, ends)
        known = [np.unique(whole[spoken == i], return_counts=True) for i in range(count)]
        self.lexicon = np.unique(np.concatenate([w[np.argsort(-n, kind="stable")[:LEXICON]] for w, n in known]))
        self._fit(self._features(data, starts, ends), first, np.array([self.languages.index(x) for x in labels]))

    @staticmethod
    def _words(texts: pa.Array):
        data, offsets = utf8(texts)
        return data, *word_bounds(data, offsets)

    def _features(self, data, starts, ends) -> np.ndarray:
        """Feature buckets of each word; the last columns are letter groups inside it."""
        whole = span_hashes(data, starts, ends)
        at = np.minimum(np.searchsorted(self.lexicon, whole), len(self.lexicon) - 1)
        out = [np.where(self.lexicon[at] == whole, _spread(whole, 0), 0)]
        for size in AFFIXES:
            out.append(_spread(span_hashes(data, starts, np.minimum(starts + size, ends)), size))
            out.append(_spread(span_hashes(data, np.maximum(ends - size, starts), ends), 10 + size))
        middle = (starts + ends) // 2
        for shift in (-2, 0):
            a = np.clip(middle + shift, starts, ends - 1)
            out.append(_spread(span_hashes(data, a, np.minimum(a + 3, ends)), 20))
        return np.stack(out, 1)

    def _fit(self, features: np.ndarray, first: np.ndarray, labels: np.ndarray) -> None:
        """Adaptive gradient steps on the likelihood of word labels in sequences that
        switch between documents of different languages."""
        rng = np.random.default_rng(5)
        by_language = [np.flatnonzero((labels == i) & (np.diff(first) > 0)) for i in range(len(self.languages))]
        spoken = [i for i, docs in enumerate(by_language) if len(docs)]
        seen, seen_moves = np.full_like(self.weights, 1e-6), np.full_like(self.moves, 1e-6)
        for _ in range(STEPS):
            words = np.empty((LENGTH, SEQUENCES), np.int64)
            truth = np.empty((LENGTH, SEQUENCES), np.int64)
            for s in range(SEQUENCES):
                at = 0
                while at < LENGTH:
                    language = spoken[rng.integers(len(spoken))]
                    doc = by_language[language][rng.integers(len(by_language[language]))]
                    begin = rng.integers(first[doc], first[doc + 1])
                    stop = min(LENGTH, at + 5 + int(rng.exponential(25)), at + first[doc + 1] - begin)
                    words[at:stop, s] = np.arange(begin, begin + stop - at)
                    truth[at:stop, s] = language
                    at = stop
            used = features[words]
            score = self.weights[used].sum(2)
            chance, pairs = forward_backward(score, self.moves, np.full(LENGTH, SEQUENCES), True)
            wrong = chance
            np.put_along_axis(wrong, truth[..., None], np.take_along_axis(wrong, truth[..., None], 2) - 1, 2)
            wrong /= SEQUENCES
            flat = used.reshape(-1, used.shape[2])
            slope = np.stack([np.bincount(flat.ravel(), np.repeat(wrong[..., i].ravel(), flat.shape[1]), BUCKETS)
                              for i in range(len(self.languages))], 1)
            moved = pairs / SEQUENCES
            np.subtract.at(moved, (truth[:-1].ravel(), truth[1:].ravel()), 1 / SEQUENCES)
            seen += slope**2
            seen_moves += moved**2
            self.weights -= (0.2 * slope / np.sqrt(seen)).astype(np.float32)
            self.moves -= (0.1 * moved / np.sqrt(seen_moves)).astype(np.float32)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text and the share of its words that speak for it."""
        names = np.array([*self.languages, UNKNOWN], object)
        best, share = np.full(len(texts), len(self.languages)), np.zeros(len(texts))
        lettered = np.array([_has_letter(t) for t in texts.to_pylist()], bool)
        if self.languages and lettered.any():
            data, starts, ends, first = self._words(texts)
            votes = np.zeros((len(texts), len(self.languages)))
            if len(self.languages) == 1:
                votes[:] = 1
            else:
                score = np.zeros((len(starts), len(self.languages)), np.float32)
                for column in self._features(data, starts, ends).T:
                    score += self.weights[column]
                votes = self._votes(score, first)
            votes /= np.maximum(votes.sum(1, keepdims=True), 1e-12)
            best[lettered] = votes[lettered].argmax(1)
            share[lettered] = votes[lettered].max(1)
        return names[best].tolist(), np.clip(share, 0, 1)

    def _votes(self, score: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Each row's summed word probabilities.  Rows are worked on side by side,
        longest first, so each step along the words handles all rows still going."""
        size = np.diff(first)
        order = np.argsort(-size, kind="stable")
        going = np.searchsorted(-size[order], -np.arange(1, size.max(initial=0) + 1), side="right")
        step_start = np.concatenate([[0], np.cumsum(going)])
        place = np.concatenate([first[order[:n]] + t for t, n in enumerate(going)]) if len(going) else np.zeros(0, int)
        chance = forward_backward(score[place], self.moves, going)[0]
        votes = np.zeros((len(size), score.shape[1]))
        for t, n in enumerate(going):
            votes[order[:n]] += chance[step_start[t]:step_start[t + 1]]
        return votes


def forward_backward(score: np.ndarray, moves: np.ndarray, going: np.ndarray, pairs: bool = False):
    """Label probabilities of every word, and with ``pairs`` the summed ones of
    neighbouring labels.  ``score`` lists the first words of all sequences, then the
    second ones, and so on; ``going[t]`` sequences have a word t, the first ones."""
    shape, labels = score.shape, score.shape[-1]
    score = score.reshape(-1, labels)
    at = np.concatenate([[0], np.cumsum(going)])
    weight = np.exp(score - score.max(1, keepdims=True)).astype(np.float64) + 1e-30
    move = np.exp(moves - moves.max()).astype(np.float64)
    ahead = np.empty_like(weight)
    for t, n in enumerate(going):
        now = weight[at[t]:at[t + 1]]
        if t:
            now = now * (ahead[at[t - 1]:at[t - 1] + n] @ move)
        ahead[at[t]:at[t + 1]] = now / now.sum(1, keepdims=True)
    back, total = np.ones((going[-1] if len(going) else 0, labels)), np.zeros((labels, labels))
    for t in range(len(going) - 1, -1, -1):
        n = going[t]
        if len(back) < n:
            back = np.concatenate([back, np.ones((n - len(back), labels))])
        here = ahead[at[t]:at[t + 1]]
        if t:
            later = weight[at[t]:at[t + 1]] * back
            if pairs:
                joint = ahead[at[t - 1]:at[t - 1] + n, :, None] * move * later[:, None, :]
                total += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
        both = here * back
        ahead[at[t]:at[t + 1]] = both / both.sum(1, keepdims=True)
        if t:
            back = later @ move.T
            back /= back.sum(1, keepdims=True)
    return ahead.reshape(shape), total


def fit_languages(docs: DataFrame, usable: Column, text_col: str = "text", lang_col: str = "lang") -> LanguageField:
    """Fit the field to a bounded sample of the distinct texts of each language among
    the ``usable`` rows that have a text and a language."""
    rows = docs.where(usable).select(F.col(text_col).alias("_text"), F.col(lang_col).alias("_lang")) \
        .where("_text is not null and _lang is not null").withColumn("_hash", F.xxhash64("_text"))
    # Only hashes are shuffled to choose the texts.
    first = Window.partitionBy("_lang").orderBy("_hash")
    chosen = rows.select("_lang", "_hash").distinct().withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= FIT_DOCUMENTS)
    sample = rows.join(F.broadcast(chosen), ["_lang", "_hash"]).distinct().toPandas().sort_values(["_lang", "_n", "_text"])
    return LanguageField(sample["_text"].tolist(), sample["_lang"].tolist())


def _predict(field: LanguageField):
    def run(batches):
        for batch in batches:
            lengths = np.diff(utf8(batch.column("text"))[1])
            cut = np.flatnonzero(np.diff(np.cumsum(lengths) // _SLAB)) + 1
            for a, b in zip([0, *cut], [*cut, len(lengths)]):
                if b > a:
                    part = batch.slice(a, b - a)
                    names, share = field.predict(part.column("text"))
                    yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(names, pa.string()), pa.array(share)],
                                                     ["id", "lang_pred", "score"])
    return run


def document_languages(docs: DataFrame, field: LanguageField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, predicted language and score, the share of its words in that
    language.  Null texts and those without letters are ``und`` with score 0.
    Other columns are ignored."""
    ship_package(docs.sparkSession)
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _predict(field), f"id {dict(docs.dtypes)[id_col]}, lang_pred string, score double").withColumnRenamed("id", id_col)
