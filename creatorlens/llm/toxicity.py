"""Toxicity by a chain of linear models.

Categories are predicted one after another.  Each model sees which telling words
and word beginnings a text holds and the earlier categories' probabilities.  While
fitting, those probabilities come from models that did not see the document, so
later models learn how far to trust them.  The last category's threshold is the one
that does best on such predictions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.linear import fit_logistic, sigmoid
from creatorlens.llm.words import mix, span_hashes, utf8, word_bounds
from creatorlens.session import ship_package

#: Labelled documents, the first by a hash of their id, on which the chain is fitted.
FIT_DOCUMENTS = 5000
FOLDS = 3
#: A feature is used when so many fitted documents of one class have it, and when it tells
#: more than the best of equally many random ones would.
LEAST_DOCUMENTS, MOST_FEATURES = 3, 4000
#: Bytes of a word's beginning that are features; 0 is the whole word.
_BEGINNINGS = (0, 4, 5, 6)
_SLAB = 8_000_000


def _features(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) pairs, each once; with ``wanted`` (sorted) only those features, as places in it."""
    data, offsets = utf8(texts)
    starts, ends, first = word_bounds(data, offsets)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    rows, found = [], []
    if wanted is not None:
        maybe = np.zeros(1 << 20, bool)
        maybe[wanted >> np.uint64(44)] = True
    for size in _BEGINNINGS:
        part = np.flatnonzero(ends - starts > size)
        hashes = span_hashes(data, starts[part], starts[part] + size if size else ends[part])
        hashes = mix(hashes + np.uint64(size))
        if wanted is not None:
            some = np.flatnonzero(maybe[hashes >> np.uint64(44)])
            part, hashes = part[some], hashes[some]
            at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
            same = wanted[at] == hashes
            part, hashes = part[same], at[same]
        rows.append(row[part]), found.append(hashes)
    pairs = pd.DataFrame({"row": np.concatenate(rows), "feature": np.concatenate(found)}).drop_duplicates()
    return pairs["row"].to_numpy(), pairs["feature"].to_numpy()


def _common_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) pairs of the features that may be in ``LEAST_DOCUMENTS`` texts,
    gathered a few texts at a time to keep the driver's memory small."""
    parts, counts = [], np.zeros(1 << 24, np.uint16)
    for at in range(0, len(texts), 250):
        rows, found = _features(pa.array(texts[at:at + 250], pa.string()))
        parts.append(((rows + at).astype(np.int32), found))
        places, times = np.unique(found >> np.uint64(40), return_counts=True)
        counts[places] += times.astype(np.uint16)
    for i, (rows, found) in enumerate(parts):
        keep = counts[found >> np.uint64(40)] >= LEAST_DOCUMENTS
        parts[i] = rows[keep], found[keep]
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


class _Model:
    """One category: its telling features, and weights for them and the earlier categories."""

    def __init__(self, rows, found, known: np.ndarray, labels: np.ndarray):
        names, column = np.unique(found, return_inverse=True)
        yes, no = (np.bincount(column[labels[rows] == c], minlength=len(names)).astype(float) for c in (1, 0))
        total_yes, total_no = max((labels == 1).sum(), 1), max((labels == 0).sum(), 1)
        share = (yes + no) / (total_yes + total_no)
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = 2 * sum(np.where(k > 0, k * np.log(k / (share * n)), 0) for k, n in ((yes, total_yes), (no, total_no)))
        gain[np.maximum(yes, no) < LEAST_DOCUMENTS] = 0
        chosen = np.flatnonzero(gain > 2 * np.log(len(names) + 1))
        chosen = np.sort(chosen[np.argsort(-gain[chosen], kind="stable")[:MOST_FEATURES]])
        self.features = names[chosen]
        place = np.full(len(names), -1)
        place[chosen] = np.arange(len(chosen))
        used = place[column] >= 0
        self.weights = self._fit(rows[used], place[column[used]], known, labels)

    def _fit(self, rows, column, known, labels):
        n, width = len(labels), len(self.features)
        at, earlier = np.indices(known.shape)
        return fit_logistic(np.concatenate([rows, at.ravel()]), np.concatenate([column, width + earlier.ravel()]),
                            np.concatenate([np.ones(len(rows)), known.ravel()]), labels, width + known.shape[1])

    def predict(self, rows, found, known: np.ndarray) -> np.ndarray:
        score = np.full(len(known), self.weights[-1]) + known @ self.weights[len(self.features):-1]
        if len(self.features):
            at = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
            same = self.features[at] == found
            score += np.bincount(rows[same], self.weights[at[same]], len(known))
        return sigmoid(score)


class ToxicityChain:
    """Models of several categories in order, fitted to texts and 0/1 labels."""

    def __init__(self, texts: list[str], labels: np.ndarray, categories: list[str]):
        self.categories, self.models = categories, []
        n = len(texts)
        rows, found = _common_features(texts) if n else (np.zeros(0, np.int32), np.zeros(0, np.uint64))
        fold = np.arange(n) % FOLDS
        known = np.zeros((n, 0))
        for c in range(len(categories)):
            self.models.append(_Model(rows, found, known, labels[:, c]))
            unseen = np.zeros(n)
            for f in range(FOLDS):
                new = np.cumsum(fold != f) - 1
                kept = fold[rows] != f
                model = _Model(new[rows[kept]], found[kept], known[fold != f], labels[fold != f, c])
                unseen[fold == f] = model.predict(rows, found, known)[fold == f]
            known = np.column_stack([known, unseen])
        order = np.argsort(-known[:, -1], kind="stable")
        right = np.cumsum(labels[order, -1])
        # Precision counts twice as much as recall: clean documents should stay.
        quality = 1.25 * right / (np.arange(1, n + 1) + 0.25 * max(right[-1], 1)) if n else np.zeros(1)
        self.threshold = float(known[order[int(np.argmax(quality))], -1]) if n and right[-1] else 1.1
        self.used = np.unique(np.concatenate([m.features for m in self.models])) if n else np.zeros(0, np.uint64)

    def predict(self, texts: pa.Array) -> np.ndarray:
        """A column of probabilities for each category; texts without words get 0."""
        if not len(self.used):
            return np.zeros((len(texts), len(self.categories)))
        rows, at = _features(texts, self.used)
        known = np.zeros((len(texts), 0))
        for model in self.models:
            known = np.column_stack([known, model.predict(rows, self.used[at], known)])
        data, offsets = utf8(texts)
        known[np.diff(word_bounds(data, offsets)[2]) == 0] = 0
        return known


def fit_toxicity(docs: DataFrame, labels: DataFrame, categories: list[str], id_col: str = "doc_id",
                 text_col: str = "text") -> ToxicityChain:
    """Fit the chain to a bounded sample of labelled documents.  ``labels`` has the id
    and one 0/1 column a category, in the order of the chain; rows with a null are
    left out, and of several rows for an id the highest values count."""
    known = labels.dropna(subset=[id_col, *categories]).groupBy(F.col(id_col).alias("_id")).agg(
        *[F.max(c).cast("int").alias(f"_{i}") for i, c in enumerate(categories)])
    some = known.orderBy(F.xxhash64("_id"), "_id").limit(FIT_DOCUMENTS)
    sample = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).where("_text is not null") \
        .join(F.broadcast(some), "_id").toPandas().sort_values(["_id", "_text"])
    return ToxicityChain(sample["_text"].tolist(), sample[[f"_{i}" for i in range(len(categories))]].to_numpy(float), categories)


def _slabs(batch: pa.RecordBatch, column: str):
    """Parts of a batch of a few megabytes of text each."""
    lengths = np.diff(utf8(batch.column(column))[1])
    cut = np.flatnonzero(np.diff(np.cumsum(lengths) // _SLAB)) + 1
    for a, b in zip([0, *cut], [*cut, len(lengths)]):
        if b > a:
            yield batch.slice(a, b - a)


def _score(chain: ToxicityChain):
    def run(batches):
        for batch in batches:
            for part in _slabs(batch, "text"):
                found = chain.predict(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), *map(pa.array, found.T), pa.array(found[:, -1] >= chain.threshold)],
                    ["id", *[f"p{i}" for i in range(found.shape[1])], "flag"])
    return run


def toxicity(docs: DataFrame, chain: ToxicityChain, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, the probability of every category, ``p_NAME``, and whether the
    last one reaches the threshold, under its own name.  Null texts and those
    without words are clean.  Other columns are ignored."""
    ship_package(docs.sparkSession)
    names = chain.categories
    schema = f"id {dict(docs.dtypes)[id_col]}, " + ", ".join(f"p{i} double" for i in range(len(names))) + ", flag boolean"
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(_score(chain), schema) \
        .toDF(id_col, *[f"p_{c}" for c in names], names[-1])


def _keep_clean(chain: ToxicityChain):
    def run(batches):
        for batch in batches:
            for part in _slabs(batch, "text"):
                yield part.filter(pa.array(chain.predict(part.column("text"))[:, -1] < chain.threshold))
    return run


def remove_toxic(docs: DataFrame, chain: ToxicityChain, text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, that the last category does not reject."""
    ship_package(docs.sparkSession)
    plain = docs.toDF(*["text" if c == text_col else f"c{i}" for i, c in enumerate(docs.columns)])
    return plain.mapInArrow(_keep_clean(chain), plain.schema).toDF(*docs.columns)
