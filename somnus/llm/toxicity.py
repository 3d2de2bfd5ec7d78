"""Toxicity scores from a counterfactual-regularised linear classifier.

A logistic model over words and word beginnings is fitted on labelled texts.
For each labelled text that mentions an identity group, a counterfactual text
is made by swapping every mention for the next term of its family, and the
fit penalises any difference between the two scores. A term such as a religion
or nationality that merely co-occurs with insults in the labelled rows so
gains no weight of its own, and neutral group mentions aren't flagged.

Fitting uses a bounded sample of labelled rows (``max_rows``); every document
is scored over its whole text, in one pass without a shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from somnus.llm.storage import stored
from somnus.llm.words import Words, word_blocks

#: Families of terms that may stand for each other in a counterfactual text.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("gay", "straight", "lesbian", "bisexual"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"), ("african", "european", "american", "mexican", "chinese", "indian"),
    ("immigrants", "refugees", "natives", "foreigners"), ("transgender", "cisgender"), ("disabled", "deaf", "blind"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)

#: Besides whole words, their beginnings of so many bytes are features, for inflected and compound words.
PREFIX_BYTES = (3, 4, 5, 6)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes, their weights and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, label: str = "toxic", max_rows: int = 10_000,
                 n_features: int = 1024, counterfactual_weight: float = 5.0, l2: float = 2e-5,
                 identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> ToxicityModel:
    """Fit the classifier on ``docs`` (doc_id, text) joined with ``labels``
    (doc_id, ``label`` 0 or 1).

    At most about ``max_rows`` labelled rows are used, chosen by a hash of
    doc_id. Null labels and unlabelled documents take no part. Without any
    labelled row of both classes the model scores every text alike.
    """
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("y")).dropDuplicates(["doc_id"])
    share = min(1.0, max_rows / max(known.count(), 1))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # at most about max_rows narrow rows, whatever the size of the corpus
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "y"))
    totals = sample.agg(F.count("*").alias("n"), F.coalesce(F.sum("y"), F.lit(0)).alias("p")).first()
    if not 0 < totals.p < totals.n:
        rate = (totals.p + 0.5) / (totals.n + 1)
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(rate / (1 - rate))))

    n, p, both, seen = F.lit(float(totals.n)), F.lit(float(totals.p)), F.col("both"), F.col("seen")
    chi2 = F.pow(both * n - seen * p, 2) / (seen * (n - seen + 1))
    best = (sample.mapInArrow(_feature_rows, "feature long, y int, seen long")
            .groupBy("feature").agg(F.sum("seen").alias("seen"), F.sum(F.col("y") * F.col("seen")).alias("both"))
            .orderBy(chi2.desc(), "feature").limit(n_features).select("feature").collect())
    swap = _swapper(identity_terms)
    terms = pa.array([t for family in identity_terms for t in family], pa.string())
    named = [w.hash for w in word_blocks(terms)]
    features = np.unique(np.concatenate([np.array([r.feature for r in best], np.int64).view(np.uint64), *named]))
    rows = sample.mapInArrow(_indexer(features, swap), "y int, own array<int>, swapped array<int>").collect()
    weights, intercept = _fit([r.y for r in rows], [r.own for r in rows], [r.swapped for r in rows], len(features),
                              counterfactual_weight, l2)
    return ToxicityModel(features, weights, intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``toxicity_score`` (0 to 1) and ``is_toxic`` (the score
    reaches ``threshold``); columns of those names are replaced.

    Null and empty texts get the score of a text without any known feature,
    which is low. Repeated rows get equal scores.
    """
    clean = docs.drop("toxicity_score", "is_toxic")
    schema = T.StructType([*clean.schema.fields, T.StructField("toxicity_score", T.DoubleType())])

    def score(batches):
        for batch in batches:
            scores = np.full(batch.num_rows, model.intercept)
            for block in word_blocks(batch.column(batch.schema.get_field_index("text"))):
                row, index = _hits(block, model.features)
                scores[block.first_row:block.first_row + block.n_rows] += np.bincount(row, model.weights[index], block.n_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-scores)))],
                                             [*batch.schema.names, "toxicity_score"])

    return clean.mapInArrow(score, schema).withColumn("is_toxic", F.col("toxicity_score") >= threshold)


def _features(block: Words, keep: np.ndarray | slice = slice(None)):
    """The feature hashes of the words, one array per kind."""
    yield block.hash[keep]
    start, end = block.start[keep], block.end[keep]
    for k in PREFIX_BYTES:
        yield block.span_hash(start, np.minimum(start + k, end)) + np.uint64(k)


def _hits(block: Words, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, feature index) pairs of the block's known features."""
    if not len(features):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    likely = np.zeros(1 << 16, bool)
    likely[features >> np.uint64(48)] = True
    found = []
    for h in _features(block):
        at = np.flatnonzero(likely[h >> np.uint64(48)])
        index = np.minimum(np.searchsorted(features, h[at]), len(features) - 1)
        at, index = at[same := features[index] == h[at]], index[same]
        found.append(block.row[at] * len(features) + index)
    pairs = np.unique(np.concatenate(found))
    return pairs // len(features), pairs % len(features)


def _feature_rows(batches):
    """(feature, label, number of texts having it), summed over each block."""
    for batch in batches:
        y = batch.column("y").to_numpy()
        for block in word_blocks(batch.column("text")):
            pairs = np.concatenate([np.stack([h, block.row.astype(np.uint64)]) for h in _features(block)], axis=1)
            if not pairs.shape[1]:
                continue
            feature, row = pairs[:, np.lexsort((pairs[1], pairs[0]))]
            row = row.astype(np.int64)
            first = np.ones(len(feature), bool)
            first[1:] = (feature[1:] != feature[:-1]) | (row[1:] != row[:-1])
            feature, label = feature[first], y[block.first_row + row[first]]
            for value in (0, 1):
                kinds, seen = np.unique(feature[label == value], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(kinds.view(np.int64)), pa.array(np.full(len(kinds), value, np.int32)), pa.array(seen.astype(np.int64))],
                    ["feature", "y", "seen"])


def _swapper(families: tuple[tuple[str, ...], ...]):
    """A function that swaps every identity term for the next of its family."""
    following = {term: family[(i + 1) % len(family)] for family in families for i, term in enumerate(family)}
    pattern = re.compile(r"\b(" + "|".join(sorted(map(re.escape, following), key=len, reverse=True)) + r")\b", re.IGNORECASE)
    return lambda text: pattern.sub(lambda m: following.get(m[0].lower(), m[0]), text)


def _indexer(features: np.ndarray, swap):
    def lists(column: pa.Array) -> pa.Array:
        out = []
        for block in word_blocks(column):
            row, index = _hits(block, features)
            out += [part.astype(np.int32) for part in np.split(index, np.searchsorted(row, np.arange(1, block.n_rows)))]
        return pa.array(out, pa.list_(pa.int32()))

    def run(batches):
        for batch in batches:
            text = batch.column("text")
            swapped = pa.array([swap(t) if t else t for t in text.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("y"), lists(text), lists(swapped)], ["y", "own", "swapped"])

    return run


def _fit(y: list[int], own: list[list[int]], swapped: list[list[int]], n_features: int, pull: float, l2: float,
         steps: int = 1500) -> tuple[np.ndarray, float]:
    """Minimise log loss + l2 |w|^2 / 2 + pull * mean((own - swapped score)^2) / 2
    over the sample, by gradient steps of adapted length (Adam)."""
    y = np.array(y, float)
    n = len(y)

    def flat(lists):
        return np.repeat(np.arange(n), [len(x) for x in lists]), np.concatenate([np.asarray(x, np.int64) for x in lists])

    own_row, own_index = flat(own)
    changed = [a != b for a, b in zip(own, swapped)]
    pair_row, pair_index = flat([a if c else [] for a, c in zip(own, changed)])
    twin_row, twin_index = flat([b if c else [] for b, c in zip(swapped, changed)])
    weights, intercept = np.zeros(n_features), float(np.log(y.mean() / (1 - y.mean())))
    mean, square = np.zeros(n_features + 1), np.zeros(n_features + 1)
    for step in range(1, steps + 1):
        z = np.bincount(own_row, weights[own_index], n) + intercept
        error = (1 / (1 + np.exp(-z)) - y) / n
        gradient = np.append(np.bincount(own_index, error[own_row], n_features) + l2 * weights, error.sum())
        if len(pair_index):
            gap = np.bincount(pair_row, weights[pair_index], n) - np.bincount(twin_row, weights[twin_index], n)
            gap *= pull / max(sum(changed), 1)
            gradient[:-1] += np.bincount(pair_index, gap[pair_row], n_features) - np.bincount(twin_index, gap[twin_row], n_features)
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient ** 2 - square)
        move = 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        weights, intercept = weights - move[:-1], intercept - move[-1]
    return weights, float(intercept)
