"""Toxicity scores from a linear classifier over character n-grams.

A text is the set of its hashed n-grams.  Each n-gram is scaled by its naive
Bayes log-count ratio, which says how much more often it stands in toxic texts,
and a logistic regression over the scaled features gives the score.  N-grams
that say little are left out, so long texts do not drown their telling words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gdreg.llm.columns import replace_columns, stored
from gdreg.llm.text_batches import distinct, pieces

#: Lengths of the n-grams, in characters.
SIZES = (4, 5, 6)
#: There are two to this power features.
HASH_BITS = 20
#: An n-gram counts when it stands in so many texts of the sample ...
MIN_TEXTS = 4
#: ... and its log-count ratio is at least this far from zero.
MIN_RATIO = 1.5
#: Tasks that count n-grams of the training sample; each returns one pair of count vectors.
COUNT_TASKS = 6
_STEP = np.uint64(0x9E3779B97F4A7C15)


def ngrams(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs (text number, hashed n-gram), ordered; only ``wanted`` n-grams if given.

    Letters are lower-cased, and every text is taken to stand between spaces.
    """
    codes = [np.frombuffer(f" {t.lower()} ".encode("utf-32-le"), np.uint32) for t in texts.to_pylist()]
    owner = np.repeat(np.arange(len(codes), dtype=np.uint64), [len(c) for c in codes])
    line = np.concatenate(codes).astype(np.uint64) if codes else np.empty(0, np.uint64)
    found, grams = [np.empty(0, np.uint64)], line
    for size in range(2, max(SIZES) + 1):
        grams = grams[:-1] * _STEP + line[size - 1 :]
        if size in SIZES:
            hashed = ((grams ^ (grams >> np.uint64(29))) * _STEP) >> np.uint64(64 - HASH_BITS)
            use = owner[: len(grams)] == owner[size - 1 :]
            if wanted is not None:
                use &= wanted[hashed]
            found.append((owner[: len(grams)][use] << np.uint64(HASH_BITS)) | hashed[use])
    both = distinct(np.concatenate(found))
    return (both >> np.uint64(HASH_BITS)).astype(np.int64), (both & np.uint64((1 << HASH_BITS) - 1)).astype(np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    """A weight for each hashed n-gram, its log-count ratio included, and the intercept."""

    weights: np.ndarray
    intercept: float

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        owner, grams = ngrams(texts, self.weights != 0)
        margin = np.bincount(owner, self.weights[grams], minlength=len(texts)) + self.intercept
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def log_count_ratios(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Ratio of smoothed shares in toxic and clean texts; 0 where it says little."""
    ratio = np.log((1 + toxic) / (1 + toxic).sum()) - np.log((1 + clean) / (1 + clean).sum())
    return np.where((toxic + clean >= MIN_TEXTS) & (np.abs(ratio) >= MIN_RATIO), ratio, 0.0)


def logistic_weights(owner, feature, value, label, penalty: float = 0.1, steps: int = 150):
    """Logistic regression with a squared penalty, by accelerated gradient descent.

    The rows' features are given as (owner, feature, value) entries.
    """
    n, d = len(label), int(feature.max(initial=-1)) + 1
    share = (label.sum() + 0.5) / (n + 1)
    b = c = float(np.log(share / (1 - share)))
    w, v = np.zeros(d), np.zeros(d)
    # Half of the mean squared row length bounds the curvature well enough in practice.
    rate = 2 / (np.bincount(owner, value * value, minlength=n).mean() + 1 + penalty)
    for step in range(steps):
        margin = np.bincount(owner, v[feature] * value, minlength=n) + c
        miss = 1 / (1 + np.exp(-np.clip(margin, -500, 500))) - label
        slope = np.bincount(feature, miss[owner] * value, minlength=d) / n + penalty / n * v
        next_w, next_b = v - rate * slope, c - rate * miss.mean()
        pull = step / (step + 3)
        v, c, w, b = next_w + pull * (next_w - w), next_b + pull * (next_b - b), next_w, next_b
    return w, b


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, per_class: int = 6000, seed: int = 42,
    key: str = "doc_id", text: str = "text", label: str = "toxic",
) -> ToxicityModel:
    """Fit on at most ``per_class`` labelled texts of either class, picked by hash.

    ``labels`` holds ``key`` and ``label`` (1 toxic, 0 not; null rows are left out).
    The intercept is corrected for the classes' shares in all of ``labels``.  With one
    class only, every text gets the share of toxic labels as its score.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("int").alias("toxic"))
    totals = dict(known.groupBy("toxic").count().collect())
    picked = [known.where(F.col("toxic") == c).orderBy(F.xxhash64(F.lit(seed), "key"), "key").limit(per_class) for c in (0, 1)]
    # At most 2 * per_class rows of two numbers, so a broadcast has a fixed bound.
    chosen = F.broadcast(picked[0].unionByName(picked[1]).dropDuplicates(["key"]))
    sample = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    sample = stored(sample.join(chosen, "key").select("toxic", "text").repartition(COUNT_TASKS), "toxicity-sample")

    size = 1 << HASH_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, size), np.uint32)
        for batch in batches:
            flags, at = batch.column("toxic").to_numpy(), 0
            for piece in pieces(batch.column("text")):
                owner, grams = ngrams(piece)
                for c in (0, 1):
                    counts[c] += np.bincount(grams[flags[at + owner] == c], minlength=size).astype(np.uint32)
                at += len(piece)
        yield pa.RecordBatch.from_pydict({"clean": [counts[0].tobytes()], "toxic": [counts[1].tobytes()]})

    clean, toxic = np.zeros(size), np.zeros(size)
    for row in sample.mapInArrow(count, "clean binary, toxic binary").toLocalIterator():
        clean += np.frombuffer(row["clean"], np.uint32)
        toxic += np.frombuffer(row["toxic"], np.uint32)
    ratio = log_count_ratios(toxic, clean)
    telling = ratio != 0

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for piece in pieces(batch.column("text")):
                owner, grams = ngrams(piece, telling)
                ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(piece)))])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(grams, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column("toxic").slice(at, len(piece)), lists], ["toxic", "grams"])
                at += len(piece)

    rows = sample.mapInArrow(select, "toxic int, grams array<int>").toArrow()
    y = rows.column("toxic").to_numpy().astype(float)
    weights = np.zeros(size, np.float32)
    share = (totals.get(1, 0) + 0.5) / (sum(totals.values()) + 1)
    if not 0 < y.sum() < len(y):
        return ToxicityModel(weights, float(np.log(share / (1 - share))))
    lists = rows.column("grams").combine_chunks()
    owner = np.repeat(np.arange(len(y)), np.diff(lists.offsets.to_numpy()))
    used, feature = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    w, b = logistic_weights(owner, feature, ratio[used][feature], y)
    weights[used] = w * ratio[used]
    drawn = y.mean()
    return ToxicityModel(weights, b + float(np.log(share / (1 - share)) - np.log(drawn / (1 - drawn))))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of each whole text; an empty or null text gets the intercept's."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores = [model.score_texts(piece) for piece in pieces(texts)]
            yield pa.array(np.concatenate(scores) if scores else [], pa.float64())

    return score(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Append ``score``; an input column of that name is replaced."""
    return replace_columns(docs, score=toxicity_score(F.col(f"`{text}`"), model))
