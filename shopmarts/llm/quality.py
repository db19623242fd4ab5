"""Score text quality from trusted good examples and unlabelled text.

Positive-unlabelled learning: a small network minimises the non-negative
unbiased risk. The share of good text in the corpus (the class prior) turns
the loss on unlabelled text into an estimate of the loss on bad text, which is
kept from falling below zero. With the logistic loss the score estimates the
probability that a text is good.

Features are shares of character classes and word statistics of the whole
text; language, source and identifiers play no part.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.llm.frames import map_batches, texts, with_columns
from shopmarts.llm.words import hash_words

# Rows in each of the two training samples (trusted positives, unlabelled text), about.
SAMPLE_ROWS = 20_000
KEEP_SCORE = 0.3
HIDDEN = 32
STEPS = 3_000
BATCH = 1_000
RATE = 0.01

_SINGLE = b" \n|,.!?;:'\"#$%&*-_/\\()[]{}<>=+@"
_CLASSES = {
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "beyond": range(128, 256)
}


def text_features(batch: list[str]) -> np.ndarray:
    """One row of features per text, finite for any text."""
    counts = np.zeros((len(batch), 256))
    for i, text in enumerate(batch):
        counts[i] = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), minlength=256)
    size = np.maximum(counts.sum(1), 1)
    words, bounds = hash_words(batch)
    n = np.diff(bounds)
    same = np.concatenate([[0], np.cumsum(words[1:] == words[:-1])]) if len(words) else np.zeros(1)
    last, first = np.clip(bounds[1:] - 1, 0, len(same) - 1), np.clip(bounds[:-1], 0, len(same) - 1)
    repeats = np.where(n > 1, same[last] - same[first], 0) / np.maximum(n, 1)
    unique = np.array([len(np.unique(words[a:b])) for a, b in zip(bounds, bounds[1:])])
    shares = [counts[:, list(r)].sum(1) / size for r in _CLASSES.values()]
    shares += [counts[:, b] / size for b in _SINGLE]
    return np.column_stack(
        [np.sqrt(np.column_stack(shares)), np.sqrt(repeats), unique / np.maximum(n, 1), np.log1p(n), np.log1p(unique),
         np.log1p(size / np.maximum(n, 1)), np.log1p(counts[:, 10])]
    )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """A network with one hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        a, b, c, d = self.weights
        return _sigmoid(np.tanh(x @ a + b) @ c + d)


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 7) -> QualityModel:
    """Minimise the non-negative unbiased risk by gradient steps on random batches.

    With g the network's output, the risk is prior * E_pos[loss(g)] +
    max(0, E_unl[loss(-g)] - prior * E_pos[loss(-g)]). Where the second part
    is negative on a batch, the step goes the other way to undo the overfit.
    """
    rng = np.random.default_rng(seed)
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    both = [np.clip((x - mean) / scale, -8, 8) for x in (positive, unlabelled)]
    width = positive.shape[1]
    weights = [
        rng.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN),
        np.array(np.log(prior / (1 - prior))),
    ]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        pos, unl = (x[rng.integers(0, len(x), BATCH)] for x in both)
        x = np.concatenate([pos, unl])
        h = np.tanh(x @ weights[0] + weights[1])
        p = _sigmoid(h @ weights[2] + weights[3])
        good, rest = p[:BATCH], p[BATCH:]
        bad_risk = -np.log1p(-rest + 1e-12).mean() + prior * np.log1p(-good + 1e-12).mean()
        if bad_risk >= 0:
            slope = np.concatenate([prior * (good - 1) - prior * good, rest]) / BATCH
        else:
            slope = np.concatenate([prior * good, -rest]) / BATCH
        back = slope[:, None] * weights[2] * (1 - h * h)
        slopes = [x.T @ back, back.sum(0), h.T @ slope, slope.sum()]
        rate = RATE * (1 - step / (STEPS + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for k, s in enumerate(slopes):
            s = s + 1e-4 * weights[k]
            first[k] = 0.9 * first[k] + 0.1 * s
            second[k] = 0.999 * second[k] + 0.001 * s * s
            weights[k] = weights[k] - rate * first[k] / (np.sqrt(second[k]) + 1e-8)
    return QualityModel(mean, scale, weights)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """The fifth of the documents whose labels are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def _sampled(df: DataFrame, n: int) -> DataFrame:
    """About ``n`` rows of ``df``, chosen by a hash of ``doc_id``; all if there are fewer."""
    parts = 1 << 30
    share = min(parts, int(parts * n / max(1, df.count())) + 1)
    return df.where(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(parts)) < share)


def train_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """Learn from the labels outside the held-out fifth; None if there is no positive one.

    Both training samples hold about ``sample_rows`` texts whatever the size
    of the tables. The class prior is the share of positives among the labels
    learnt from.
    """
    known = labels.where(~held_out() & F.col("quality").isNotNull()).select("doc_id", "quality")
    prior = known.agg(F.avg("quality")).first()[0]
    if not prior:
        return None
    trusted = _sampled(known.where("quality = 1").select("doc_id").distinct(), sample_rows)
    body = docs.select("doc_id", "text").where(~held_out())
    positives = body.join(F.broadcast(trusted), "doc_id", "left_semi")

    def features(df: DataFrame) -> np.ndarray:
        rows = map_batches(df, lambda b: {"x": list(text_features(texts(b)))}, "x array<double>")
        return np.array([r["x"] for r in rows.collect()])

    positive, unlabelled = features(positives), features(_sampled(body, sample_rows))
    if not len(positive) or not len(unlabelled):
        return None
    return fit(positive, unlabelled, min(max(prior, 0.01), 0.99))


def score_quality(docs: DataFrame, model: QualityModel | None, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1; higher means more likely good.

    A NULL text scores as the empty text. Without a model every score is 0.5.
    """

    def score(batch):
        found = texts(batch)
        return {"score": model.score(text_features(found)) if model else np.full(len(found), 0.5)}

    return with_columns(docs, score, "score double", keep)
