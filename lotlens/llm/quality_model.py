"""Learned quality score: averaged subword embeddings with a softmax output.

Hashed word and character n-gram vectors are averaged per document and feed a two-class
softmax; vectors and output layer are trained together by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.llm.training_sample import labelled_sample
from lotlens.llm.word_features import BUCKETS, WordScores, text_features

SAMPLE_ROWS = 3000  # labelled documents per class that the model is fitted on, at most


@dataclass
class QualityModel:
    """Log-odds of good quality: the mean of ``weights`` over a text's features plus ``bias``."""

    weights: np.ndarray
    bias: float
    learned: bool = True  # False where there was no labelled text to learn from


def train(rows: list[tuple[str | None, int]], dim: int = 8, epochs: int = 6, rate: float = 2.0, seed: int = 7) -> QualityModel:
    """Fit the embeddings on (text, label) rows; both classes weigh the same.

    Without rows of both classes every document scores the share of good rows (0.5 without any).
    """
    labels = np.array([int(label == 1) for _, label in rows])
    if len(set(labels.tolist())) < 2:
        bias = 0.0 if not len(labels) else (20.0 if labels[0] else -20.0)
        return QualityModel(np.zeros(BUCKETS, np.float32), bias, learned=len(labels) > 0)
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dim, 1 / dim, (BUCKETS, dim)).astype(np.float32)
    output, bias = np.zeros((2, dim), np.float32), np.zeros(2, np.float32)
    features = [text_features(text) for text, _ in rows]
    weight = len(labels) / 2 / np.bincount(labels)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(rows)):
            buckets, shares = features[i]
            hidden = shares @ vectors[buckets]
            logits = output @ hidden + bias
            chance = np.exp(logits - logits.max())
            error = chance / chance.sum()
            error[labels[i]] -= 1
            error *= min(weight[labels[i]], 10) * step * 0.1
            back = error @ output
            output -= np.outer(error, hidden)
            bias -= 0.1 * error
            # Shares are small, so the vectors take a larger step than the output layer.
            vectors[buckets] -= np.outer(shares * min(len(buckets), 200), back)
    return QualityModel(vectors @ (output[1] - output[0]), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = SAMPLE_ROWS, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality") -> QualityModel:
    """Fit on at most ``max_rows`` labelled documents per class (1 good, 0 bad)."""
    return train(labelled_sample(docs, labels, max_rows, id_col, text_col, label_col))


def score(docs: DataFrame, model: QualityModel, text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (chance of good quality, 0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Whole texts are scored; a text without words gets the model's bias.  All rows and their
    other columns come back.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def chance(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = WordScores(shared.value.weights[:, None])
        for texts in batches:
            logits = np.array([words.score(t)[0] for t in texts]) + shared.value.bias
            yield pd.Series(1 / (1 + np.exp(-np.clip(logits, -30, 30))))

    return docs.withColumn("score", chance(F.col(text_col))).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
