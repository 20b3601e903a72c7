"""Document quality: logistic regression on hashed word n-grams.

Words and runs of punctuation are the tokens; a document's features are the
hashed shares of its single tokens and token pairs.  The weights come from
follow-the-regularised-leader updates, which keep most of them exactly zero,
and a document's score is one sparse dot product.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Number of hashed features.
WIDTH = 1 << 18
#: Labelled documents the weights are learned from.
TRAINING_ROWS = 8_000
#: Feature values are token shares times this, so that one update matters.
SCALE = 64.0
TOKEN = re.compile(r"\w+|[^\w\s]+")
#: Feature of a token that repeats the one before it, whichever token it is.
REPEATED = 1


def features(text: str | None) -> np.ndarray:
    """Hashed positions of a text's tokens and token pairs, one for each occurrence."""
    tokens = TOKEN.findall(text or "")
    digest = xxhash.xxh32_intdigest
    single = np.array([digest(t.encode("utf-8", "replace")) for t in tokens], np.uint64)
    pairs = single[:-1] * np.uint64(0x9E3779B97F4A7C15) + single[1:]
    pairs ^= pairs >> np.uint64(29)
    pairs[single[:-1] == single[1:]] = REPEATED
    return (np.concatenate((single, pairs)) % np.uint64(WIDTH)).astype(np.int32)


def follow_the_leader(
    examples: list[tuple[np.ndarray, np.ndarray]],  # positions, and how often each occurs
    labels: list[int],
    passes: int = 3,
    rate: float = 0.5,
    smoothing: float = 1.0,
    l1: float = 0.05,
    l2: float = 0.1,
) -> np.ndarray:
    """Weights learned from sparse examples; the last one is the bias."""
    sums, squares = np.zeros(WIDTH + 1), np.zeros(WIDTH + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(sums[at]) * l1 - sums[at]
        return np.where(np.abs(sums[at]) <= l1, 0.0, pull / ((smoothing + np.sqrt(squares[at])) / rate + l2))

    for _ in range(passes):
        for (at, many), label in zip(examples, labels):
            at, values = np.append(at, WIDTH), np.append(many * (SCALE / max(1, many.sum())), 1.0)
            now = weights(at)
            error = 1 / (1 + np.exp(-np.clip(now @ values, -30, 30))) - label
            slope = error * values
            sums[at] += slope - (np.sqrt(squares[at] + slope**2) - np.sqrt(squares[at])) / rate * now
            squares[at] += slope**2
    return weights(slice(None))


def fit(labelled: DataFrame, text_column: str = "text", label_column: str = "quality", rows: int = TRAINING_ROWS) -> np.ndarray | None:
    """Learn the weights from at most ``rows`` labelled documents, taken by the hash of their text.

    Rows without a label are passed over; None when no label is left.
    """
    sample = (
        labelled.where(F.col(label_column).isNotNull())
        .select(F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("label"))
        .orderBy(F.xxhash64("text"), "label")
        .limit(rows)
    )

    @F.pandas_udf("struct<at: binary, many: binary>")
    def counted(texts: pd.Series) -> pd.DataFrame:
        found = [np.unique(features(t), return_counts=True) for t in texts]
        return pd.DataFrame({"at": [a.tobytes() for a, _ in found], "many": [n.astype(np.int32).tobytes() for _, n in found]})

    examples = sample.select(counted("text").alias("x"), "label").select("x.*", "label").collect()
    if not examples:
        return None
    sparse = [(np.frombuffer(at, np.int32), np.frombuffer(many, np.int32)) for at, many, _ in examples]
    return follow_the_leader(sparse, [label for _, _, label in examples])


def score(documents: DataFrame, weights: np.ndarray | None, text_column: str = "text") -> DataFrame:
    """Add ``score``, the likelihood of label 1, to every document.

    Null and empty texts are scored by the bias alone.  Without weights nothing
    speaks against a document and every score is 1.  Other columns stay.
    """
    if weights is None:
        return documents.withColumn("score", F.lit(1.0))
    table = documents.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        known, out = table.value, np.empty(len(texts))
        for i, text in enumerate(texts):
            at = features(text)
            out[i] = known[WIDTH] + (SCALE / len(at) * known[at].sum(dtype=np.float64) if len(at) else 0)
        return pd.Series(1 / (1 + np.exp(-np.clip(out, -30, 30))))

    return documents.withColumn("score", scored(F.col(text_column)))
