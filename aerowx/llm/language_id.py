"""Language identification by the nearest centroid.

A text becomes a vector of its hashed letter n-grams, weighted by how rare
they are among all training texts and scaled to length one.  Every language
has several centroids, found by clustering, since one language holds texts of
different kinds.  The closest centroid by cosine names the language; a text
that is farther from it than the centroid's own texts are is marked as
rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Number of hashed n-grams.
WIDTH = 4096
#: Training texts of each language that are clustered, about.
TEXTS_PER_LANGUAGE = 1_000
CENTROIDS = 3
#: Share of a centroid's own training texts that lie beyond its reach.
OUTLIERS = 0.01
UNKNOWN = "und"
#: Letters, and a few signs that count as numbers (such as fractions).
LETTER_LIKE = re.compile(r"[^\W\d_]")
BETWEEN = re.compile(r"[\W\d_]+")


def has_letter(text: str) -> bool:
    return any(found[0].isalpha() for found in LETTER_LIKE.finditer(text))


def grams(text: str) -> np.ndarray:
    """How often each hashed run of one to three characters occurs.

    Case is ignored, and whatever stands between words counts as one space.
    """
    points = np.frombuffer(f" {BETWEEN.sub(' ', text.lower())} ".encode("utf-32-le", "replace"), np.uint32)
    found = np.zeros(WIDTH, np.int64)
    for at in range(0, len(points), 1 << 18):
        part = points[at : at + (1 << 18) + 2]
        single = part * np.uint32(2654435761)
        double = (single[:-1] ^ (single[:-1] >> np.uint32(15))) * np.uint32(31) + single[1:]
        triple = (double[:-1] ^ (double[:-1] >> np.uint32(13))) * np.uint32(31) + single[2:]
        for codes in (single[: 1 << 18], double[: 1 << 18], triple[: 1 << 18]):
            found += np.bincount(codes >> np.uint32(20), minlength=WIDTH)
    return found


def vector(text: str, rarity: np.ndarray) -> np.ndarray:
    weighed = grams(text) * rarity
    return (weighed / max(1e-12, np.linalg.norm(weighed))).astype(np.float32)


@dataclass(frozen=True)
class Centroids:
    """What is learned: n-gram rarity, and each centroid with its language and reach."""

    rarity: np.ndarray
    languages: list[str]
    centres: np.ndarray
    reach: np.ndarray


def _rarity(texts: DataFrame) -> np.ndarray:
    def present(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, count = np.zeros(WIDTH, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                seen += grams(text) > 0
            count += len(batch)
        yield pd.DataFrame({"gram": np.arange(-1, WIDTH), "texts": np.concatenate(([count], seen))})

    counts = texts.select("text").mapInPandas(present, "gram int, texts long").groupBy("gram").agg(F.sum("texts").alias("texts"))
    seen = np.zeros(WIDTH + 1)
    for gram, number in counts.collect():  # one row for each gram
        seen[gram + 1] = number
    return np.log((1 + seen[0]) / (1 + seen[1:])) + 1


def cluster(vectors: np.ndarray, centroids: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from spread-out seeds: centres of length one, and each one's reach."""
    centres = vectors[:1]
    while len(centres) < min(centroids, len(vectors)):
        centres = np.vstack((centres, vectors[np.argmin((vectors @ centres.T).max(axis=1))]))
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == c].sum(axis=0) if (nearest == c).any() else centres[c] for c in range(len(centres))])
        centres = sums / np.maximum(1e-12, np.linalg.norm(sums, axis=1, keepdims=True))
    near = vectors @ centres.T
    nearest = near.argmax(axis=1)
    reach = [np.quantile(near[nearest == c, c], OUTLIERS) if (nearest == c).any() else 1.0 for c in range(len(centres))]
    return centres, np.array(reach)


def fit(texts: DataFrame, text_column: str = "text", language_column: str = "lang", sample: int = TEXTS_PER_LANGUAGE) -> Centroids | None:
    """Learn from texts with a language; rarity is counted over all of them.

    The centroids are clustered from about ``sample`` different texts of each
    language, taken by the hash of the text; copies count once there.  Empty
    texts and those without a language are passed over; None when nothing is left.
    """
    known = texts.select(F.col(text_column).alias("text"), F.col(language_column).cast("string").alias("lang")).where(
        "lang is not null and text is not null and length(text) > 0"
    )
    different = F.approx_count_distinct(F.xxhash64("text")).alias("texts")
    sizes = {r["lang"]: r["texts"] for r in known.groupBy("lang").agg(different).collect()}
    if not sizes:
        return None
    rarity = _rarity(known)
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))))
    taken = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.element_at(share, F.col("lang")) * (1 << 20)).distinct()

    def centres(group: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack([vector(t, rarity) for t in group.sort_values("text")["text"]])
        found, reach = cluster(vectors, CENTROIDS)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centre": list(found), "reach": reach})

    learned = taken.groupBy("lang").applyInPandas(centres, "lang string, centre array<float>, reach double").toPandas()
    if learned.empty:
        return None
    learned = learned.sort_values(["lang", "reach"], ignore_index=True)
    return Centroids(rarity, learned["lang"].tolist(), np.stack(learned["centre"].tolist()).astype(np.float32), learned["reach"].to_numpy())


def identify(documents: DataFrame, model: Centroids | None, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine to the closest centroid, 0 to 1) and ``rejected``.

    A null text, or one without a letter, is ``und`` with score 0 and rejected;
    so is every text when nothing was learned.  Other columns stay, but for
    those that have the names of the added ones.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang_pred: string, score: double, rejected: boolean>")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        known, out = shared.value, []
        for text in texts:
            if known is None or text is None or not has_letter(text):
                out.append((UNKNOWN, 0.0, True))
                continue
            cosines = known.centres @ vector(text, known.rarity)
            best = int(cosines.argmax())
            out.append((known.languages[best], float(np.clip(cosines[best], 0, 1)), bool(cosines[best] < known.reach[best])))
        return pd.DataFrame(out, columns=["lang_pred", "score", "rejected"])

    others = [c for c in documents.columns if c not in ("lang_pred", "score", "rejected")]
    found = documents.select(*others, nearest(F.col(text_column)).alias("_found"))
    return found.select(*others, "_found.*")
