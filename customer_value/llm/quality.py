"""Text quality by vote of the most similar labelled texts.

Texts become term counts, which latent semantic analysis reduces to short
vectors.  The labelled vectors are broadcast; every document is compared with
all of them, a block at a time, and the nearest ones vote by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from customer_value.llm.tables import texts

#: Labelled texts that the votes come from.  At 64 dimensions they take 1.5 MB.
LABELLED = 6_000
DIMENSIONS = 64
NEIGHBOURS = 15

#: Pairs of neighbouring bytes, hashed to so many terms, and one for repeated words.
PAIR_TERMS = 2_047
TERMS = PAIR_TERMS + 1

BLOCK = 256


def term_counts(text: str) -> np.ndarray:
    """A text's terms: pairs of neighbouring bytes, and words equal to the one before."""
    raw = text.encode("utf-8", "replace")
    codes = np.frombuffer(raw, np.uint8).astype(np.int32)
    counts = np.zeros(TERMS, np.float32)
    if len(codes) > 1:
        pairs = np.bincount(codes[:-1] * 256 + codes[1:], minlength=65_536)
        counts[:PAIR_TERMS] = np.bincount(_PAIR_TERM, weights=pairs, minlength=PAIR_TERMS)
    words = raw.split()
    counts[PAIR_TERMS] = sum(map(bytes.__eq__, words, words[1:])) * 4
    return counts


_PAIR_TERM = (np.arange(65_536, dtype=np.int64) * 40_503 % 65_537) % PAIR_TERMS


@dataclass(frozen=True)
class QualityModel:
    """Latent vectors of labelled texts, and how to place another text among them."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def place(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors of texts by their term counts."""
        share = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        latent = (np.sqrt(share) * self.weights) @ self.directions
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, texts: list[str]) -> np.ndarray:
        """The share of the nearest labelled texts' votes that are for good quality."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        scores = [np.empty(0)]
        nearest = min(NEIGHBOURS, len(self.labels))
        for at in range(0, len(texts), BLOCK):
            block = self.place(np.stack([term_counts(t) for t in texts[at : at + BLOCK]]))
            cosine = block @ self.vectors.T
            who = np.argpartition(-cosine, nearest - 1, axis=1)[:, :nearest]
            # a cosine just below 1 is common here, so distance sets the weight
            votes = 1 / (1e-3 + 1 - np.take_along_axis(cosine, who, axis=1))
            scores.append((votes * self.labels[who]).sum(axis=1) / votes.sum(axis=1))
        return np.clip(np.concatenate(scores), 0.0, 1.0)


def fit(docs: DataFrame, labels: DataFrame, most: int = LABELLED) -> QualityModel:
    """Learn from labelled documents: ``labels`` has ``doc_id, quality`` with 0 or 1.

    At most ``most`` of them are used, chosen by a hash of their ids.  Rows
    without a label or document are left out; without any, every score is 0.5.
    """
    chosen = (
        labels.where("quality is not null and doc_id is not null")
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )

    @F.pandas_udf("binary")
    def terms(text: pd.Series) -> pd.Series:
        return text.map(lambda t: np.minimum(term_counts(t), 65_504).astype(np.float16).tobytes())

    rows = (
        texts(docs)
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "quality", terms("text").alias("terms"))
        .collect()
    )
    if not rows:
        none = np.zeros((0, 0), np.float32)
        return QualityModel(none, none, none, np.zeros(0, np.float32))
    rows.sort(key=lambda r: r["doc_id"])

    def blocks() -> Iterator[np.ndarray]:
        for at in range(0, len(rows), BLOCK):
            counts = [np.frombuffer(r["terms"], np.float16) for r in rows[at : at + BLOCK]]
            yield np.stack(counts).astype(np.float32)

    found_in = sum((counts > 0).sum(axis=0) for counts in blocks())
    weights = np.log((1 + len(rows)) / (1 + found_in)).astype(np.float32) + 1
    products = np.zeros((TERMS, TERMS), np.float32)
    for counts in blocks():
        weighted = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)) * weights
        products += weighted.T @ weighted
    _, found = np.linalg.eigh(products)
    directions = np.ascontiguousarray(found[:, ::-1][:, :DIMENSIONS], np.float32)
    labels_of = np.array([r["quality"] for r in rows], np.float32)
    model = QualityModel(weights, directions, directions, labels_of)
    vectors = np.concatenate([model.place(counts) for counts in blocks()])
    return QualityModel(weights, directions, vectors, labels_of)


def score_column(docs: DataFrame, model: QualityModel, text_col: str = "text") -> Column:
    """Each text's score from 0 to 1, higher for better quality; a null text is empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(text.tolist()))

    return score(F.coalesce(docs[text_col], F.lit("")))
