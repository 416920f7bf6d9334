"""Scores the quality of documents by their nearest labelled neighbours.

Documents become latent-semantic vectors of their form: hashed sequences of
letter cases, marks and spaces, and words that repeat the one before. A bounded
sample of labelled vectors is sent to all tasks; each document is compared with
all of them, in blocks of exact cosines, and the nearest vote by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.llm.tables import text_bytes, text_slices
from erario.llm.words import SPACED, hash_words
from erario.sources.tables import Tables

# Labelled documents that fitting uses at most, and the neighbours that vote.
SAMPLE_DOCUMENTS, NEIGHBOURS = 4000, 25
GOOD_SCORE = 0.7
_TERMS, _LATENT = 1024, 48


def _form_codes() -> np.ndarray:
    """A code for each byte: upper case, lower case (and beyond ASCII), digits, or the mark itself."""
    codes = np.arange(256, dtype=np.uint64) + np.uint64(8)
    codes[[*range(97, 123), *range(128, 256)]], codes[65:91], codes[48:58] = 1, 2, 3
    return codes


_FORMS = _form_codes()


def _term_counts(text: bytes, words: np.ndarray) -> np.ndarray:
    """How often each hashed term of form occurs in one text."""
    forms = _FORMS[np.frombuffer(text, np.uint8)]
    forms = forms[np.concatenate([[True], (forms[1:] != forms[:-1]) | (forms[1:] > 3)])] if len(forms) else forms
    counts = np.zeros(_TERMS, np.float32)
    if len(forms) > 2:
        runs = (forms[:-2] * np.uint64(256) + forms[1:-1]) * np.uint64(256) + forms[2:]
        slots = (runs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(54)
        counts += np.bincount(slots.astype(np.int64), minlength=_TERMS)
    counts[0] = 4 * np.count_nonzero(words[1:] == words[:-1])
    return counts


def _vectors(texts: list[bytes]) -> np.ndarray:
    """Log-scaled term counts in proportion to the text's length, one row per text."""
    words, bounds = hash_words(texts, SPACED)
    counts = np.array([_term_counts(text, words[a:b]) for text, a, b in zip(texts, bounds, bounds[1:])])
    return np.log1p(1000 * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


@dataclass(frozen=True)
class QualityModel:
    """Labelled latent vectors and the projection that makes them."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    share: float

    def latent(self, terms: np.ndarray) -> np.ndarray:
        """Unit vectors in the latent space (zero for texts without terms)."""
        points = terms @ self.projection
        return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-9)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The labels of the nearest neighbours, weighted by similarity."""
        near = self.latent(_vectors(texts)) @ self.vectors.T
        k = min(NEIGHBOURS, near.shape[1])
        if not k:
            return np.full(len(texts), self.share)
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weights = np.maximum(np.take_along_axis(near, best, axis=1), 0).astype(np.float64) ** 8
        total = weights.sum(axis=1)
        votes = (weights * self.labels[best]).sum(axis=1)
        return np.where(total > 0, votes / np.maximum(total, 1e-12), self.share)


def _sample_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch, "text"):
            terms = _vectors(text_bytes(rows, "text")).astype(np.float32)
            yield pa.RecordBatch.from_arrays([rows.column("quality"), pa.array([t.tobytes() for t in terms])],
                                             ["quality", "terms"])


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """Fit on at most ``sample`` documents with a 0/1 ``quality``, picked by a hash of their doc_id."""
    picked = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(
        F.min("quality").cast("double").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(picked), "doc_id").select(
        "quality", "text").mapInArrow(_sample_vectors, "quality double, terms binary").collect()
    rows.sort()
    terms = np.frombuffer(b"".join(row.terms for row in rows), np.float32).reshape(-1, _TERMS)
    found = np.array([row.quality for row in rows])
    rarity = np.log((1 + len(terms)) / (1 + (terms > 0).sum(axis=0)))
    weighted = terms * (0.1 + rarity)
    _, axes = np.linalg.eigh((weighted.T @ weighted).astype(np.float64))
    projection = ((0.1 + rarity)[:, None] * axes[:, -_LATENT:]).astype(np.float32)
    model = QualityModel(projection, np.empty((0, _LATENT), np.float32), found, float(found.mean()) if len(found) else 0.5)
    return QualityModel(projection, model.latent(terms), found, model.share)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for good quality) for each document.

    The whole text counts, and nothing but the text. Null and empty texts, and
    all texts when nothing was labelled, get the labelled sample's share of good
    documents (0.5 without labels). Repeated rows give a row each.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                found = np.clip(model.scores(text_bytes(rows, "text")), 0, 1)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(found)], ["doc_id", "score"])
    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of each document, learned from three quarters of the labels."""
    tables = Tables(spark, tables_dir)
    docs, labels = tables.read("documents"), tables.read("labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    return score_quality(docs, fit_quality(docs, labels.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
