"""Score text quality by nearest-neighbour voting in a latent semantic space.

The terms of a document are short runs of character kinds (lower case, capital, digit,
each sort of punctuation and so on) and words that repeat the word before them: they
tell prose from shouting, tables and noise in any language. A singular value
decomposition of the labelled sample's weighted terms gives the latent space. Every
document is compared with all labelled vectors at once, block by block, and its nearest
ones vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TERMS = 4096
_LOWER, _UPPER, _DIGIT, _BEYOND_ASCII, _SPACE, _OTHER = range(1, 7)


def _character_kinds() -> np.ndarray:
    kinds = np.full(256, _OTHER, np.int64)
    for b in range(33, 127):
        kinds[b] = 7 + b % 25
    kinds[ord("a"):ord("z") + 1] = _LOWER
    kinds[ord("A"):ord("Z") + 1] = _UPPER
    kinds[ord("0"):ord("9") + 1] = _DIGIT
    kinds[128:] = _BEYOND_ASCII
    kinds[ord(" ")] = _SPACE
    return kinds


def term_counts(text: bytes | None, kinds: np.ndarray) -> np.ndarray:
    """Counts of a text's terms. Long words count like words of two letters."""
    counts = np.zeros(TERMS + 1, np.float32)
    if not text:
        return counts
    x = kinds[np.frombuffer(text, np.uint8)]
    if len(x) > 2:
        same = (x[2:] == x[1:-1]) & (x[1:-1] == x[:-2]) & (x[2:] < _SPACE)
        x = np.concatenate([x[:2], x[2:][~same]])
        # The product mixes all 15 bits of the three kinds into the upper ones that are kept.
        codes = (x[:-2] << 10 | x[1:-1] << 5 | x[2:]) * 40503 % 65536 * TERMS // 65536
        counts[:TERMS] = np.bincount(codes, minlength=TERMS)
    words = text.split()
    counts[TERMS] = sum(map(bytes.__eq__, words, words[1:]))
    return counts


class QualityModel(NamedTuple):
    """Term weights, the map into the latent space and the labelled vectors in it."""

    weights: np.ndarray
    space: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def place(self, counts: np.ndarray) -> np.ndarray:
        share = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))
        placed = (share * self.weights) @ self.space
        return placed / np.maximum(np.linalg.norm(placed, axis=1, keepdims=True), 1e-9)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        if not len(self.labels):
            return np.ones(len(counts))
        near = self.place(counts) @ self.vectors.T
        k = min(self.neighbours, near.shape[1])
        chosen = np.argpartition(-near, k - 1, axis=1)[:, :k]
        # Cosines of prose are all high; the power lets the closest neighbours decide.
        votes = np.maximum(np.take_along_axis(near, chosen, 1), 0.0).astype(np.float64) ** 8
        total = votes.sum(1)
        scores = (votes * self.labels[chosen]).sum(1) / np.where(total > 0, total, 1)
        return np.where(total > 1e-12, np.clip(scores, 0, 1), self.labels.mean())


def fit(
    labelled: DataFrame, docs: DataFrame, sample_rows: int = 4000, dimensions: int = 64,
    neighbours: int = 25,
) -> QualityModel:
    """Learn from `labelled` (doc_id, quality 0 or 1) and the texts of `docs`.

    The sample is the `sample_rows` labelled documents that come first in a random but
    repeatable order, which bounds what the driver holds and what executors are sent.
    """
    sample = (
        labelled.where("quality in (0, 1)").select("doc_id", "quality").dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    )
    texts = docs.select("doc_id", F.col("text").cast("binary")).join(F.broadcast(sample), "doc_id")

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = _character_kinds()
        for batch in batches:
            counts = [term_counts(t, kinds) for t in batch.column("text").to_pylist()]
            found = [np.flatnonzero(c).astype(np.int32) for c in counts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality").cast(pa.int32()),
                 pa.array(found, pa.list_(pa.int32())),
                 pa.array([c[f] for c, f in zip(counts, found, strict=True)], pa.list_(pa.float32()))],
                ["doc_id", "quality", "terms", "counts"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = (
        texts.select("doc_id", "quality", "text")
        .mapInArrow(terms, f"doc_id {kind}, quality int, terms array<int>, counts array<float>")
        .toArrow().sort_by("doc_id")
    )
    counts = np.zeros((len(rows), TERMS + 1), np.float32)
    for i, (at, values) in enumerate(zip(rows["terms"], rows["counts"], strict=True)):
        counts[i, at.values.to_numpy()] = values.values.to_numpy()
    labels = rows["quality"].to_numpy().astype(np.float64)
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + np.float32(0.3)
    model = QualityModel(weights, np.eye(TERMS + 1, 1, dtype=np.float32), counts[:0, :1], labels, neighbours)
    if not len(rows):
        return model
    weighted = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)) * weights
    space = _leading_directions(weighted, dimensions)
    model = model._replace(space=space)
    return model._replace(vectors=model.place(counts))


def _leading_directions(rows: np.ndarray, k: int) -> np.ndarray:
    """The first k right singular vectors, by subspace iteration from a fixed start."""
    start = np.random.default_rng(0).normal(size=(rows.shape[1], k + 8)).astype(np.float32)
    for _ in range(4):
        start, _ = np.linalg.qr(rows.T @ (rows @ start))
    _, _, turn = np.linalg.svd(rows @ start, full_matrices=False)
    return np.ascontiguousarray((start @ turn.T)[:, :k])


def with_quality(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """Add the share of label 1 (0 to 1) among each text's neighbours, weighted by similarity.

    Keeps all rows and columns; an existing `column` is replaced. Only the text is
    looked at. Texts without terms (NULL, empty, one or two characters) get the share
    of label 1 in the sample. Without any labelled document all scores are 1.
    """

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kinds, block = _character_kinds(), 500
        for texts in batches:
            scores = [
                model.scores(np.stack([term_counts(t, kinds) for t in texts[i:i + block].to_pylist()]))
                for i in range(0, len(texts), block)
            ]
            yield pa.array(np.concatenate(scores) if scores else [], pa.float64())

    return docs.withColumn(column, F.arrow_udf(score, "double")(F.col("text").cast("binary")))
