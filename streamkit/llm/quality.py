"""Text quality from trusted good texts and unlabelled ones.

Positive-unlabelled learning: a logistic model is fitted with the non-negative
unbiased risk.  The risk on bad texts is not measured on labelled bad texts; it
is the risk on unlabelled texts less the share that good texts have in it.  If
noise makes that difference negative, the step goes back instead of on.  The
share of good texts (the class prior) is estimated from the labels.

The features say what kinds of characters a text has and how they follow each
other; they see the whole text, at any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.llm.common import fold, pieces, text_buffers

SAMPLE = 8000  # texts of each kind to fit on
GOOD = 0.7
#: Kinds of bytes; the last two hold what the others don't: control characters, and all bytes beyond ASCII.
KIND_MEMBERS = [
    "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r",
    ".,;:?", "!", "\"'()[]{}", "-_/\\", "#$%&*+<=>@^`|~",
]
N = len(KIND_MEMBERS) + 2


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, N - 2, np.int64)
    kinds[128:] = N - 1
    for kind, members in enumerate(KIND_MEMBERS):
        kinds[list(members.encode())] = kind
    return kinds


KINDS = _byte_kinds()


def features(texts: pa.Array) -> np.ndarray:
    """A row per text: square roots of the shares of kind pairs among neighbouring bytes, and its length's logarithm."""
    data, bounds = text_buffers(texts)
    kinds = KINDS[data]
    out = np.zeros((len(texts), N * N + 1), np.float32)
    pairs = kinds[:-1] * N + kinds[1:] if len(kinds) else kinds
    for i, (start, stop) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        if stop - start > 1:
            out[i, :-1] = np.sqrt(np.bincount(pairs[start : stop - 1], minlength=N * N) / (stop - start - 1))
        out[i, -1] = np.log1p(stop - start) / 10
    return out


def risk_gradient(weights: np.ndarray, good: np.ndarray, unlabelled: np.ndarray, prior: float) -> np.ndarray:
    """Gradient of the non-negative unbiased risk with logistic loss; where the estimated risk on bad texts is negative, of its opposite."""
    p, u = 1 / (1 + np.exp(-good @ weights)), 1 / (1 + np.exp(-unlabelled @ weights))
    negative = np.mean(-np.log(1 - u + 1e-7)) - prior * np.mean(-np.log(1 - p + 1e-7))
    of_negative = unlabelled.T @ u / len(u) - prior * (good.T @ p) / len(p)
    return prior * (good.T @ (p - 1)) / len(p) + of_negative if negative >= 0 else -of_negative


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 500, rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Weights (the last one is the bias) by Adam on the whole sample."""
    good, unlabelled = (np.hstack([x, np.ones((len(x), 1), np.float32)]) for x in (good, unlabelled))
    weights, mean, square = (np.zeros(good.shape[1], np.float32) for _ in range(3))
    for step in range(1, steps + 1):
        gradient = risk_gradient(weights, good, unlabelled, prior) + decay * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        weights = weights - np.float32(rate) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + np.float32(1e-8))
    return weights.astype(np.float32)


def sample_features(docs: DataFrame, ids: DataFrame, size: int) -> np.ndarray:
    """Features of ``size`` documents at most whose id is in ``ids``, chosen by a hash of the id."""
    chosen = ids.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in features(piece.column("text"))], pa.binary())], ["x"])

    # at most size ids, so this side is small enough to broadcast
    rows = docs.join(F.broadcast(chosen), "doc_id").select(F.col("text").cast("string")).mapInArrow(run, "x binary").limit(2 * size).collect()
    return np.array([np.frombuffer(row["x"], np.float32) for row in rows]).reshape(len(rows), N * N + 1)


def quality_scores(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2, sample: int = SAMPLE) -> DataFrame:
    """Score every text of ``docs`` (``doc_id``, ``text``) for quality as ``labels`` (``doc_id``, ``quality``) mark it.

    Learns from documents outside fold ``held_out`` of ``folds`` (by crc32 of
    the id): ``sample`` of those labelled 1 and ``sample`` of all.  Returns a
    row per row: ``doc_id``, ``held_out``, ``score`` (0 to 1, higher is
    better) and ``predicted`` (1 if the score is 0.7 or more).

    Null and empty texts get the score of a text without characters.  Without
    any positive label every score is the prior, 0.5.  Null labels are ignored.
    """
    learns = fold(F.col("doc_id"), folds) != held_out
    labels = labels.select("doc_id", "quality").where(learns & F.col("quality").isNotNull())
    prior = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    texts = docs.select("doc_id", "text")
    weights = None
    if prior:
        good = sample_features(texts, labels.where("quality = 1"), sample)
        unlabelled = sample_features(texts, docs.select("doc_id").where(learns), sample)
        if len(good) and len(unlabelled):
            weights = fit(good, unlabelled, min(prior, 0.99))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                x = features(piece.column("text"))
                score = 1 / (1 + np.exp(-(x @ weights[:-1] + weights[-1]))) if weights is not None else np.full(len(x), 0.5)
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(score, pa.float64())], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", (~learns).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents."""
    return quality_scores(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
