"""Language of texts by a small convolutional network over their bytes.

Bytes become short vectors; filters of several widths slide over them, and the
largest response of each filter in a window goes into a softmax over languages.
The network is trained with numpy on windows of labelled texts.  A text of any
length is cut into windows of one size, all of which are classified; the text
gets the language with the highest mean probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.llm.common import fold, pieces, text_buffers

WINDOW = 128  # bytes
WIDTHS, FILTERS, DEPTH = (2, 3, 4), 16, 8
SAMPLE = 1500  # labelled texts of each language to train on
TOGETHER = 256  # windows that are classified at once
UNKNOWN = "und"


def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into rows of WINDOW bytes, and the text each row is from.

    The last window of a long text reaches back into the one before; a shorter
    text is filled up with zero bytes.
    """
    data, bounds = text_buffers(texts)
    sizes = np.diff(bounds)
    n = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), n)
    place = (np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)) * WINDOW
    start = bounds[owner] + np.maximum(np.minimum(place, sizes[owner] - WINDOW), 0)
    at = start[:, None] + np.arange(WINDOW)
    rows = np.concatenate([data, np.zeros(1, np.uint8)])[np.minimum(at, len(data))]
    return np.where(at < bounds[owner + 1][:, None], rows, 0).astype(np.uint8), owner


class ByteNetwork:
    """Byte vectors, filters of each width, and a softmax layer over their largest responses."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.weights = {"bytes": rng.normal(0, 0.5, (256, DEPTH)), "out": np.zeros((len(WIDTHS) * FILTERS + 1, len(languages)))}
        for w in WIDTHS:
            self.weights[f"filter{w}"] = rng.normal(0, (w * DEPTH) ** -0.5, (w * DEPTH, FILTERS))
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest response of each filter in each row, not below zero, and where it is."""
        best, places = [], []
        for w in WIDTHS:
            filters = self.weights[f"filter{w}"].reshape(w, DEPTH, FILTERS)
            # a filter's response is a sum over its bytes, so each byte value's share is looked up
            shares = np.einsum("bd,wdf->wbf", self.weights["bytes"], filters)
            length = rows.shape[1] - w + 1
            response = shares[0].take(rows[:, :length], axis=0)
            for i in range(1, w):
                response += shares[i].take(rows[:, i : i + length], axis=0)
            best.append(response.max(axis=1))
            places.append(response)
        return np.maximum(np.hstack(best), 0), places

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        z = pooled @ self.weights["out"][:-1] + self.weights["out"][-1]
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        parts = [self.probabilities(self.pooled(rows[i : i + TOGETHER])[0]) for i in range(0, len(rows), TOGETHER)]
        return np.concatenate(parts) if parts else np.zeros((0, len(self.languages)), np.float32)

    def gradients(self, rows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy.  Only the place of each largest response passes anything back."""
        pooled, responses = self.pooled(rows)
        error = self.probabilities(pooled)
        error[np.arange(len(rows)), labels] -= 1
        error /= len(rows)
        out = {"out": np.vstack([pooled.T @ error, error.sum(axis=0)]), "bytes": np.zeros_like(self.weights["bytes"])}
        back = (error @ self.weights["out"][:-1].T) * (pooled > 0)
        for k, w in enumerate(WIDTHS):
            place = responses[k].argmax(axis=1)
            seen = rows[np.arange(len(rows))[:, None, None], place[:, :, None] + np.arange(w)]
            own = back[:, k * FILTERS : (k + 1) * FILTERS]
            filters = self.weights[f"filter{w}"].reshape(w, DEPTH, FILTERS)
            out[f"filter{w}"] = np.einsum("nf,nfwd->wdf", own, self.weights["bytes"][seen]).reshape(w * DEPTH, FILTERS)
            np.add.at(out["bytes"], seen, np.einsum("nf,wdf->nfwd", own, filters))
        return out

    def train(self, rows: np.ndarray, labels: np.ndarray, steps: int = 600, size: int = 128, rate: float = 0.01) -> None:
        """Adam on random batches that hold each language equally often."""
        rng = np.random.default_rng(len(rows))
        of = [np.flatnonzero(labels == k) for k in range(len(self.languages))]
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            chosen = np.array([rng.choice(of[k]) for k in rng.integers(len(of), size=size)])
            batch = rows[chosen].copy()
            short = rng.random(size) < 0.3  # so that short texts are learnt too
            batch[np.arange(WINDOW) >= np.where(short, rng.integers(8, WINDOW, size), WINDOW)[:, None]] = 0
            for k, g in self.gradients(batch, labels[chosen]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                move = rate * (1 - step / (steps + 1)) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
                self.weights[k] = (self.weights[k] - move).astype(np.float32)


def trained(labelled: DataFrame, sample: int) -> ByteNetwork | None:
    """A network trained on about ``sample`` texts of each language of ``labelled`` (``doc_id``, ``text``, ``lang``), chosen by a hash."""
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, sample / counts[k]))])
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                rows, owner = windows(piece.column("text"))
                # up to four windows of each text, spread over its length
                n = np.bincount(owner, minlength=piece.num_rows)
                place = np.arange(len(owner)) - (np.cumsum(n) - n)[owner]
                keep = place % -(-n[owner] // 4) == 0
                yield pa.RecordBatch.from_arrays(
                    [piece.column("lang").take(pa.array(owner[keep])), pa.array([r.tobytes() for r in rows[keep]], pa.binary())], ["lang", "x"])

    found = chosen.select("lang", "text").mapInArrow(run, "lang string, x binary").collect()
    rows = np.array([np.frombuffer(row["x"], np.uint8) for row in found]).reshape(len(found), WINDOW)
    names = sorted({row["lang"] for row in found})
    if not names:
        return None
    network = ByteNetwork(names)
    network.train(rows, np.array([names.index(row["lang"]) for row in found]))
    return network


def languages_of(docs: DataFrame, folds: int = 5, held_out: int = 0, sample: int = SAMPLE) -> DataFrame:
    """Predict the language of every text of ``docs`` (``doc_id``, ``text``, ``lang``).

    Learns from texts with a ``lang`` outside fold ``held_out`` of ``folds``
    (by crc32 of the id), about ``sample`` of each language.  Returns a row per
    row: ``doc_id``, ``held_out``, ``lang_pred`` and ``score``, the mean
    probability of that language over all windows of the text.

    A null text and one without letters get ``und`` with score 0, and so does
    every text if there is none to learn from.  Other columns are ignored.
    """
    learns = fold(F.col("doc_id"), folds) != held_out
    letters = F.col("text").rlike(r"\p{L}")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"))
    network = trained(texts.where(learns & letters & F.col("lang").isNotNull()), sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                rows, owner = windows(piece.column("text"))
                p = network.predict(rows)
                n = np.maximum(np.bincount(owner, minlength=piece.num_rows), 1)
                mean = np.stack([np.bincount(owner, p[:, k], piece.num_rows) / n for k in range(p.shape[1])], axis=1)
                names = pa.array(network.languages).take(pa.array(mean.argmax(axis=1)))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), piece.column("letters"), names, pa.array(np.minimum(mean.max(axis=1), 1.0))],
                    ["doc_id", "letters", "lang_pred", "score"])

    texts = texts.select("doc_id", "text", F.coalesce(letters, F.lit(False)).alias("letters"))
    if network is None:
        found = texts.select("doc_id", F.lit(False).alias("letters"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    else:
        found = texts.mapInArrow(run, "doc_id long, letters boolean, lang_pred string, score double")
    return found.select(
        "doc_id", (~learns).alias("held_out"),
        F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of all documents."""
    return languages_of(spark.read.parquet(f"{tables_dir}/documents.parquet"))
