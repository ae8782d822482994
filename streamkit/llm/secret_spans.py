"""Secrets in texts: known patterns, and a conditional random field that finds more.

The field tags each token as outside a secret, its begin or its inside.  It sees
the token's shape, the words beside it and what the whole text is like.  It is
trained on texts of the corpus in which the patterns mark the secrets, and
decoded by Viterbi over whole texts.  What the patterns find always stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.llm.common import pieces, text_buffers
from streamkit.llm.wordhash import mix

#: Kind, pattern, group that must be long enough, and its least length.
PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
]
KINDS = [kind for kind, *_ in PATTERNS] + ["tagged"]
HEX_RUN = re.compile(r"[0-9a-f]{16,}")  # the same spans as the pattern and its least length, found faster

OUTSIDE, BEGIN, INSIDE = range(3)
SAMPLE = 2000  # texts with and without known secrets, each, to train on
STRETCH = 24  # tokens in a training sequence
NEAR = 512  # buckets of neighbouring words
SHAPES = 18
ASSIGNED_MIX = [3, 15]  # shapes of long tokens with digits and letters after an equals sign or colon


def known_spans(text: str) -> list[tuple[int, int, int, int]]:
    """Begin, place of the kind in KINDS, end, and begin of the secret itself, for all pattern matches."""
    out = []
    for k, (kind, pattern, group, least) in enumerate(PATTERNS):
        for m in (HEX_RUN if kind == "hex" else pattern).finditer(text):
            if m.end(group) - m.start(group) >= least:
                out.append((m.start(), k, m.end(), m.start(group)))
    return sorted(out)


@dataclass
class Tokens:
    """Tokens of many texts: runs of letters, digits and ``+/_.-``, places in code points from their text's start."""

    text: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    shape: np.ndarray
    word: np.ndarray  # bucket of the word


def _members(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


DIGIT, LOWER, UPPER = _members("0123456789"), _members("abcdefghijklmnopqrstuvwxyz"), _members("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
HEX = DIGIT | _members("abcdef")
HIGH = np.arange(256) >= 128
TOKEN = DIGIT | LOWER | UPPER | HIGH | _members("+/_.-")


def tokens_of(texts: pa.Array) -> Tokens:
    """All tokens of all texts with their features."""
    data, bounds = text_buffers(texts)

    def sums(values: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])

    inside = np.concatenate([TOKEN[data], [False]])
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    starts_text = bounds[:-1][np.diff(bounds) > 0]
    first[starts_text] = inside[starts_text]
    last = inside[:-1] & ~inside[1:]
    last[bounds[1:][np.diff(bounds) > 0] - 1] = inside[bounds[1:][np.diff(bounds) > 0] - 1]
    a, b = np.flatnonzero(first), np.flatnonzero(last) + 1
    text = np.searchsorted(bounds, a, side="right") - 1
    before = np.concatenate([[0], b[:-1]])
    before = np.maximum(before, bounds[text]) if len(a) else a
    characters = sums((data & 0xC0) != 0x80)
    n = b - a

    def share(kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How many bytes of a kind are in each token, in the gap before it, and in its text per byte."""
        s = sums(kind[data])
        return s[b] - s[a], s[a] - s[before], ((s[bounds[1:]] - s[bounds[:-1]]) / np.maximum(np.diff(bounds), 1))[text]

    digits, _, digits_in_text = share(DIGIT)
    lower, upper, high, hexes = (share(kind)[0] for kind in (LOWER, UPPER, HIGH, HEX))
    _, signs, signs_in_text = share(_members("=:"))
    _, quotes, _ = share(_members("\"'`"))
    _, lines, _ = share(_members("\n"))
    changes = sums(np.concatenate([[0], DIGIT[data][1:] != DIGIT[data][:-1]])) if len(data) else np.zeros(1, np.int64)
    shape = np.stack([
        np.ones(len(a), bool), digits > 0, digits == n, (digits > 0) & (lower + upper > 0), (hexes == n) & (n > 7), (lower > 0) & (upper > 1),
        changes[b] - changes[np.minimum(a + 1, b)] > 2, n > 7, n > 11, n > 15, n > 23, high > 0, signs > 0, quotes > 0, lines > 0,
        (signs > 0) & (n > 11), digits_in_text > 0.05, signs_in_text > 0.01], axis=1).astype(np.float32)
    letters = sums(mix(np.arange(256, dtype=np.uint64) + np.uint64(1))[data | np.where(UPPER[data], 32, 0).astype(np.uint8)].astype(np.int64) >> 24)
    word = (mix((letters[b] - letters[a]).astype(np.uint64)) % np.uint64(NEAR)).astype(np.int64)
    return Tokens(text, characters[a] - characters[bounds[text]], characters[b] - characters[bounds[text]], shape, word)


def beside(tokens: Tokens) -> np.ndarray:
    """Buckets of the words before and after each token; NEAR where the text begins or ends."""
    edge = np.concatenate([[True], tokens.text[1:] != tokens.text[:-1], [True]])[: len(tokens.text) + 1]
    left = np.where(edge[:-1], NEAR, np.roll(tokens.word, 1))
    return np.stack([left, np.where(edge[1:], NEAR, np.roll(tokens.word, -1))], axis=1)


class Field:
    """Weights of shapes, of neighbouring words, and of one tag following another.  Texts begin and end outside."""

    def __init__(self) -> None:
        self.weights = [np.zeros((SHAPES, 3)), np.zeros((2, NEAR + 1, 3)), np.zeros((3, 3))]

    def emissions(self, shape: np.ndarray, near: np.ndarray) -> np.ndarray:
        return shape @ self.weights[0] + self.weights[1][0][near[..., 0]] + self.weights[1][1][near[..., 1]]

    def train(self, shape: np.ndarray, near: np.ndarray, tags: np.ndarray, steps: int = 150, rate: float = 0.1, decay: float = 2e-3) -> None:
        """Maximise the likelihood of ``tags`` (sequences of one length) by Adam, with marginals from forward and backward sums."""
        mean, square = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        count, length = tags.shape
        truth = np.eye(3)[tags]
        followed = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
        for step in range(1, steps + 1):
            e, t = self.emissions(shape, near), np.exp(self.weights[2])
            x = np.exp(e - e.max(axis=2, keepdims=True))
            ahead, back = np.empty_like(x), np.empty_like(x)
            ahead[:, 0], back[:, -1] = x[:, 0] * t[OUTSIDE], t[:, OUTSIDE]
            for i in range(1, length):
                ahead[:, i] = ahead[:, i - 1] @ t * x[:, i]
                ahead[:, i] /= ahead[:, i].sum(axis=1, keepdims=True)
                j = length - 1 - i
                back[:, j] = (back[:, j + 1] * x[:, j + 1]) @ t.T
                back[:, j] /= back[:, j].sum(axis=1, keepdims=True)
            tag = ahead * back
            tag /= tag.sum(axis=2, keepdims=True)
            pair = ahead[:, :-1, :, None] * t * (x * back)[:, 1:, None, :]
            pair /= pair.sum(axis=(2, 3), keepdims=True)
            error = (tag - truth) / count
            words = np.zeros_like(self.weights[1])
            for side in range(2):
                for k in range(3):
                    words[side, :, k] = np.bincount(near[..., side].ravel(), error[..., k].ravel(), NEAR + 1)
            gradients = [np.einsum("ntf,ntk->fk", shape, error), words, (pair.sum(axis=(0, 1)) - followed) / count]
            for k, g in enumerate(gradients):
                g = g + decay * self.weights[k]
                mean[k], square[k] = 0.9 * mean[k] + 0.1 * g, 0.999 * square[k] + 0.001 * g * g
                self.weights[k] = self.weights[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)

    def decode(self, tokens: Tokens) -> np.ndarray:
        """The likeliest tags of all texts, by Viterbi.

        A token whose lead for "outside" exceeds all that the tags beside it can
        add is outside on the best path, so paths run only between such tokens.
        """
        tags = np.full(len(tokens.text), OUTSIDE)
        if not len(tags):
            return tags
        e, t = self.emissions(tokens.shape, beside(tokens)), self.weights[2]
        open_ = e[:, OUTSIDE] - e[:, 1:].max(axis=1) <= 2 * (t.max() - t.min())
        new_text = np.concatenate([[True], tokens.text[1:] != tokens.text[:-1]])
        starts = np.flatnonzero(open_ & (new_text | ~np.concatenate([[False], open_[:-1]])))
        stops = np.flatnonzero(open_ & np.concatenate([new_text[1:] | ~open_[1:], [True]])) + 1
        order = np.argsort(starts - stops, kind="stable")  # longest first, so that those still running are in front
        starts, sizes = starts[order], (stops - starts)[order]
        if not len(starts):
            return tags
        came, score = np.zeros((len(tags), 3), np.int8), e[starts] + t[OUTSIDE]
        running = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right")
        for i in range(1, sizes[0]):
            n = running[i]
            ways = score[:n, :, None] + t
            came[starts[:n] + i] = ways.argmax(axis=1)
            score[:n] = ways.max(axis=1) + e[starts[:n] + i]
        now = (score + t[:, OUTSIDE]).argmax(axis=1)
        for i in range(sizes[0] - 1, -1, -1):
            n = running[i]
            tags[starts[:n] + i] = now[:n]
            now[:n] = came[starts[:n] + i, now[:n]]
        return tags


def exceeds(text: str, begin: int, end: int, known: list[tuple[int, int, int]]) -> bool:
    """Whether a stretch of ``text`` has letters or digits outside the ``known`` spans (begin, kind, end)."""
    for start, _, stop in sorted(known):
        if any(c.isalnum() for c in text[begin : min(start, end)]):
            return True
        begin = max(begin, stop)
    return any(c.isalnum() for c in text[begin:end])


def tags_from(spans: list[tuple[int, int, int, int]], begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Tags of one text's tokens where patterns found secrets."""
    tags = np.full(len(begin), OUTSIDE)
    for _, _, stop, start in spans:
        a, b = np.searchsorted(end, start, side="right"), np.searchsorted(begin, stop)
        tags[a:b] = INSIDE
        tags[a : min(a + 1, b)] = BEGIN
    return tags


def trained(docs: DataFrame, sample: int) -> Field:
    """A field trained on about ``sample`` texts with known secrets and as many others, chosen by a hash."""
    marked = F.coalesce(F.col("text").rlike(r"(?i)(password|passwd|secret|token|api_?key)[\"']? *[:=]|AKIA[A-Z0-9]{14}|[0-9a-f]{16}"), F.lit(False))
    texts = docs.select("text", marked.alias("marked"), F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)).alias("place"))
    counts = {row["marked"]: row["count"] for row in texts.groupBy("marked").count().collect()}
    limit = F.when(F.col("marked"), sample / counts.get(True, 1)).otherwise(sample / counts.get(False, 1)) * (1 << 20)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                tokens, out = tokens_of(piece.column("text")), []
                near, cuts = beside(tokens), np.searchsorted(tokens.text, np.arange(piece.num_rows + 1))
                for text, a, b in zip(piece.column("text").to_pylist(), cuts[:-1], cuts[1:], strict=True):
                    if b - a >= STRETCH:
                        tags = tags_from(known_spans(text), tokens.begin[a:b], tokens.end[a:b])
                        secrets = np.flatnonzero(tags == BEGIN)
                        if not len(secrets) and (tokens.shape[a:b, ASSIGNED_MIX].min(axis=1) > 0).any():
                            continue  # it may hold a secret that the patterns miss, so it is no example of a text without
                        middle = secrets[len(secrets) // 2] if len(secrets) else (b - a) // 2
                        at = int(np.clip(middle - STRETCH // 2, 0, b - a - STRETCH))
                        rows = slice(a + at, a + at + STRETCH)
                        out.append(np.hstack([tokens.shape[rows], near[rows], tags[at : at + STRETCH, None]]).astype(np.float32).tobytes())
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["x"])

    rows = texts.where(F.col("place") < limit).select("text").mapInArrow(run, "x binary").collect()
    field = Field()
    if rows:
        x = np.frombuffer(b"".join(bytes(row["x"]) for row in rows), np.float32).reshape(len(rows), STRETCH, SHAPES + 3)
        field.train(x[..., :SHAPES], x[..., SHAPES : SHAPES + 2].astype(int), x[..., -1].astype(int))
    else:
        field.weights[0][0, OUTSIDE] = 1  # nothing to learn from: all is outside
    return field


def secrets_in(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Find secrets in every whole text of ``docs`` (``doc_id``, ``text``).

    Returns a row per row: ``doc_id`` and ``spans``, an array of ``kind``,
    ``start`` and ``stop`` in code points (end exclusive), by start, then kind:
    ``assign``, ``access`` and ``hex`` from patterns, ``tagged`` for runs that
    the field tags and the patterns do not cover.  Spans of different kinds may
    overlap: where a pattern covers a part of a run, both are listed.

    A null or empty text has none.  Repeated rows get equal results, and other
    columns are ignored.  Without texts to learn from, patterns alone count.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    field = trained(texts, sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                tokens = tokens_of(piece.column("text"))
                tags = field.decode(tokens)
                found: dict[int, list[tuple[int, int]]] = {}
                for i in np.flatnonzero(tags != OUTSIDE):
                    runs = found.setdefault(int(tokens.text[i]), [])
                    if tags[i] == INSIDE and runs and tags[i - 1] != OUTSIDE:
                        runs[-1] = (runs[-1][0], int(tokens.end[i]))
                    else:
                        runs.append((int(tokens.begin[i]), int(tokens.end[i])))
                out = []
                for i, text in enumerate(piece.column("text").to_pylist()):
                    known = [x[:3] for x in known_spans(text or "")]
                    more = [(a, len(PATTERNS), b) for a, b in found.get(i, []) if exceeds(text, a, b, known)]
                    out.append([{"kind": KINDS[k], "start": a, "stop": b} for a, k, b in sorted(known + more)])
                spans = pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())])))
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), spans], ["doc_id", "spans"])

    return texts.mapInArrow(run, "doc_id long, spans array<struct<kind: string, start: long, stop: long>>")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of all documents: counts per pattern, a digest of what patterns found, and all spans."""
    found = secrets_in(spark.read.parquet(f"{tables_dir}/documents.parquet"))

    def listed(spans: str) -> str:
        return f"array_join(transform({spans}, x -> concat_ws(':', x.kind, x.start, x.stop)), ',')"

    known = "filter(spans, x -> x.kind <> 'tagged')"
    counts = [F.expr(f"cast(size(filter(spans, x -> x.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind, *_ in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(F.expr(listed(known)), 256).alias("base_sha256"), F.expr(listed("spans")).alias("spans"))
