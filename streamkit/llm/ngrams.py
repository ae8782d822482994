"""Interpolated modified Kneser-Ney language model of word n-grams.

Spark gathers the n-grams by ranges of their 64-bit keys and adds up their
counts, from the longest n-grams to single words.  Each length becomes a table
of sorted arrays in the shared work folder, one per range.  Workers map these
arrays into memory and look up all words of many texts at once, so the model may
exceed their memory.

Most long n-grams occur once.  When all texts to be scored are known beforehand,
these are not stored: the only text that has such an n-gram knows its numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.llm.common import fold, pieces
from streamkit.llm.wordhash import hashed_words
from streamkit.session import run_dir

BEGIN, END = 1, 2  # stand for the places before and after a text's words
ORDER = 3
PIECE_TEXT = 4 << 20  # bytes of text looked up at once
GATHERED = 2_000_000  # n-grams that are added up before they leave a task
SHARD_TEXT = 16 << 20  # bytes of text whose n-grams fill a shard
KEY_BITS = 45
TURN = 23  # bits by which a word's hash is turned for each place in the n-gram


def keys_of(grams: np.ndarray) -> np.ndarray:
    """One key for each row of word hashes."""
    key = np.zeros(len(grams), np.uint64)
    for i in range(grams.shape[1]):
        key = (key << np.uint64(TURN) | key >> np.uint64(64 - TURN)) ^ grams[:, i]
    return key


def grams_of(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """A row of ``order`` word hashes for each token of all texts, the token last, and where each text's rows begin."""
    words, bounds = hashed_words(texts)
    n = len(bounds) - 1
    # every text takes order - 1 begin marks, its words and an end mark
    starts = bounds[:-1] + np.arange(n) * order
    row = np.full(len(words) + n * order, BEGIN, np.uint64)
    row[np.arange(len(words)) + np.repeat(np.arange(n) * order + order - 1, np.diff(bounds))] = words
    last = starts + np.diff(bounds) + order - 1
    row[last] = END
    token = np.ones(len(row), bool)
    for i in range(order - 1):
        token[starts + i] = False
    at = np.flatnonzero(token)
    return row[at[:, None] + np.arange(1 - order, 1)], bounds + np.arange(n + 1)


def grams_in(piece: pa.RecordBatch, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """`grams_of` for the column ``text``, hashed in small parts, and of each row whether its text is ``learned``."""
    parts = [grams_of(part.column("text"), order) for part in pieces(piece, "text")]
    tokens = np.concatenate([np.diff(bounds) for _, bounds in parts])
    learned = np.repeat(piece.column("learned").to_numpy(zero_copy_only=False), tokens)
    return np.concatenate([grams for grams, _ in parts]), np.concatenate([[0], np.cumsum(tokens)]), learned


def added(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of all parts in order, each with the sum of its rows of numbers."""
    keys = np.concatenate([keys for keys, _ in parts])
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    sums = np.empty((parts[0][1].shape[1], len(first)))
    for i, column in enumerate(sums):  # one at a time, as all columns together would take much memory
        np.add.reduceat(np.concatenate([numbers[:, i] for _, numbers in parts])[order], first, out=column)
    return keys[first], sums.T


def packed(keys: np.ndarray, numbers: np.ndarray) -> bytes:
    """Sorted keys and their numbers in few bytes: the steps between keys, bytes of equal weight side by side, then each column."""
    steps = np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8)
    return pa.compress(steps.T.tobytes() + numbers.T.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, n: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` keys and their ``width`` numbers that `packed` put into ``data``."""
    data = pa.decompress(data, 8 * n * (width + 1), codec="zstd", asbytes=True)
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8, 8 * n).reshape(8, n).T).view(np.uint64)[:, 0]
    return np.cumsum(steps, dtype=np.uint64), np.frombuffer(data, np.float64, offset=8 * n).reshape(width, n).T


@dataclass
class SortedTable:
    """Keys with a row of numbers each, in sorted arrays cut by the keys' leading bits.

    Of the bits after those, ``KEY_BITS`` tell the keys of a shard apart: among the few
    million there, one in about ten million n-grams is taken for another.
    """

    folder: str
    bits: int
    width: int

    def short(self, keys: np.ndarray) -> np.ndarray:
        """The keys with zeros in place of the bits that are not needed."""
        rest = np.uint64(max(64 - self.bits - KEY_BITS, 0))
        return keys >> rest << rest

    def lookup(self, keys: np.ndarray, unknown: np.ndarray | float = 0) -> np.ndarray:
        """The numbers of each key; one that is not in the table has those of its row in ``unknown``."""
        order = np.argsort(keys)
        wanted = self.short(keys[order])
        found = np.empty((len(keys), self.width))
        found[:] = unknown
        cuts = np.searchsorted(wanted >> np.uint64(64 - self.bits), np.arange((1 << self.bits) + 1, dtype=np.uint64))
        for shard in np.flatnonzero(np.diff(cuts)):
            known, numbers = self.shard(int(shard))
            if len(known):
                part = slice(cuts[shard], cuts[shard + 1])
                at = np.minimum(np.searchsorted(known, wanted[part]), len(known) - 1)
                hit = known[at] == wanted[part]
                found[order[part][hit]] = numbers[at[hit]]
        return found

    def shard(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """A shard's arrays: mapped into memory from a mounted folder, read from other stores."""
        store, path = fs.FileSystem.from_uri(self.folder)
        arrays = []
        for kind, dtype in (("keys", np.uint64), ("numbers", np.float32)):
            name = f"{path}/{number}.{kind}"
            if not store.get_file_info(name).size:
                arrays.append(np.zeros(0, dtype))
            elif isinstance(store, fs.LocalFileSystem):
                arrays.append(np.memmap(name, dtype, "r"))
            else:
                with store.open_input_file(name) as file:
                    arrays.append(np.frombuffer(file.read(), dtype))
        return arrays[0], arrays[1].reshape(-1, self.width)


    def write(self, number: int, keys: np.ndarray, numbers: np.ndarray) -> None:
        """Write a shard under names of its own and then rename it, so a repeated task leaves the same whole files."""
        store, path = fs.FileSystem.from_uri(self.folder)
        store.create_dir(path, recursive=True)
        mark = np.random.default_rng().integers(1 << 62)
        for kind, values in (("keys", keys), ("numbers", numbers.astype(np.float32))):
            with store.open_output_stream(f"{path}/{number}.{kind}.{mark}") as file:
                file.write(values.tobytes())
            store.move(f"{path}/{number}.{kind}.{mark}", f"{path}/{number}.{kind}")


def new_table(spark: SparkSession, bits: int, width: int) -> SortedTable:
    """An empty table in the shared work folder."""
    path = run_dir(spark, "ngrams")
    folder = path if "://" in path or path.startswith("file:") else f"file://{path}"
    folder = folder.replace("file:/", "file:///", 1) if folder.startswith("file:/") and not folder.startswith("file://") else folder
    return SortedTable(folder, bits, width)


@dataclass
class Level:
    """N-grams of one length.

    The table's numbers are: the count ``n`` that the model works with, how often
    the n-gram occurs, and, for what follows it, the sum of ``n`` and the share
    left to shorter n-grams.  The longest n-grams have the first only.
    """

    table: SortedTable
    discounts: np.ndarray
    lone: np.ndarray  # the numbers of an n-gram that occurs once


@dataclass
class KneserNey:
    """The model; ``levels`` from the longest n-grams to single words."""

    order: int
    levels: list[Level]
    tokens: int = 0
    distinct: int = 0
    total: float = 0.0
    left: float = 0.0

    def numbers(self, grams: np.ndarray, learned: np.ndarray | None) -> np.ndarray:
        """The numbers of each row of words; one of a ``learned`` text that is not in the table occurs only there."""
        level = self.levels[self.order - grams.shape[1]]
        return level.table.lookup(keys_of(grams), 0 if learned is None else np.outer(learned, level.lone))

    def scores(self, grams: np.ndarray, learned: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Of each row's last word after the others: log10 probability, and how often the word occurs alone.

        A model that left out lone n-grams needs to know which rows are of texts that it ``learned``.
        """
        p = np.full(len(grams), 1 / (self.distinct + 1))
        known = np.zeros(len(grams))
        for size, level in enumerate(reversed(self.levels), 1):
            numbers = self.numbers(grams[:, -size:], learned)
            n = numbers[:, 0]
            if size == 1:
                known, total, left = numbers[:, min(1, self.order - 1)], self.total, self.left
            else:
                # the words before a token are mostly those that the row above ends with
                other = np.ones(len(grams), bool)
                other[1:] = (grams[1:, -size:-1] != grams[:-1, 1 - size :]).any(axis=1)
                context = np.roll(shorter, 1, axis=0)
                context[other] = self.numbers(grams[other, -size:-1], None if learned is None else learned[other])
                total, left = context[:, 2:].T
            own = np.maximum(n - level.discounts[np.minimum(n, 3).astype(int)], 0)
            p = np.where(total > 0, own / np.maximum(total, 1) + left * p, p)
            shorter = numbers
        return np.log10(p), known

    def shares(self, grams: np.ndarray, learned: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """What each token adds to the n-grams of ``size`` words: their keys, and rows of numbers to be added up.

        The numbers are: places where the n-gram is seen in any text, then the
        four of `Level`, with the sum of discounts in place of the share.  An
        n-gram one word longer that occurs c times adds 1 / c at each place, so it
        counts once in all.
        """
        own, knows = keys_of(grams[:, -size:]), learned.astype(float)
        if size == self.order:
            return [(own, np.stack([np.ones(len(own)), knows]).T)]
        longer = self.numbers(grams[:, -size - 1 :], learned)
        n, c = longer[:, 0], longer[:, min(1, self.order - size - 1)]
        share = knows / np.maximum(c, 1)
        # nothing but a begin mark comes before a text's begin
        before = np.where(grams[:, -size] == BEGIN, knows, share) if size > 1 else share
        taken = self.levels[-1].discounts[np.minimum(n, 3).astype(int)]
        # a token follows the n-gram that ends at the token before it, so its numbers go there
        follows = np.stack([n * share, taken * share])
        first = grams[:, -2] == BEGIN
        inside = np.where(np.roll(first, -1), 0, np.roll(follows, -1, axis=1))
        # texts' first tokens follow begin marks, which are no tokens and so are seen here only
        begun = np.array([[first.sum(), 0, 0, *follows[:, first].sum(axis=1)]])
        return [
            (own, np.stack([np.ones(len(own)), before, knows, *inside]).T),
            (keys_of(np.full((1, size), BEGIN, np.uint64)), begun),
        ]


def discounts(n: list[int]) -> np.ndarray:
    """What is taken off counts of 0, 1, 2, and 3 or more, from how many n-grams have the counts 1 to 4."""
    n = [0, *n]
    if not all(n[1:]):
        return np.array([0, 0.5, 0.75, 0.9])
    y = n[1] / (n[1] + 2 * n[2])
    return np.array([0.0, *[np.clip(i - (i + 1) * y * n[i + 1] / n[i], 0.1, i) for i in (1, 2, 3)]])


def fit(docs: DataFrame, order: int = ORDER, learns: Column | None = None) -> KneserNey:
    """Learn a model of ``order`` words from the texts of ``docs``.

    With ``learns`` it learns only from rows where that holds and is made to score
    the texts of ``docs`` alone: n-grams that occur once in all of them are left out.
    """
    texts = docs.select(F.col("text").cast("string"), (F.lit(True) if learns is None else learns).alias("learned"))
    size_of_all = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(3, int(np.ceil(np.log2(max(size_of_all, 1) / SHARD_TEXT))))
    least = 1 if learns is None else 2
    model = KneserNey(order, [])
    for size in range(order, 0, -1):
        width = 1 if size == order else 4
        table = new_table(docs.sparkSession, bits, width)
        n, distinct, tokens, total = added_up(texts, model, size, table, least)
        d = discounts(n)
        lone = np.array([1, 1, 1, model.levels[-1].discounts[1]] if model.levels else [1], np.float32)  # as in the table
        model.levels.append(Level(table, d, lone))
    taken = n[0] * d[1] + n[1] * d[2] + (distinct - n[0] - n[1]) * d[3]
    model.tokens, model.distinct, model.total, model.left = tokens, distinct, float(total), taken / max(total, 1)
    return model


def added_up(texts: DataFrame, model: KneserNey, size: int, table: SortedTable, least: int) -> tuple[list[int], int, int, int]:
    """Fill ``table`` with the n-grams of ``size`` words that are seen ``least`` times.

    Returns how many n-grams have the counts 1 to 4, how many there are, how often
    they occur, and the sum of their counts.
    """

    def parts_of(gathered: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, numbers = added(gathered)
        shards = (keys >> np.uint64(64 - table.bits)).astype(np.int64)
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(shards)) + 1, [len(shards)]])
        parts = [packed(keys[a:b], numbers[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(shards[cuts[:-1]]), pa.array(np.diff(cuts)), pa.array(parts, pa.binary())], ["shard", "n", "part"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = []
        for batch in batches:
            for piece in pieces(batch, "text", PIECE_TEXT):
                grams, _, learned = grams_in(piece, model.order)
                gathered.append(added([(table.short(keys), numbers) for keys, numbers in model.shares(grams, learned, size)]))
                if sum(len(keys) for keys, _ in gathered) >= GATHERED:
                    yield parts_of(gathered)
                    gathered = []
        if gathered:
            yield parts_of(gathered)

    def merge(rows: pa.Table) -> pa.Table:
        keys, numbers = added([unpacked(part.as_py(), n.as_py(), table.width + 1) for n, part in zip(rows["n"], rows["part"], strict=True)])
        seen, numbers = numbers[:, 0], numbers[:, 1:]
        numbers[:, :3] = np.round(numbers[:, :3])
        if table.width > 1:
            numbers[:, 3] /= np.maximum(numbers[:, 2], 1)
        keep = (seen >= least) & numbers.any(axis=1)
        table.write(rows["shard"][0].as_py(), keys[keep], numbers[keep])
        n, c = numbers[:, 0], numbers[:, min(1, table.width - 1)]
        found = [*[np.sum(n == i) for i in range(1, 5)], np.sum(n > 0), c.sum(), n.sum()]
        return pa.table({f"s{i}": [int(x)] for i, x in enumerate(found)})

    sums = [f"s{i}" for i in range(7)]
    parts = texts.mapInArrow(gather, "shard long, n long, part binary").groupBy("shard")
    found = parts.applyInArrow(merge, ", ".join(f"{s} long" for s in sums)).agg(*[F.sum(s) for s in sums]).first()
    found = [x or 0 for x in found]
    return found[:4], *found[4:]


def perplexity_scores(docs: DataFrame, folds: int = 7, held_out: int = 2, order: int = ORDER) -> DataFrame:
    """Score every text of ``docs`` (``doc_id``, ``text``) with a model of those outside fold ``held_out``.

    Tokens are the words between white space, A to Z as a to z, and one end per
    text.  Returns a row per row: ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens that the training texts have), ``train_tokens``,
    ``base_score`` (log10 probability by single words with one added to each
    count), ``score`` (by the model) and ``perplexity``.

    Null, empty and blank texts are one end token.  Repeated rows count each
    time.  Without training texts all words are equally likely.
    """
    learns = fold(F.col("doc_id"), folds) != held_out
    model = fit(docs, order, learns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", PIECE_TEXT):
                grams, bounds, learned = grams_in(piece, order)
                score, known = model.scores(grams, learned)
                base = np.log10((known + 1) / (model.tokens + model.distinct + 1))
                sums = [np.add.reduceat(x, bounds[:-1]) for x in (score, base, known > 0)]
                n = np.diff(bounds)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(n), pa.array(sums[2].astype(np.int64)), pa.array(sums[1]), pa.array(sums[0]),
                     pa.array(10 ** (-sums[0] / n))],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score", "perplexity"])

    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), learns.alias("learned")).mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, base_score double, score double, perplexity double")
    return scored.select("doc_id", (~learns).alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score", "perplexity")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return perplexity_scores(spark.read.parquet(f"{tables_dir}/documents.parquet"))
