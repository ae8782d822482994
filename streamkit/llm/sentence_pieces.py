"""SentencePiece ids of whole texts, each distinct word segmented once.

In a vocabulary whose pieces hold the white-space marker only at their start,
no merge crosses from one marked word into the next.  A text's ids are then the
ids of its marked words in order.  Each worker keeps a table of the distinct
marked words it has met, has the library segment the new ones, and joins their
ids back by position.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.llm.common import pieces

MARK = "▁"
MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*")
TABLE_WORDS = 700_000  # the table is emptied when it holds more
TOGETHER = 256  # new words the library segments in one text


@functools.cache
def tokenizer(model: str) -> sentencepiece.SentencePieceProcessor:
    """The model, loaded once per worker; pieces that cross a marker are refused."""
    processor = sentencepiece.SentencePieceProcessor(model_file=model)
    if any(MARK in processor.id_to_piece(i).lstrip(MARK) for i in range(processor.get_piece_size())):
        raise ValueError("the vocabulary has pieces that go on after a white-space marker")
    return processor


def marked_words(text: str) -> list[str]:
    """The marked words of a text, each without its first marker; the library puts one before every text."""
    if "  " not in text and text[0] != " " and MARK not in text:
        return text.split(" ")
    return [word[1:] for word in MARKED_WORD.findall(MARK + text.replace(" ", MARK))]


class WordTable:
    """Ids of marked words, segmented when first met: word ``i`` has ``ids[starts[i]:starts[i + 1]]``."""

    def __init__(self, processor: sentencepiece.SentencePieceProcessor):
        self.processor = processor
        self.begins = np.array([processor.id_to_piece(i).startswith(MARK) for i in range(processor.get_piece_size())])
        self.clear()

    def clear(self) -> None:
        self.places = {"": 0}
        self.ids = np.array([self.processor.piece_to_id(MARK)], np.int32)
        self.starts = np.array([0, 1])

    def add(self, words: list[str]) -> None:
        single = [w for w in words if not w.startswith((MARK, " "))]
        other = [w for w in words if w.startswith((MARK, " "))]
        # words with one marker are segmented together; each begins at its one piece with a marker
        texts = [" ".join(single[i : i + TOGETHER]) for i in range(0, len(single), TOGETHER)]
        ids = np.fromiter(chain.from_iterable(self.processor.encode(texts, num_threads=1)), np.int32)
        found = self.processor.encode(other, num_threads=1)
        sizes = np.concatenate([np.diff(np.append(np.flatnonzero(self.begins[ids]), len(ids))), np.array([*map(len, found)], np.int64)])
        self.places.update(zip(chain(single, other), range(len(self.places), len(self.places) + len(words)), strict=True))
        self.ids = np.concatenate([self.ids, ids, np.fromiter(chain.from_iterable(found), np.int32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin (one more entry for the end)."""
        if len(self.places) > TABLE_WORDS:
            self.clear()
        words = [marked_words(text) if text else [] for text in texts]
        new = set(chain.from_iterable(words)).difference(self.places)
        if new:
            self.add(list(new))
        at = np.fromiter(map(self.places.__getitem__, chain.from_iterable(words)), np.int64)
        sizes = self.starts[at + 1] - self.starts[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        flat = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[at] - ends[:-1], sizes)]
        return flat, ends[np.cumsum([0, *map(len, words)])]


@functools.cache
def word_table(model: str) -> WordTable:
    """The worker's table, which its tasks share."""
    return WordTable(tokenizer(model))


def encoded(docs: DataFrame, model: str) -> DataFrame:
    """Encode and decode every text of ``docs`` (``doc_id``, ``text``) with the SentencePiece ``model`` file.

    Returns a row per row: ``doc_id``, ``ids`` (as the library encodes the
    whole text, without begin and end ids) and ``decoded`` (what it decodes
    them to).  A null or empty text has no ids and decodes to the empty text.
    Other columns are ignored.  Workers read ``model`` from their own disk.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = tokenizer(model)
        table = word_table(model)
        for batch in batches:
            for piece in pieces(batch, "text"):
                ids, bounds = table.encode(piece.column("text").to_pylist())
                decoded = [processor.decode(ids[a:b].tolist()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.ListArray.from_arrays(bounds.astype(np.int32), ids), pa.array(decoded, pa.string())],
                    ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def default_model() -> str:
    """The BPE model with 32,000 pieces in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded texts of all documents."""
    done = encoded(spark.read.parquet(f"{tables_dir}/documents.parquet"), default_model())
    return done.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
