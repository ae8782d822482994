"""Row-by-row delivery through a per-partition writer.

``writeStream.foreach(writer)`` calls, on the executors, ``open(partition_id,
epoch_id)`` once per partition and micro-batch, then ``process(row)`` per row
if ``open`` returned true, then ``close(error)`` - also after a failure.  A
writer declines a chunk it has already stored, which makes retries of a
micro-batch safe.

:class:`KeyedChunkWriter` is such a writer for a last-write-wins keyed store
kept as chunk files in a shared folder; :func:`read_keyed_chunks` resolves the
store to one row per key.  Writers for other stores (a database client, a
wide-column store) implement the same three methods.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from streamkit.sinks.jdbc import latest_per_key


class KeyedChunkWriter:
    """Writes each (partition, epoch) chunk of rows to its own JSON-lines file.

    Values are written as values - a name with quotes or apostrophes is stored
    unchanged - and a chunk only becomes visible when ``close`` commits it.
    ``root`` is a folder on a store that every executor reaches, such as a
    shared mount, HDFS or an object store; give timestamps as numbers.
    """

    def __init__(self, root: str, columns: Sequence[str]) -> None:
        self.root = f"file://{root.removeprefix('file:')}" if root.startswith("file:/") and "://" not in root else root
        self.columns = list(columns)
        self._file = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self._store, root = fs.FileSystem.from_uri(self.root)
        folder = f"{root}/epoch={epoch_id}"
        self._final = f"{folder}/part-{partition_id:05d}.json"
        if self._store.get_file_info(self._final).type == fs.FileType.File:
            return False  # stored by an earlier attempt of this micro-batch
        self._store.create_dir(folder, recursive=True)
        self._tmp = f"{folder}/.part-{partition_id:05d}.json.{uuid.uuid4().hex}.tmp"
        self._file = self._store.open_output_stream(self._tmp)
        return True

    def process(self, row) -> None:
        record = {c: row[c] for c in self.columns}
        self._file.write((json.dumps(record, ensure_ascii=False) + "\n").encode())

    def close(self, error) -> None:
        if self._file is None:
            return
        self._file.close()
        self._file = None
        if error is None:
            self._store.move(self._tmp, self._final)
        else:
            self._store.delete_file(self._tmp)


def read_keyed_chunks(
    spark: SparkSession, root: str, schema: StructType, key: str, order: Sequence[str]
) -> DataFrame:
    """The store's contents: the newest stored row per key, by ``order``."""
    rows = spark.read.schema(schema).json(f"{root}/epoch=*/part-*.json")
    return latest_per_key(rows, key, order)
