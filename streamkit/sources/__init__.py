"""Sources: files, landed tables, ranges and message topics as (streaming) DataFrames."""

from streamkit.sources.files import (
    csv_stream,
    json_read_inferred,
    json_stream,
    new_files_only,
    parquet_stream,
    read_parquet,
    text_stream,
)
from streamkit.sources.ranges import doubled_range
from streamkit.sources.replay import arrival_batches, attach_batch_ids, BatchReplay

__all__ = [
    "BatchReplay",
    "arrival_batches",
    "attach_batch_ids",
    "csv_stream",
    "doubled_range",
    "json_read_inferred",
    "json_stream",
    "new_files_only",
    "parquet_stream",
    "read_parquet",
    "text_stream",
]
