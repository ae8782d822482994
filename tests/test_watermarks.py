"""Late data: three out-of-order sequences, evaluated over a table and run live.

Times are seconds after a base instant; windows and the delay are 2 seconds.
Each inner list is one micro-batch.  The expected windows follow the rule
that a row is dropped when its window ended at or before the watermark of
its batch (the largest earlier event time minus the delay).
"""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from streamkit.operators import watermarks
from streamkit.plans.colours import parse_colours, start_watermark_counts
from streamkit.sources.replay import BatchReplay
from streamkit.streaming.run import run_foreach_batch
from streamkit.streaming.watermarks import late_rows_handler, split_late_rows, start_watermarked, watermarked_window_aggregate

BASE_MS = 1_710_460_800_000  # 2024-03-15 00:00:00 UTC, a multiple of 2 seconds

# In each: an old row in an open window, a row in a closed one, and a window still open at the end.
SEQUENCES = {
    "A": [[(3, "amber")], [(12, "teal")], [(11, "amber")], [(9, "teal")], [(16, "olive")], [(13, "rust")],
          [(26, "amber")], [(25, "rust")]],
    "B": [[(21, "teal"), (20, "olive"), (17, "rust")], [(19, "amber"), (16, "teal"), (18, "olive"), (22, "rust")],
          [(20, "amber"), (28, "teal")]],
    "C": [[(4, "rust"), (6, "amber")], [(15, "teal")], [(5, "amber"), (14, "rust")], [(40, "olive"), (12, "teal")],
          [(37, "rust"), (39, "amber")]],
}
EMITTED = {
    "A": {(2, "amber"), (12, "teal"), (10, "amber"), (16, "olive")},
    "B": {(16, "rust"), (18, "amber"), (18, "olive"), (20, "teal"), (20, "olive"), (20, "amber"), (22, "rust")},
    "C": {(4, "rust"), (6, "amber"), (14, "teal"), (14, "rust"), (12, "teal")},
}
DROPPED = {
    "A": [(9, "teal"), (13, "rust")],
    "B": [(16, "teal")],
    "C": [(5, "amber"), (37, "rust")],
}


def _events(spark, name):
    rows, n = [], 0
    for batch, events in enumerate(SEQUENCES[name]):
        for second, color in events:
            n += 1
            rows.append((n, batch, f"{BASE_MS + second * 1000},{color}"))
    return spark.createDataFrame(rows, "event_no long, batch_no long, line string")


def _second(ts):
    return int((ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000 - BASE_MS) // 1000)


@pytest.mark.parametrize("name", sorted(SEQUENCES))
def test_table_evaluation_matches_hand_worked_outcome(spark, name):
    events = parse_colours(_events(spark, name), keep=("event_no", "batch_no"))
    late = watermarks.classify_late_rows(events, "batch_no", "created", 2, 2).where("late").collect()
    assert sorted((_second(r["created"]), r["color"]) for r in late) == DROPPED[name]
    audit = watermarks.watermark_audit(events, "batch_no", "created", 2, 2)
    assert audit.agg(F.sum("late_rows")).head()[0] == len(DROPPED[name])


@pytest.mark.parametrize("name", ["A", "C"])
def test_live_stream_emits_the_same_windows(spark, tmp_path, name):
    table = _events(spark, name).withColumnRenamed("batch_no", "batch_id")
    root = str(tmp_path / uuid.uuid4().hex)
    replay = BatchReplay(table, root, batches_per_slice=1)
    out, checkpoint = f"{root}/out", f"{root}/checkpoint"

    def start(stream):
        events = parse_colours(stream)
        counts = watermarked_window_aggregate(events, "created", 2, 2, ["color"], [F.count(F.lit(1)).alias("n")])
        return start_watermarked(counts, out, checkpoint)

    assert replay.run(start) == len(SEQUENCES[name])
    emitted = spark.read.parquet(out).collect()
    assert {(_second(r["start"]), r["color"]) for r in emitted} == EMITTED[name]

    quarantine_root = f"{root}/quarantine"
    replay_again = BatchReplay(table, f"{root}/again", batches_per_slice=1)
    handler = late_rows_handler(quarantine_root, "created", 2, 2)
    replay_again.run(lambda stream: _start_quarantine(parse_colours(stream), handler, f"{root}/qcheckpoint"))
    late = spark.read.parquet(f"{quarantine_root}/late").collect()
    assert sorted((_second(r["created"]), r["color"]) for r in late) == DROPPED[name]


@pytest.mark.parametrize("slices", [1, 3])
@pytest.mark.parametrize("name", sorted(SEQUENCES))
def test_backfill_in_few_slices_emits_the_same_windows(spark, tmp_path, name, slices):
    root = str(tmp_path / uuid.uuid4().hex)
    events = parse_colours(_events(spark, name), keep=("event_no", "batch_no"))
    late, timely = split_late_rows(events, "batch_no", "created", 2, 2, root)
    assert sorted((_second(r["created"]), r["color"]) for r in late.collect()) == DROPPED[name]
    BatchReplay(timely, root, "batch_no", slices=slices).run(lambda stream: start_watermark_counts(stream, f"{root}/out", f"{root}/checkpoint"))
    emitted = spark.read.parquet(f"{root}/out").collect()
    assert {(_second(r["start"]), r["color"]) for r in emitted} == EMITTED[name]
    assert len(emitted) == len(EMITTED[name]) and all(r["count"] == 1 for r in emitted)


def _start_quarantine(events, handler, checkpoint):
    return events.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
