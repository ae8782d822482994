"""Stream runs over several batches: scopes, batch independence, restarts and sinks."""

import datetime as dt
import json
import os
import uuid

from pyspark.sql import functions as F

from sqlcheck import assert_matches_sql
from streamkit.plans import lines, people, purchases
from streamkit.plans.common import read_table
from streamkit.sinks.batches import batch_folders_handler
from streamkit.sinks.rows import KeyedChunkWriter
from streamkit.sources.replay import BatchReplay, arrival_batches, attach_batch_ids
from streamkit.streaming.run import read_latest_snapshot, start_complete

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _letters(spark):
    return spark.createDataFrame([(0, "a"), (1, "a"), (1, "b")], "batch_id long, value string")


def test_cumulative_and_per_batch_scopes(spark, tmp_path):
    root = str(tmp_path / "scope")
    replay = BatchReplay(_letters(spark), root, batches_per_slice=1)
    running = f"{root}/running"
    replay.run(lambda s: start_complete(s.groupBy("value").count(), running, f"{root}/c1"))
    assert {(r["value"], r["count"]) for r in read_latest_snapshot(spark, running).collect()} == {("a", 2), ("b", 1)}

    per_batch = f"{root}/per_batch"
    handler = batch_folders_handler(per_batch, lambda rows: rows.groupBy("batch_id", "value").count(), batch_col="batch_id")
    again = BatchReplay(_letters(spark), f"{root}/again", batches_per_slice=1)
    again.run(lambda s: s.writeStream.foreachBatch(handler).option("checkpointLocation", f"{root}/c2").trigger(availableNow=True).start())
    got = {(r["batch_id"], r["value"], r["count"]) for r in spark.read.parquet(per_batch).collect()}
    assert got == {(0, "a", 1), (1, "a", 1), (1, "b", 1)}


def test_flagship_result_does_not_depend_on_batching(spark, sf0001, tmp_path):
    table = read_table(spark, sf0001, "purchases")
    numbered = attach_batch_ids(table, arrival_batches(table, "arrived_at"), "arrived_at").drop("batch_start")
    root = str(tmp_path / "flagship")
    replay = BatchReplay(numbered, root, batches_per_slice=200)
    assert len(replay.slices) >= 3
    out, checkpoint = f"{root}/out", f"{root}/checkpoint"
    finish = purchases._sliding_items
    replay.run(lambda s: start_complete(purchases.sliding_item_totals(s), out, checkpoint, finish=finish))
    assert_matches_sql(read_latest_snapshot(spark, out), sf0001, purchases.SLIDING_ITEM_TOTALS_SQL)


def test_flagship_is_ordered(spark, sf0001):
    rows = purchases.sliding_item_ranking(spark, sf0001).collect()
    keys = [(r["start"], -(r["totalQuantity"] if r["totalQuantity"] is not None else -(2**62))) for r in rows]
    assert keys == sorted(keys)


def test_replay_delivers_batches_in_order(spark, sf0001):
    replayed = purchases.table_replay(spark, sf0001, batches_per_slice=50)
    hours = replayed.groupBy("batch_id").agg(F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last"))
    ordered = [(r["first"], r["last"]) for r in hours.orderBy("batch_id").collect()]
    assert all(a[1] < b[0] for a, b in zip(ordered, ordered[1:]))


def test_restart_at_any_point_gives_the_uninterrupted_result(spark, sf0001):
    for stop_after in (1, 3):
        resumed = purchases.restart_resume(spark, sf0001, stop_after_slices=stop_after, batches_per_slice=100)
        assert_matches_sql(resumed, sf0001, purchases.DAILY_TOTALS_SQL)


def test_row_writer_lifecycle(tmp_path):
    root = str(tmp_path / "rows")
    writer = KeyedChunkWriter(root, ["Name", "Horsepower"])
    assert writer.open(0, 0)
    writer.process({"Name": "it's", "Horsepower": None})
    writer.close(None)
    assert not writer.open(0, 0)  # a retried chunk is declined
    assert writer.open(1, 0)
    writer.process({"Name": "lost", "Horsepower": 1})
    writer.close(RuntimeError("task failed"))
    files = sorted(os.listdir(os.path.join(root, "epoch=0")))
    assert files == ["part-00000.json"]
    with open(os.path.join(root, "epoch=0", "part-00000.json"), encoding="utf-8") as f:
        assert json.loads(f.readline()) == {"Name": "it's", "Horsepower": None}


def test_json_messages_leave_out_null_fields(spark):
    df = spark.createDataFrame([("a", None, "USA"), (None, None, None)], "Name string, Horsepower long, Origin string")
    got = [r[0] for r in df.select(F.to_json(F.struct("Name", "Horsepower", "Origin"))).collect()]
    assert got == ['{"Name":"a","Origin":"USA"}', "{}"]


def test_every_trigger_passes_all_rows_through(spark, sf0001):
    from streamkit.streaming.run import Trigger

    expected = purchases.trigger_passthrough(spark, sf0001).count()
    for trigger in (Trigger("default"), Trigger("interval", "2 seconds")):
        assert purchases.trigger_passthrough(spark, sf0001, trigger=trigger).count() == expected
    assert expected == read_table(spark, sf0001, "purchases").count()


def test_ingest_restarts_without_loss_or_duplicates(spark, sf0001, tmp_path):
    table = read_table(spark, sf0001, "purchases")
    numbered = attach_batch_ids(table, arrival_batches(table, "arrived_at"), "arrived_at").drop("batch_start")
    root = str(tmp_path / "ingest")
    replay = BatchReplay(numbered, f"{root}/replay", batches_per_slice=150)
    out, checkpoint = f"{root}/out", f"{root}/checkpoint"

    def start(stream):
        return purchases.start_ingest(stream.drop("batch_id"), out, checkpoint)

    assert replay.run(start, slices=1) == 1
    replay.run(start)  # restarted on the same progress location
    query = start(replay.stream())  # once more with nothing new
    query.awaitTermination()
    stored = spark.read.parquet(out)
    assert stored.count() == table.count()
    assert stored.where(stored.time.isNull() != stored.event_date.isNull()).count() == 0


def test_retried_micro_batch_replaces_only_its_own_part(spark, tmp_path):
    out = str(tmp_path / "folders")
    handle = batch_folders_handler(out, lambda rows: rows, batch_col="batch_id", fmt="json")
    first = spark.createDataFrame([(0, "a"), (1, "b")], "batch_id long, word string")
    handle(first, 0)
    retry = spark.createDataFrame([(1, "c")], "batch_id long, word string")
    handle(retry, 1)
    handle(retry, 1)
    got = sorted((r["batch_id"], r["word"]) for r in spark.read.json(out).collect())
    assert got == [(0, "a"), (1, "b"), (1, "c")]


def test_per_batch_results_do_not_depend_on_micro_batches(spark, sf0001, tmp_path):
    # every arrival hour is spread over three files, which are read one per micro-batch
    for name in ("purchases", "people_lines", "socket_lines"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    folder = str(tmp_path)
    assert_matches_sql(purchases.batch_row_counts(spark, folder, 1), sf0001, purchases.BATCH_ROW_COUNTS_SQL)
    assert_matches_sql(purchases.batch_item_totals(spark, folder, 1), sf0001, purchases.BATCH_ITEM_TOTALS_SQL)
    assert_matches_sql(people.batch_counts(spark, folder, 1), sf0001, people.BATCH_COUNTS_SQL)
    assert_matches_sql(people.batch_name_reduce(spark, folder, max_files_per_trigger=1), sf0001, people.BATCH_NAME_REDUCE_SQL)
    assert_matches_sql(people.json_batches(spark, folder, 1), sf0001, people.JSON_BATCHES_SQL)
    assert_matches_sql(lines.word_batches_to_text(spark, folder, 1), sf0001, lines.WORD_BATCHES_SQL)


def test_rows_of_hours_unknown_to_the_numbering_are_kept(spark):
    def at(*hours):
        return spark.createDataFrame([(dt.datetime(2024, 3, 1, h, 5),) for h in hours], "arrived_at timestamp")

    numbered = attach_batch_ids(at(1, 2, 4, 6, 7), arrival_batches(at(2, 4), "arrived_at"), "arrived_at")
    assert [r["batch_id"] for r in numbered.orderBy("arrived_at").collect()] == [-3, 0, 1, 3, 4]


def test_jobs_over_an_empty_feed_return_empty_results(spark, tmp_path):
    folder = str(tmp_path / "empty")
    os.makedirs(folder)
    empty = spark.createDataFrame([], "line_id long, arrived_at timestamp, value string")
    empty.write.parquet(f"{folder}/socket_lines.parquet")
    assert lines.word_count_running(spark, folder).count() == 0
    assert lines.short_lines(spark, folder).count() == 0
