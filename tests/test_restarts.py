"""Jobs that are stopped, started again, or fed out of order."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_matches_sql
from streamkit.plans import colours, lines, purchases, stocks, visits
from streamkit.plans.common import read_table
from streamkit.sinks.latest import LatestTable
from streamkit.sources.replay import BatchReplay
from streamkit.streaming.run import Trigger, run_foreach_batch, run_to_end, start_append


@pytest.fixture
def jobs_dir(spark, tmp_path):
    spark.conf.set("spark.streamkit.jobs.dir", str(tmp_path / "jobs"))
    yield str(tmp_path / "jobs")
    spark.conf.unset("spark.streamkit.jobs.dir")


def test_a_job_continues_from_its_folder(spark, tmp_path, jobs_dir):
    table = f"{tmp_path}/socket_lines.parquet"
    rows = [(1, dt.datetime(2024, 3, 1), "one"), (2, dt.datetime(2024, 3, 1), "two two")]
    schema = "line_id long, arrived_at timestamp, value string"
    spark.createDataFrame(rows, schema).write.parquet(table)
    assert lines.upper_to_topic(spark, str(tmp_path)).count() == 2
    spark.createDataFrame([(3, dt.datetime(2024, 3, 2), "two")], schema).write.mode("append").parquet(table)
    for _ in range(2):  # the first run adds the new line, the second nothing
        assert sorted(r["value"] for r in lines.upper_to_topic(spark, str(tmp_path)).collect()) == ["ONE", "TWO", "TWO TWO"]


class _Half:
    """The messages for the first topic, then a failure."""

    def __init__(self, targets, batch):
        self.targets, self.batch = targets, batch

    def items(self):
        yield next(iter(self.targets(self.batch).items()))
        raise RuntimeError("stopped between two topics")


def test_price_files_are_loaded_once(spark, tmp_path):
    folder, root = tmp_path / "in", str(tmp_path / "tables")
    folder.mkdir()
    (folder / "a.csv").write_text("X,Mar 7 2004,1.5\nX,Mar 8 2004,n/a\n\nX,Mar 9 2004, 2 ,more\n")
    first = stocks.load_price_files(spark, str(folder), root).collect()
    (folder / "b.csv").write_text("company,date,value\n")
    for _ in range(2):
        ledger = {r["file_name"]: tuple(r)[1:] for r in stocks.load_price_files(spark, str(folder), root).collect()}
        assert ledger == {"a.csv": (2, 1, dt.date(2004, 3, 7), dt.date(2004, 3, 9)), "b.csv": (0, 1, None, None)}
        assert spark.read.parquet(f"{root}/prices").count() == 2
        assert sorted(r["line"] for r in spark.read.parquet(f"{root}/rejected").collect()) == ["X,Mar 8 2004,n/a", "company,date,value"]
    assert len(first) == 1


@pytest.mark.parametrize("slices", [1, 5])
def test_ledger_and_repeats_together_are_the_input(spark, odd, tmp_path, slices):
    rows = purchases._rows_with_batch_order(spark, odd)
    root = str(tmp_path)

    def start(stream):
        handler = purchases.ledger_handler(root)
        return stream.writeStream.foreachBatch(handler).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()

    BatchReplay(rows, root, "_batch", slices=slices).run(start)
    kept, repeats = (spark.read.parquet(f"{root}/{name}").select(purchases.LEDGER_COLUMNS) for name in ("ledger", "repeats"))
    assert_matches_sql(kept, odd, purchases.LEDGER_SQL)
    assert Counter(map(tuple, kept.collect() + repeats.collect())) == Counter(map(tuple, rows.select(purchases.LEDGER_COLUMNS).collect()))
    assert repeats.count() > 0


def test_ledger_reads_each_batch_once(spark, tmp_path):
    day = [dt.datetime(2024, 3, d) for d in range(1, 5)]
    # made-up purchases: (id, time, item, quantity, arrived_at), some without an id and one with an empty one
    batches = [
        [("a", day[0], "pen", 2, day[1]), ("a", day[0], "pen", 2, day[1]), ("a", None, "pen", 1, day[1]), ("", day[1], None, 3, day[1]),
         (None, day[0], "cup", 1, day[0]), (None, day[0], "cup", 1, day[0]), (None, None, None, None, day[1])],
        [("a", day[0], "pen", 2, day[2]), ("", day[0], "pen", 1, day[2]), ("b", None, None, None, day[3]), ("b", day[3], "cup", 1, day[2]), (None, day[0], "cup", 1, day[2])],
    ]
    kept = [[batches[0][i] for i in (0, 3, 4, 5, 6)], [batches[1][i] for i in (3, 4)]]
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    handle = purchases.ledger_handler(str(tmp_path))
    for number, rows in enumerate(batches):
        handle(spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), purchases.LANDED_PURCHASE_SCHEMA), number)
        ledger, repeats = (spark.read.parquet(f"{tmp_path}/{name}/batch={number}").collect() for name in ("ledger", "repeats"))
        assert Counter(map(tuple, ledger)) == Counter(kept[number])
        assert Counter(map(tuple, repeats)) == Counter(rows) - Counter(kept[number])
    assert read.value == sum(map(len, batches))


def test_update_mode_writes_only_changed_counts(spark, tmp_path):
    at = 1_710_460_800_000
    rows = [(0, f"{at},teal"), (0, f"{at},rust"), (1, f"{at + 1},teal"), (2, f"{at + 9000},rust")]
    root = str(tmp_path)
    table = LatestTable(spark, f"{root}/t", ["start", "end", "color"], spark.createDataFrame([], "start timestamp, end timestamp, color string, count long").schema)
    replay = BatchReplay(spark.createDataFrame(rows, "batch_no long, line string"), root, "batch_no", batches_per_slice=1)
    replay.run(lambda stream: colours.start_window_counts_update(stream, table, f"{root}/checkpoint"))
    changes = [(r["batch"], r["color"], r["count"]) for r in table.changes().collect()]
    assert sorted(changes) == [(0, "rust", 1), (0, "teal", 1), (1, "teal", 2), (2, "rust", 1)]
    before = sorted(map(str, table.read().collect()))
    table.compact(1)
    assert sorted(map(str, table.read().collect())) == before and len(before) == 3


def test_late_event_joins_two_visits(spark, tmp_path, jobs_dir):
    def at(minute):
        return dt.datetime(2024, 3, 1, 23, 0) + dt.timedelta(minutes=minute)

    def visits_after(events):
        spark.createDataFrame(events, "user_id long, ts timestamp, event_type string").coalesce(1).write.mode("append").parquet(f"{tmp_path}/events.parquet")
        return {tuple(r) for r in visits.activity_sessions(spark, str(tmp_path)).select("user_id", "session_start", "session_end", "events", "purchases").collect()}

    other = (2, at(5), at(5), 1, 0)
    first = visits_after([(1, at(0), "click"), (1, at(60), "purchase"), (2, at(5), None), (None, at(5), "view"), (2, None, "view")])
    assert first == {(1, at(0), at(0), 1, 0), (1, at(60), at(60), 1, 1), other}
    assert visits_after([(1, at(30), "view")]) == {(1, at(0), at(60), 3, 1), other}


def test_replay_goes_on_in_another_process(spark, tmp_path):
    table = spark.createDataFrame([(i, str(i)) for i in range(6)], "batch_id long, value string")
    root = str(tmp_path)

    def start(stream):
        return start_append(stream, f"{root}/out", f"{root}/checkpoint")

    assert BatchReplay(table, root, batches_per_slice=2).run(start, slices=1) == 1
    again = BatchReplay(table, root, batches_per_slice=2)
    again.publish_next()  # stopped before the slice was processed
    assert BatchReplay(table, root, batches_per_slice=2).run(start) == 1
    assert sorted(r["batch_id"] for r in spark.read.parquet(f"{root}/out").collect()) == list(range(6))


def test_continuous_run_ends(spark, tmp_path):
    rows = spark.readStream.format("rate").option("numPartitions", 1).load()
    trigger = Trigger("continuous", "1 second")
    query = trigger.apply(rows.writeStream.format("noop").option("checkpointLocation", f"{tmp_path}/c")).start()
    run_to_end(query, trigger, timeout=5)
    assert not query.isActive


def test_failed_batch_raises(spark, sf0001, tmp_path):
    def fail(batch, batch_id):
        raise RuntimeError("no store")

    stream = spark.readStream.schema(read_table(spark, sf0001, "bands").schema).option("pathGlobFilter", "bands.parquet").parquet(sf0001)
    with pytest.raises(Exception, match="no store"):
        run_foreach_batch(stream.select(F.col("id")), fail, f"{tmp_path}/c")
