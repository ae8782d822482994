"""Physical plans: columns pruned at the scan, filters pushed down, no Python in the row path."""

import contextlib
import io

from streamkit.operators.watermarks import classify_late_rows
from streamkit.plans import cars, lines, people, purchases


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


PYTHON_EVALUATION = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def test_car_names_read_only_the_json_column(spark, sf0001):
    plan = _plan(cars.names(spark, sf0001))
    assert "ReadSchema: struct<json:string>" in plan
    assert not any(p in plan for p in PYTHON_EVALUATION)


def test_parsers_stay_in_the_jvm(spark, sf0001):
    for df in (people.parse(spark, sf0001), cars.weights_kg(spark, sf0001), people.ages(spark, sf0001)):
        plan = _plan(df)
        assert not any(p in plan for p in PYTHON_EVALUATION)
        assert "WholeStageCodegen" in plan or "codegen id" in plan


def test_late_rows_push_the_time_filter_to_the_scan(spark, sf0001):
    rows = purchases._rows_with_batch_order(spark, sf0001)
    plan = _plan(classify_late_rows(rows, "_batch", "time", 86_400, 7_200).where("late"))
    assert "PushedFilters: [IsNotNull(time)]" in plan
    assert "BroadcastHashJoin" in plan


def test_word_counts_aggregate_before_the_shuffle(spark, sf0001):
    counts = lines.words(spark.read.parquet(f"{sf0001}/socket_lines.parquet")).groupBy("word").count()
    plan = _plan(counts)
    assert plan.count("HashAggregate") >= 2
    assert "ReadSchema: struct<value:string>" in plan
