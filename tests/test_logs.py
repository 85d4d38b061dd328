"""What the run logs hold: running steps, rejected customers and fired checks; and the customer history."""

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.staging import stage_replace_by_key
from starmart.plans.analytics import _rank_with_gaps
from starmart.plans.loads import check_staging, validate_customers
from starmart.plans.warehouse import RunLog, Warehouse


@pytest.fixture
def wh(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh")


def test_step_is_running_until_it_ends(wh):
    log = RunLog(wh, 1)
    with log.step("copy", "somewhere") as step:
        assert [(r.procedure_name, r.status, r.end_time) for r in wh.execution_log().collect()] == [("copy", "RUNNING", None)]
        step.rows_inserted = 3
    log.flush()
    assert [(r.status, r.rows_inserted) for r in wh.execution_log().collect()] == [("SUCCESS", 3)]


def test_long_error_is_stored_whole(wh):
    with pytest.raises(ValueError):
        with RunLog(wh, 1).step("copy"):
            raise ValueError("x" * 10_000)
    assert wh.execution_log().first().error_message == wh.error_log().first().error_message == "ValueError: " + "x" * 10_000


def test_rejected_customers_are_logged(spark, sf0001, wh):
    rejected = {r.customer_id: r.validation_message
                for r in validate_customers(jobs.sources(spark, sf0001), wh).filter("not is_valid").collect()}
    messages = {r.error_message for r in wh.error_log().collect()}
    assert messages == {f"DQ validation failed for CustomerID [{k or ''}]: {v}" for k, v in rejected.items()}
    assert wh.execution_log().first().status == ("WARNING" if rejected else "SUCCESS")


def test_each_fired_check_is_logged_once(spark, sf0001, wh):
    verdict = check_staging(jobs.sources(spark, sf0001), wh)
    fired = [name for name, n in verdict["findings"].items() if n]
    assert sorted(r.affected_object for r in wh.error_log().collect()) == sorted(fired)
    assert len(fired) == verdict["error_count"] + verdict["warning_count"] > 0


def test_customer_history_follows_the_later_rows(spark, sf0001):
    rows = jobs.customer_version_history(spark, sf0001).cache()
    first, second = datetime(2026, 7, 1), datetime(2027, 1, 1)
    assert rows.filter("is_current").groupBy("customer_id").count().filter("count != 1").isEmpty()
    closed = {r.customer_id for r in rows.filter("not is_current").collect()}
    opened = {r.customer_id for r in rows.filter(F.col("valid_from") == second).collect()}
    assert closed and closed <= opened
    assert {(r.valid_from, r.valid_to) for r in rows.filter("not is_current").collect()} == {(first, second)}


def test_replaced_orders_lose_their_old_rows(spark):
    current = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, "d")], "order_id int, line string")
    delta = spark.createDataFrame([(1, "e")], "order_id int, line string")
    changed = spark.createDataFrame([(1,), (3,)], "order_id int")
    left = stage_replace_by_key(current, delta, changed, "order_id")
    assert sorted(map(tuple, left.collect())) == [(1, "e"), (2, "c")]


def test_equal_values_share_a_rank_and_null_is_last(spark):
    df = spark.createDataFrame([("a", 5), ("b", 7), ("c", 5), ("d", None), ("e", 1)], "name string, n int")
    assert {r.name: r.place for r in _rank_with_gaps(df, "n", "place").collect()} == {"b": 1, "a": 2, "c": 2, "e": 4, "d": 5}
