"""Physical plans: pushed filters, partition pruning and no Python evaluation."""

import contextlib
import io
import re

import pytest

from starmart import jobs
from starmart.operators.changes import version_window
from starmart.operators.staging import distinct_lines, distinct_sorted_lines, stage_orders


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_version_window_reaches_the_scan(spark, sf001):
    src = jobs.sources(spark, sf001)
    plan = plan_of(version_window(src["order_headers"], 100, 200).select("order_id"))
    assert "GreaterThan(row_version,100)" in plan and "LessThanOrEqual(row_version,200)" in plan
    assert "ReadSchema: struct<order_id:bigint,row_version:bigint>" in plan


def test_staged_lines_are_sorted_instead_of_hashed(spark, sf001):
    src = jobs.sources(spark, sf001)
    assert "Aggregate" not in plan_of(stage_orders(src["order_headers"], src["order_details"]))


def test_sorting_drops_the_same_lines_as_distinct(spark):
    rows = [(1, 7, 2.5, 3, 0.1), (1, 8, 2.5, 3, 0.1), (1, 7, 2.5, 3, 0.1), (1, 7, 2.6, 3, 0.1), (2, 7, None, 3, None),
            (2, 7, None, 3, None), (2, None, None, None, None), (2, None, None, None, None), (None, 7, 2.5, 3, 0.1)]
    lines = spark.createDataFrame(rows, "order_id long, product_id long, unit_price double, quantity int, discount double")
    kept = distinct_sorted_lines(lines).collect()
    assert len(kept) == 6
    assert sorted(kept, key=str) == sorted(distinct_lines(lines).collect(), key=str)


WAREHOUSE_JOBS = ["revenue_by_quarter", "top_customers", "sales_by_country", "core_measures", "late_shipments",
                  "report_sales_by_year"]
SOURCE_JOBS = ["invoices", "order_subtotals", "customer_order_lines", "approx_monthly_active_customers",
               "source_key_audit"]


@pytest.mark.parametrize("name", WAREHOUSE_JOBS)
def test_fact_queries_prune_batches_and_stay_in_the_jvm(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert "PartitionFilters: [isnotnull(etl_batch_id" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_yearly_reports_prune_the_year_partition(spark, sf001):
    plan = plan_of(jobs.report_sales_by_year(spark, sf001))
    assert "(order_year#" in plan.split("PartitionFilters:")[1].split("\n")[0]


def test_order_counts_by_month_need_no_sorted_lines(spark, sf001):
    plan = plan_of(jobs.measures_by_shipped_month(spark, sf001))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_shared_product_names_are_not_shuffled_with_every_order(spark, sf001):
    plan = plan_of(jobs.top_products_by_name(spark, sf001))
    assert re.search(r"hashpartitioning\(first_key#\d+L?, order_id#", plan)
    assert not re.search(r"hashpartitioning\(product_name#\d+, category_name#\d+, order_id#", plan)


@pytest.mark.parametrize("name", SOURCE_JOBS)
def test_source_queries_stay_in_the_jvm(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_gate_findings_agree_with_the_gate(spark, sf001):
    per_check = jobs.quality_gate_findings(spark, sf001).collect()
    gate = jobs.staging_quality_gate(spark, sf001).first()
    assert len(per_check) == 10
    assert sum(1 for r in per_check if r.fired and r.level == "ERROR") == gate.error_count
    assert sum(1 for r in per_check if r.fired and r.level == "WARNING") == gate.warning_count
    assert all(r.fired == (r.offending_rows > 0) for r in per_check)
