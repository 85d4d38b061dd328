"""Row rules, quality gate, surrogate keys, dimension merges, hierarchy and sketches."""

import random
from datetime import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators.dimensions import empty_dimension, scd1_merge, scd2_merge
from starmart.operators.hierarchy import reporting_chain
from starmart.operators.keys import assign_surrogate_keys
from starmart.operators.quality import gate_findings, gate_verdict, validate_rows
from starmart.operators.staging import CUSTOMER_ATTRIBUTES, stage_shippers

CUST_COLS = "customer_id string, " + ", ".join(f"{c} string" for c in CUSTOMER_ATTRIBUTES) + ", row_version long"


def cust(cid, name="Shop", country="France", phone="555-1", city="Paris", **kw):
    # Made-up customer rows for the tests.
    vals = {"company_name": name, "country": country, "phone": phone, "city": city, **kw}
    return (cid, *[vals.get(c) for c in CUSTOMER_ATTRIBUTES], 1)


def test_row_rules_in_order(spark):
    rows = [
        cust("AAAAA"),
        cust("     ", name=" "),
        cust("BBBBB"), cust("BBBBB"),
        cust("CCCCC", country="Deutschland", phone="n/a"),
        cust("DDDDD", country=None, phone=None),
        cust("EEEEE", country="france  "),
        cust(None),
    ]
    got = {(r.customer_id, r.validation_message) for r in validate_rows(spark.createDataFrame(rows, CUST_COLS)).collect()}
    assert got == {
        ("AAAAA", None),
        ("     ", "NULL CustomerID | Missing CompanyName"),
        ("BBBBB", "Duplicate CustomerID in staging"),
        ("CCCCC", "Invalid or unrecognized Country value: Deutschland | Phone has no digits: n/a"),
        ("DDDDD", None),
        ("EEEEE", None),
        (None, "NULL CustomerID"),
    }


def test_surrogate_keys_equal_global_row_number(spark):
    rnd = random.Random(3)
    ids = rnd.sample(range(10_000), 500)
    df = spark.createDataFrame([(i, f"n{i}") for i in ids], "id long, name string").repartition(7)
    keyed = assign_surrogate_keys(df, "k", ["id"], start_after=41)
    expect = df.withColumn("k", (F.row_number().over(Window.orderBy("id")) + 41).cast("long"))
    assert sorted(keyed.collect()) == sorted(expect.select("k", "id", "name").collect())


def _staged(spark, rows):
    return validate_rows(spark.createDataFrame(rows, CUST_COLS)).filter("is_valid")


def test_scd2_history(spark):
    t1, t2 = datetime(2024, 1, 1), datetime(2024, 2, 1)
    first = scd2_merge(empty_dimension(spark, "customer"), _staged(spark, [
        cust("AAAAA"), cust("BBBBB"), cust("CCCCC", fax=None), cust("DDDDD", name="Case"), cust("EEEEE"),
    ]), "customer", t1)
    dim1 = first.dimension.cache()
    assert first.counts["new"] == 5 and dim1.count() == 6
    second = scd2_merge(dim1, _staged(spark, [
        cust("AAAAA", city="Lyon"),          # changed
        cust("BBBBB"),                       # same
        cust("CCCCC", fax=""),               # null to empty: no change
        cust("DDDDD", name="CASE  "),        # case and trailing spaces only: no change
        cust("FFFFF"),                       # new
        cust("GGGGG", phone="none"),         # invalid: filtered out before the merge
    ]), "customer", t2)
    dim2 = second.dimension.cache()
    assert second.counts == {"new": 1, "expired": 1, "inserted": 2, "unchanged": 3}
    rows = {(r.customer_id, r.valid_from, r.is_current): r for r in dim2.collect()}
    assert rows[("AAAAA", t1, False)].valid_to == t2
    assert rows[("AAAAA", t2, True)].city == "Lyon"
    assert ("EEEEE", t1, True) in rows  # absent from the second batch: kept
    assert ("GGGGG", t2, True) not in rows
    keys = [r.customer_key for r in dim2.collect()]
    assert len(keys) == len(set(keys))
    per_id = dim2.filter("is_current").groupBy("customer_id").count().filter("count > 1").count()
    assert per_id == 0
    # Keys of old rows never change.
    before = {(r.customer_id, r.valid_from): r.customer_key for r in dim1.collect()}
    after = {(r.customer_id, r.valid_from): r.customer_key for r in dim2.collect()}
    assert all(after[k] == v for k, v in before.items())


def test_scd1_overwrites_with_nulls_and_keeps_keys(spark):
    now1, now2 = datetime(2024, 1, 1), datetime(2024, 1, 2)
    s1 = stage_shippers(spark.createDataFrame(
        [(1, "One", "111", 5, now1, now1), (2, "Two", "222", 6, now1, now1)],
        "shipper_id long, company_name string, phone string, row_version long, created_date timestamp_ntz, "
        "updated_date timestamp_ntz"))
    d1 = scd1_merge(empty_dimension(spark, "shipper"), s1, "shipper", now1).dimension.cache()
    s2 = stage_shippers(spark.createDataFrame(
        [(2, "Two", None, 7, now1, now2), (3, "Three", "333", 8, now2, now2)],
        "shipper_id long, company_name string, phone string, row_version long, created_date timestamp_ntz, "
        "updated_date timestamp_ntz"))
    res = scd1_merge(d1, s2, "shipper", now2)
    d2 = {r.shipper_id: r for r in res.dimension.collect()}
    assert res.counts == {"updated": 1, "inserted": 1}
    assert d2[2].phone is None and d2[2].shipper_key == {r.shipper_id: r for r in d1.collect()}[2].shipper_key
    assert d2[1].phone == "111" and d2[-1].company_name == "Unknown" and d2[3].shipper_key == 3


def test_quality_gate_fires_each_check_once(spark):
    now = datetime(2024, 6, 1)
    cust_df = spark.createDataFrame([cust("AAAAA"), cust("AAAAA"), cust(" ", name=None)], CUST_COLS)
    emp = spark.createDataFrame([(1, "A", ""), (None, "B", "C")], "employee_id long, first_name string, last_name string")
    prod = spark.createDataFrame([(None, "S")], "category_name string, supplier_name string")
    orders = spark.createDataFrame(
        [("ZZZZZ", 99, 77, -1.0, 1, 0.0, datetime(2025, 1, 1), datetime(2024, 1, 1))],
        "customer_id string, product_id long, employee_id long, unit_price double, quantity short, discount double, "
        "order_date timestamp_ntz, required_date timestamp_ntz",
    )
    dims = {d: empty_dimension(spark, d) for d in ("customer", "employee", "product", "shipper")}
    findings = gate_findings({"customer": cust_df, "employee": emp, "product": prod, "order": orders}, dims, now)
    assert all(v > 0 for v in findings.values()), findings
    assert gate_verdict(findings) == {"error_count": 4, "warning_count": 6, "validation_result": "FAILED"}
    clean = {k: 0 for k in findings}
    assert gate_verdict(clean) == {"error_count": 0, "warning_count": 0, "validation_result": "PASSED"}


def test_reporting_chain_with_cycle_and_dangling_manager(spark):
    # Made-up hierarchy: 1 is the top; 5 reports to a missing employee; 7 and 8 form a cycle, 9 hangs below it.
    rows = [(1, None), (2, 1), (3, 1), (4, 2), (6, 4), (5, 99), (7, 8), (8, 7), (9, 7)]
    emp = spark.createDataFrame([(e, r, 1) for e, r in rows], "employee_id long, reports_to long, row_version long")
    got = {r.employee_id: (r.top_manager_id, r.depth, r.direct_reports, r.all_reports)
           for r in reporting_chain(emp).collect()}
    assert got[1] == (1, 0, 2, 4)
    assert got[6] == (1, 3, 0, 0)
    assert got[2] == (1, 1, 1, 2)
    assert got[5] == (5, 0, 0, 0)
    assert got[7] == (None, None, 2, 2)
    assert got[8] == (None, None, 1, 2)
    assert got[9] == (None, None, 0, 0)


def test_products_bought_together_counts_existing_orders_and_products_once(spark):
    from starmart.plans.analytics import products_bought_together

    lines = [(1, 10), (1, 20), (1, 20), (2, 10), (2, 20), (2, 30), (3, 10), (4, 20), (4, 10), (3, 77)]
    src = {
        "order_details": spark.createDataFrame(lines, "order_id long, product_id long"),
        "order_headers": spark.createDataFrame([(1,), (2,), (3,)], "order_id long"),
        "products": spark.createDataFrame([(10,), (20,), (30,)], "product_id long"),
    }
    got = {tuple(r) for r in products_bought_together(src).collect()}
    assert got == {(10, 20, 2, 3, 2, 1.0), (10, 30, 1, 3, 1, 1.0), (20, 30, 1, 2, 1, 1.5)}


def test_change_feeds_watch_joined_rows(spark):
    from starmart.operators.changes import product_changes, version_window

    products = spark.createDataFrame(
        [(1, "A", 10, 1, 5), (2, "B", 10, 2, 5), (3, "C", 11, 1, 50)],
        "product_id long, product_name string, supplier_id long, category_id long, row_version long")
    categories = spark.createDataFrame([(1, "Cat1", 5), (2, "Cat2", 40)], "category_id long, category_name string, row_version long")
    suppliers = spark.createDataFrame([(10, "S10", 5), (11, "S11", 5)], "supplier_id long, company_name string, row_version long")
    src = {"products": products, "categories": categories, "suppliers": suppliers}
    # Only category 2 changed inside (20, 60]: its product is emitted, as is product 3 whose own row changed.
    assert sorted(r.product_id for r in product_changes(src, 20, 60).collect()) == [2, 3]
    edges = spark.createDataFrame([(v,) for v in (20, 21, 60, 61)], "row_version long")
    assert sorted(r.row_version for r in version_window(edges, 20, 60).collect()) == [21, 60]
