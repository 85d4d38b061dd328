"""Reloading changed orders, folding corrections into the fact, and routing changed customers."""

import tempfile

import pytest
from pyspark.sql import functions as F

from starmart.jobs import sources
from starmart.operators.facts import FACT_COLUMNS
from starmart.plans.loads import full_load, incremental_load, reload_changed_orders, route_customer_changes
from starmart.plans.warehouse import Warehouse

KEYS = ("customer_key", "product_key", "employee_key", "shipper_key", "etl_batch_id")
FIXED = [c for c in FACT_COLUMNS if c not in KEYS]


def new_wh(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh")


def test_reloaded_orders_replace_their_lines(spark, sf0001):
    now = sources(spark, sf0001)
    # The earlier state is made up: unshipped orders that held the lines of the next order id.
    then = now.replace(
        order_headers=now["order_headers"].withColumn("shipped_date", F.lit(None).cast("timestamp_ntz")),
        order_details=now["order_details"].withColumn("order_id", F.col("order_id") - 1),
    )
    whole, wh = new_wh(spark), new_wh(spark)
    full_load(now, whole)
    full_load(then, wh)
    old, new = wh.fact().select(*FACT_COLUMNS).toPandas(), whole.fact().select(*FIXED).toPandas()
    start = int(now["order_headers"].approxQuantile("row_version", [0.7], 0.0)[0])
    changed = {r[0] for r in now["order_headers"].filter(F.col("row_version") > start).select("order_id").collect()}
    reload_changed_orders(now, wh, start)

    def rows(frame):
        return sorted(map(str, frame[FIXED].itertuples(index=False, name=None)))

    got = wh.fact().select(*FACT_COLUMNS).toPandas()
    assert rows(got[got.order_id.isin(changed)]) == rows(new[new.order_id.isin(changed)])
    assert rows(got[~got.order_id.isin(changed)]) == rows(old[~old.order_id.isin(changed)])
    assert set(got[got.order_id.isin(changed)].etl_batch_id) == {2}
    step = wh.execution_log().filter("procedure_name = 'replace_fact_orders'").first()
    assert step.notes == f"deleted {old.order_id.isin(changed).sum()}, inserted {step.rows_inserted}"

    # Folding changes no line, and reading needs no join afterwards.
    assert wh.fold_corrections() > 0
    assert "Join" not in wh.fact()._jdf.queryExecution().toString()
    assert rows(wh.fact().select(*FACT_COLUMNS).toPandas()) == rows(got)
    # Lines that the reload removed and that exist no more are not missed by the next load.
    assert incremental_load(now, wh).fact_rows == len(new) - len(new[new.order_id.isin(changed)]) - len(
        new[~new.order_id.isin(changed)].merge(old[~old.order_id.isin(changed)], on=["order_id", "product_id"])
    )


@pytest.mark.parametrize("again", [False, True])
def test_changed_customers_have_one_target_each(spark, again):
    schema = "customer_id string, row_version long, " + ", ".join(
        f"{c} string" for c in ("company_name", "contact_name", "contact_title", "address", "city", "region", "postal_code", "country", "phone", "fax")
    )

    def customers(*rows):
        return spark.createDataFrame([(*r, *["x"] * 10) for r in rows], schema)

    wh = new_wh(spark)
    route_customer_changes(customers(("ALFKI", 1), ("     ", 2)), wh)
    changes = customers(("alfki", 3), ("NEWCO", 4), ("newco", 5), ("Newco ", 5), ("", 6), ("OTHER", 7))
    if again:
        route_customer_changes(changes, wh)
    got = {r.customer_id: r.target for r in route_customer_changes(changes, wh).collect()}
    expected = dict.fromkeys(("alfki", "NEWCO", "newco", "Newco ", "", "OTHER"), "staging")
    if not again:
        expected |= {"Newco ": "dimension", "OTHER": "dimension"}
    assert got == expected
    ids = [r.customer_id for r in wh.dimension("customer").filter("customer_key > 0").collect()]
    assert sorted(ids) == ["", "ALFKI", "NEWCO", "OTHER"]
