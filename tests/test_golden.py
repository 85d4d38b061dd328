"""Golden totals for a five-order seed with fourteen lines.

The orders cite customers that do not exist and mostly products that do not
exist, so every line resolves to the unknown customer and eleven to the
unknown product, while all fourteen lines still load.
"""

import tempfile
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.plans import analytics
from starmart.plans.loads import full_load
from starmart.plans.warehouse import Warehouse
from starmart.sources.reader import SourceTables
from starmart.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES

T0 = datetime(1996, 1, 1)
D = Decimal

# (order, customer, employee, shipper, ordered, required, shipped, freight, lines)
ORDERS = [
    (10248, "VINET", 5, 3, (7, 4), (8, 1), (7, 16), "32.38",
     [(11, "14.00", 12, "0"), (42, "9.80", 10, "0"), (72, "34.80", 5, "0")]),
    (10249, "TOMSP", 6, 1, (7, 5), (8, 16), (7, 10), "11.61",
     [(14, "18.60", 9, "0"), (51, "42.40", 40, "0")]),
    (10250, "HANAR", 4, 2, (7, 8), (8, 5), (7, 12), "65.83",
     [(41, "7.70", 10, "0"), (51, "42.40", 35, "0.15"), (65, "16.80", 15, "0.15")]),
    (10251, "VICTE", 3, 1, (7, 8), (8, 5), (7, 15), "41.34",
     [(22, "16.80", 6, "0.05"), (57, "15.60", 15, "0.05"), (65, "16.80", 20, "0")]),
    (10252, "SUPRD", 4, 2, (7, 9), (8, 6), (7, 11), "51.30",
     [(20, "64.80", 40, "0.05"), (33, "2.00", 25, "0.05"), (60, "27.20", 40, "0")]),
]


def _rows(name, values):
    fields = SOURCE_SCHEMAS[name].fieldNames()
    return [tuple(v.get(f) for f in fields) for v in values]


@pytest.fixture(scope="module")
def seeded(spark):
    audit = {"row_version": 1, "created_date": T0, "updated_date": T0}
    day = lambda md: datetime(1996, md[0], md[1])
    headers, lines = [], []
    for oid, cust, emp, ship, o, r, s, freight, items in ORDERS:
        headers.append({"order_id": oid, "customer_id": cust, "employee_id": emp, "ship_via": ship,
                        "order_date": day(o), "required_date": day(r), "shipped_date": day(s),
                        "freight": D(freight), **audit})
        for pid, price, qty, disc in items:
            lines.append({"order_id": oid, "product_id": pid, "unit_price": D(price), "quantity": qty,
                          "discount": D(disc), **audit})
    # Made-up master rows: only products 11, 14 and 20 exist; employees 1-9 and shippers 1-3 exist.
    data = {
        "order_headers": headers,
        "order_details": lines,
        "products": [{"product_id": p, "product_name": f"Product {p}", "category_id": 1, "supplier_id": 1,
                      "unit_price": D("10"), "discontinued": False, **audit} for p in (11, 14, 20)],
        "categories": [{"category_id": 1, "category_name": "Dairy", **audit}],
        "suppliers": [{"supplier_id": 1, "company_name": "Supplier 1", **audit}],
        "employees": [{"employee_id": e, "first_name": f"First{e}", "last_name": f"Last{e}", **audit}
                      for e in range(1, 10)],
        "shippers": [{"shipper_id": s, "company_name": f"Shipper {s}", **audit} for s in (1, 2, 3)],
    }
    frames = {t: spark.createDataFrame(_rows(t, data.get(t, [])), SOURCE_SCHEMAS[t]) for t in SOURCE_TABLES}
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh")
    full_load(SourceTables(spark, None, frames), wh, now=datetime(2002, 1, 1))
    return wh


def test_golden_kpis(seeded):
    k = analytics.kpi_summary(seeded).first()
    assert (k.orders, k.revenue, k.units, k.avg_line, k.discount_amount) == (
        5, D("8107.9600"), D("282.0000"), D("579.1400"), D("409.2400"))
    assert k.customers == 1 and k.freight == D("595.7700")


def test_golden_measures_and_unknown_members(seeded):
    m = analytics.core_measures(seeded).agg(
        F.sum("total_discount").alias("d"), F.sum("total_order_sales").alias("o")).first()
    assert (m.d, m.o) == (D("0.5000"), D("22460.4800"))
    fact = seeded.fact()
    assert fact.count() == 14
    assert fact.filter(F.col("customer_key") == -1).count() == 14
    assert fact.filter(F.col("product_key") == -1).count() == 11
    per_order = fact.select("order_id", "freight").distinct().agg(F.sum("freight")).first()[0]
    assert per_order == D("202.4600")
