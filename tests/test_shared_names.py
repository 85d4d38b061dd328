"""Products that share a name, and orders counted once under it."""

from starmart.plans.analytics import per_product_name


class OneDimension:
    def __init__(self, products):
        self.products = products

    def dimension(self, name):
        return self.products


def test_an_order_counts_once_per_name(spark):
    products = spark.createDataFrame(
        [(1, "Tea", "Drinks"), (2, "Tea", "Drinks"), (3, "Tea", None), (4, None, None), (5, None, None), (6, "Salt", None)],
        "product_key long, product_name string, category_name string",
    )
    lines = spark.createDataFrame(
        [(1, 1), (1, 2), (2, 2), (2, 3), (3, 4), (3, 5), (4, 4), (5, 1), (5, 1)], "order_id long, product_key long"
    ).selectExpr("*", "1.5 line_total", "2 quantity", "if(order_id = 4, null, 3.0) unit_price")
    rows = per_product_name(lines, OneDimension(products)).collect()
    got = {(r.product_name, r.category_name): (r.orders, r._lines, float(r._rev), r._units, r._priced) for r in rows}
    assert got == {
        ("Tea", "Drinks"): (3, 5, 7.5, 10, 5),
        ("Tea", None): (1, 1, 1.5, 2, 1),
        (None, None): (2, 3, 4.5, 6, 2),
    }
