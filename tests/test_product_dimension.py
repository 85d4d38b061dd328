import os

import duckdb

from starmart import jobs
from tests.compare import diff, rows_of_duckdb, rows_of_spark

EXPECTED = """
SELECT p.product_id, p.product_name, coalesce(c.category_name, 'Unknown'), coalesce(s.company_name, 'Unknown'),
       p.quantity_per_unit, coalesce(p.unit_price, 0), coalesce(p.units_in_stock, 0), coalesce(p.units_on_order, 0),
       coalesce(p.reorder_level, 0), p.discontinued
FROM '{0}/products.parquet' p
LEFT JOIN '{0}/categories.parquet' c USING (category_id)
LEFT JOIN '{0}/suppliers.parquet' s USING (supplier_id)
UNION ALL SELECT -1, 'Unknown', 'Unknown', 'Unknown', NULL, 0, 0, 0, 0, false
"""


def test_products_with_names_and_the_unknown_member(spark, sf0001):
    got = jobs.product_dimension_sync(spark, sf0001)
    assert got.select("product_key").distinct().count() == got.count()
    ours = rows_of_spark(got.drop("product_key"))
    theirs = rows_of_duckdb(duckdb.connect(), EXPECTED.format(os.path.abspath(sf0001)))
    assert ours == theirs, diff(ours, theirs)
