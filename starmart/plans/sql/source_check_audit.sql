SELECT 'order_details' AS table_name, 'discount' AS check_name, CAST(count(*) FILTER (WHERE NOT (discount BETWEEN 0 AND 1)) AS BIGINT) AS violations FROM order_details
UNION ALL
SELECT 'order_details' AS table_name, 'quantity' AS check_name, CAST(count(*) FILTER (WHERE NOT (quantity > 0)) AS BIGINT) AS violations FROM order_details
UNION ALL
SELECT 'order_details' AS table_name, 'unit_price' AS check_name, CAST(count(*) FILTER (WHERE NOT (unit_price >= 0)) AS BIGINT) AS violations FROM order_details
UNION ALL
SELECT 'products' AS table_name, 'unit_price' AS check_name, CAST(count(*) FILTER (WHERE NOT (unit_price >= 0)) AS BIGINT) AS violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'units_in_stock' AS check_name, CAST(count(*) FILTER (WHERE NOT (units_in_stock >= 0)) AS BIGINT) AS violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'units_on_order' AS check_name, CAST(count(*) FILTER (WHERE NOT (units_on_order >= 0)) AS BIGINT) AS violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'reorder_level' AS check_name, CAST(count(*) FILTER (WHERE NOT (reorder_level >= 0)) AS BIGINT) AS violations FROM products
UNION ALL
SELECT 'order_headers' AS table_name, 'freight' AS check_name, CAST(count(*) FILTER (WHERE NOT (freight >= 0)) AS BIGINT) AS violations FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'shipped_date>=order_date' AS check_name, CAST(count(*) FILTER (WHERE NOT (shipped_date >= order_date)) AS BIGINT) AS violations FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'required_date>=order_date' AS check_name, CAST(count(*) FILTER (WHERE NOT (required_date >= order_date)) AS BIGINT) AS violations FROM order_headers
UNION ALL
SELECT 'employees' AS table_name, 'birth_date<now' AS check_name, CAST(count(*) FILTER (WHERE NOT (birth_date < localtimestamp)) AS BIGINT) AS violations FROM employees
