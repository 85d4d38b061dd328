SELECT 'categories' AS table_name, 'category_id' AS key_columns, min(coalesce(CAST(category_id AS VARCHAR), '')) AS key_value, CAST(count(*) AS BIGINT) AS rows
FROM categories GROUP BY category_id HAVING count(*) > 1
UNION ALL
SELECT 'categories' AS table_name, 'category_name' AS key_columns, min(coalesce(CAST(category_name AS VARCHAR), '')) AS key_value, CAST(count(*) AS BIGINT) AS rows
FROM categories GROUP BY upper(rtrim(category_name)) HAVING count(*) > 1
UNION ALL
SELECT 'shippers' AS table_name, 'shipper_id' AS key_columns, min(coalesce(CAST(shipper_id AS VARCHAR), '')) AS key_value, CAST(count(*) AS BIGINT) AS rows
FROM shippers GROUP BY shipper_id HAVING count(*) > 1
UNION ALL
SELECT 'customer_demographics' AS table_name, 'customer_type_id' AS key_columns, min(coalesce(CAST(customer_type_id AS VARCHAR), '')) AS key_value, CAST(count(*) AS BIGINT) AS rows
FROM customer_demographics GROUP BY upper(rtrim(customer_type_id)) HAVING count(*) > 1
UNION ALL
SELECT 'territories' AS table_name, 'territory_id' AS key_columns, min(coalesce(CAST(territory_id AS VARCHAR), '')) AS key_value, CAST(count(*) AS BIGINT) AS rows
FROM territories GROUP BY upper(rtrim(territory_id)) HAVING count(*) > 1
UNION ALL
SELECT 'suppliers' AS table_name, 'supplier_id' AS key_columns, min(coalesce(CAST(supplier_id AS VARCHAR), '')) AS key_value, CAST(count(*) AS BIGINT) AS rows
FROM suppliers GROUP BY supplier_id HAVING count(*) > 1
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS key_columns, min(coalesce(CAST(product_id AS VARCHAR), '')) AS key_value, CAST(count(*) AS BIGINT) AS rows
FROM products GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS key_columns, min(coalesce(CAST(customer_id AS VARCHAR), '')) AS key_value, CAST(count(*) AS BIGINT) AS rows
FROM customers GROUP BY upper(rtrim(customer_id)) HAVING count(*) > 1
UNION ALL
SELECT 'employees' AS table_name, 'employee_id' AS key_columns, min(coalesce(CAST(employee_id AS VARCHAR), '')) AS key_value, CAST(count(*) AS BIGINT) AS rows
FROM employees GROUP BY employee_id HAVING count(*) > 1
UNION ALL
SELECT 'order_headers' AS table_name, 'order_id' AS key_columns, min(coalesce(CAST(order_id AS VARCHAR), '')) AS key_value, CAST(count(*) AS BIGINT) AS rows
FROM order_headers GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'customer_customer_demo', 'customer_id,customer_type_id', min(coalesce(CAST(customer_id AS VARCHAR), '') || '|' || coalesce(CAST(customer_type_id AS VARCHAR), '')), CAST(count(*) AS BIGINT)
FROM customer_customer_demo GROUP BY upper(rtrim(customer_id)), upper(rtrim(customer_type_id)) HAVING count(*) > 1
UNION ALL
SELECT 'employee_territories', 'employee_id,territory_id', min(coalesce(CAST(employee_id AS VARCHAR), '') || '|' || coalesce(CAST(territory_id AS VARCHAR), '')), CAST(count(*) AS BIGINT)
FROM employee_territories GROUP BY employee_id, upper(rtrim(territory_id)) HAVING count(*) > 1
UNION ALL
SELECT 'order_details', 'order_id,product_id', min(coalesce(CAST(order_id AS VARCHAR), '') || '|' || coalesce(CAST(product_id AS VARCHAR), '')), CAST(count(*) AS BIGINT)
FROM order_details GROUP BY order_id, product_id HAVING count(*) > 1
