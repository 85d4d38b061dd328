SELECT 'products' AS child_table, 'category_id' AS child_column, 'categories' AS parent_table, CAST(count(*) AS BIGINT) AS orphans FROM products x WHERE x.category_id IS NOT NULL AND x.category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL)
UNION ALL
SELECT 'products' AS child_table, 'supplier_id' AS child_column, 'suppliers' AS parent_table, CAST(count(*) AS BIGINT) AS orphans FROM products x WHERE x.supplier_id IS NOT NULL AND x.supplier_id NOT IN (SELECT supplier_id FROM suppliers WHERE supplier_id IS NOT NULL)
UNION ALL
SELECT 'order_headers' AS child_table, 'customer_id' AS child_column, 'customers' AS parent_table, CAST(count(*) AS BIGINT) AS orphans FROM order_headers x WHERE x.customer_id IS NOT NULL AND upper(rtrim(x.customer_id)) NOT IN (SELECT upper(rtrim(customer_id)) FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'order_headers' AS child_table, 'employee_id' AS child_column, 'employees' AS parent_table, CAST(count(*) AS BIGINT) AS orphans FROM order_headers x WHERE x.employee_id IS NOT NULL AND x.employee_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL)
UNION ALL
SELECT 'order_headers' AS child_table, 'ship_via' AS child_column, 'shippers' AS parent_table, CAST(count(*) AS BIGINT) AS orphans FROM order_headers x WHERE x.ship_via IS NOT NULL AND x.ship_via NOT IN (SELECT shipper_id FROM shippers WHERE shipper_id IS NOT NULL)
UNION ALL
SELECT 'order_details' AS child_table, 'order_id' AS child_column, 'order_headers' AS parent_table, CAST(count(*) AS BIGINT) AS orphans FROM order_details x WHERE x.order_id IS NOT NULL AND x.order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'order_details' AS child_table, 'product_id' AS child_column, 'products' AS parent_table, CAST(count(*) AS BIGINT) AS orphans FROM order_details x WHERE x.product_id IS NOT NULL AND x.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'employees' AS child_table, 'reports_to' AS child_column, 'employees' AS parent_table, CAST(count(*) AS BIGINT) AS orphans FROM employees x WHERE x.reports_to IS NOT NULL AND x.reports_to NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL)
UNION ALL
SELECT 'employee_territories' AS child_table, 'employee_id' AS child_column, 'employees' AS parent_table, CAST(count(*) AS BIGINT) AS orphans FROM employee_territories x WHERE x.employee_id IS NOT NULL AND x.employee_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL)
UNION ALL
SELECT 'employee_territories' AS child_table, 'territory_id' AS child_column, 'territories' AS parent_table, CAST(count(*) AS BIGINT) AS orphans FROM employee_territories x WHERE x.territory_id IS NOT NULL AND upper(rtrim(x.territory_id)) NOT IN (SELECT upper(rtrim(territory_id)) FROM territories WHERE territory_id IS NOT NULL)
UNION ALL
SELECT 'customer_customer_demo' AS child_table, 'customer_id' AS child_column, 'customers' AS parent_table, CAST(count(*) AS BIGINT) AS orphans FROM customer_customer_demo x WHERE x.customer_id IS NOT NULL AND upper(rtrim(x.customer_id)) NOT IN (SELECT upper(rtrim(customer_id)) FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'customer_customer_demo' AS child_table, 'customer_type_id' AS child_column, 'customer_demographics' AS parent_table, CAST(count(*) AS BIGINT) AS orphans FROM customer_customer_demo x WHERE x.customer_type_id IS NOT NULL AND upper(rtrim(x.customer_type_id)) NOT IN (SELECT upper(rtrim(customer_type_id)) FROM customer_demographics WHERE customer_type_id IS NOT NULL)
