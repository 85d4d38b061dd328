SELECT 'customer' AS dimension, c.customer_id AS business_id, CAST(count(*) AS BIGINT) AS copies
FROM customers c
LEFT JOIN customer_customer_demo b ON upper(rtrim(b.customer_id)) = upper(rtrim(c.customer_id))
GROUP BY c.customer_id
UNION ALL
SELECT 'employee', CAST(employee_id AS VARCHAR), CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT e.employee_id, upper(rtrim(t.territory_description)) AS td, t.region_id
      FROM employees e
      JOIN employee_territories et ON et.employee_id = e.employee_id
      JOIN territories t ON upper(rtrim(t.territory_id)) = upper(rtrim(et.territory_id)))
GROUP BY employee_id
UNION ALL
SELECT 'product', CAST(p.product_id AS VARCHAR), CAST(count(*) AS BIGINT)
FROM products p JOIN categories c ON c.category_id = p.category_id JOIN suppliers s ON s.supplier_id = p.supplier_id
GROUP BY p.product_id
UNION ALL
SELECT 'shipper', CAST(shipper_id AS VARCHAR), CAST(count(*) AS BIGINT) FROM shippers GROUP BY shipper_id
UNION ALL
SELECT dimension, business_id, CAST(1 AS BIGINT)
FROM (VALUES ('customer', 'UNK'), ('employee', '-1'), ('product', '-1'), ('shipper', '-1')) v(dimension, business_id)
