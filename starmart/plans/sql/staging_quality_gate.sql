WITH c AS (SELECT upper(trim(customer_id)) AS customer_id, company_name FROM customers),
lines AS (SELECT DISTINCT order_id, product_id, unit_price, quantity, discount FROM order_details),
o AS (SELECT h.customer_id, l.product_id, h.employee_id, l.unit_price, l.quantity, l.discount, h.order_date, h.required_date
      FROM order_headers h JOIN lines l ON l.order_id = h.order_id),
p AS (SELECT coalesce(cat.category_name, 'Unknown') AS category_name, coalesce(s.company_name, 'Unknown') AS supplier_name
      FROM products x LEFT JOIN categories cat ON cat.category_id = x.category_id
      LEFT JOIN suppliers s ON s.supplier_id = x.supplier_id),
checks AS (
    SELECT 'ERROR' AS level, count(*) FILTER (WHERE customer_id IS NULL OR trim(customer_id) = ''
                                              OR company_name IS NULL OR trim(company_name) = '') AS n FROM c
    UNION ALL SELECT 'ERROR', count(*) FROM (SELECT customer_id FROM c GROUP BY customer_id HAVING count(*) > 1)
    UNION ALL SELECT 'ERROR', count(*) FILTER (WHERE employee_id IS NULL OR first_name IS NULL OR trim(first_name) = ''
                                               OR last_name IS NULL OR trim(last_name) = '') FROM employees
    UNION ALL SELECT 'ERROR', count(*) FILTER (WHERE unit_price < 0 OR quantity <= 0 OR NOT (discount BETWEEN 0 AND 1)) FROM o
    -- The dimensions are empty before the first merge, so any non-null reference is an orphan.
    UNION ALL SELECT 'WARNING', count(customer_id) FROM o
    UNION ALL SELECT 'WARNING', count(product_id) FROM o
    UNION ALL SELECT 'WARNING', count(employee_id) FROM o
    UNION ALL SELECT 'WARNING', count(*) FILTER (WHERE order_date > localtimestamp) FROM o
    UNION ALL SELECT 'WARNING', count(*) FILTER (WHERE required_date < order_date) FROM o
    UNION ALL SELECT 'WARNING', count(*) FILTER (WHERE category_name IS NULL OR supplier_name IS NULL) FROM p
)
SELECT CAST(count(*) FILTER (WHERE level = 'ERROR' AND n > 0) AS INTEGER) AS error_count,
       CAST(count(*) FILTER (WHERE level = 'WARNING' AND n > 0) AS INTEGER) AS warning_count,
       CASE WHEN count(*) FILTER (WHERE level = 'ERROR' AND n > 0) > 0 THEN 'FAILED' ELSE 'PASSED' END AS validation_result
FROM checks
