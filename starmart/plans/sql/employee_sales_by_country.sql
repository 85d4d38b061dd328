SELECT e.country, e.last_name, e.first_name, o.shipped_date, o.order_id, s.subtotal
FROM order_headers o JOIN employees e ON e.employee_id = o.employee_id JOIN (SELECT l.order_id, CAST(sum(CAST(round(CAST(l.quantity AS DECIMAL(10, 0)) * l.unit_price * CAST(1 - l.discount AS DECIMAL(6, 4)), 2) AS DECIMAL(19, 4))) AS DECIMAL(19, 4)) AS subtotal FROM (SELECT DISTINCT order_id, product_id, unit_price, quantity, discount FROM order_details) l GROUP BY l.order_id) s ON s.order_id = o.order_id
WHERE o.shipped_date BETWEEN TIMESTAMP '2020-01-01 00:00:00' AND TIMESTAMP '2020-12-31 00:00:00'
