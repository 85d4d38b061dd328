SELECT c.category_name, CAST(sum(CAST(round(CAST(l.quantity AS DECIMAL(10, 0)) * l.unit_price * CAST(1 - l.discount AS DECIMAL(6, 4)), 2) AS DECIMAL(19, 4))) AS DECIMAL(19, 4)) AS category_sales
FROM order_headers o JOIN (SELECT DISTINCT order_id, product_id, unit_price, quantity, discount FROM order_details) l ON l.order_id = o.order_id
JOIN products p ON p.product_id = l.product_id JOIN categories c ON c.category_id = p.category_id
WHERE o.shipped_date BETWEEN TIMESTAMP '2020-01-01 00:00:00' AND TIMESTAMP '2020-12-31 00:00:00'
GROUP BY c.category_name
