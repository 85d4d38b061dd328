SELECT c.customer_id, p.product_name, CAST(sum(l.quantity) AS BIGINT) AS total
FROM customers c JOIN order_headers o ON upper(rtrim(o.customer_id)) = upper(rtrim(c.customer_id))
JOIN (SELECT DISTINCT order_id, product_id, unit_price, quantity, discount FROM order_details) l ON l.order_id = o.order_id JOIN products p ON p.product_id = l.product_id
GROUP BY c.customer_id, p.product_name
