SELECT l.order_id, l.product_id, p.product_name, l.unit_price, l.quantity, l.discount, CAST(round(CAST(l.quantity AS DECIMAL(10, 0)) * l.unit_price * CAST(1 - l.discount AS DECIMAL(6, 4)), 2) AS DECIMAL(19, 4)) AS extended_price
FROM (SELECT DISTINCT order_id, product_id, unit_price, quantity, discount FROM order_details) l JOIN products p ON p.product_id = l.product_id
