SELECT order_id, subtotal FROM (SELECT l.order_id, CAST(sum(CAST(round(CAST(l.quantity AS DECIMAL(10, 0)) * l.unit_price * CAST(1 - l.discount AS DECIMAL(6, 4)), 2) AS DECIMAL(19, 4))) AS DECIMAL(19, 4)) AS subtotal FROM (SELECT DISTINCT order_id, product_id, unit_price, quantity, discount FROM order_details) l GROUP BY l.order_id)
