SELECT l.order_id, l.product_id, p.product_name, CAST(round(l.unit_price, 2) AS DECIMAL(19, 2)) AS unit_price, l.quantity,
       CAST(trunc(l.discount * 100) AS INTEGER) AS discount_pct,
       CAST(round(CAST(round(CAST(l.quantity AS DECIMAL(10, 0)) * l.unit_price * CAST(1 - l.discount AS DECIMAL(6, 4)), 4) AS DECIMAL(19, 4)), 2) AS DECIMAL(19, 2)) AS extended_price
FROM (SELECT DISTINCT order_id, product_id, unit_price, quantity, discount FROM order_details) l JOIN products p ON p.product_id = l.product_id
