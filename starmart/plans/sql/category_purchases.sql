SELECT p.product_name, CAST(round(sum(CAST(round(CAST(l.quantity AS DECIMAL(10, 0)) * l.unit_price * CAST(1 - l.discount AS DECIMAL(6, 4)), 2) AS DECIMAL(19, 4))), 0) AS DECIMAL(14, 0)) AS total_purchase
FROM order_headers o JOIN (SELECT DISTINCT order_id, product_id, unit_price, quantity, discount FROM order_details) l ON l.order_id = o.order_id
JOIN products p ON p.product_id = l.product_id JOIN categories c ON c.category_id = p.category_id
WHERE year(o.order_date) = 2020 AND upper(rtrim(c.category_name)) = 'SEAFOOD'
GROUP BY p.product_name
