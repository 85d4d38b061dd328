SELECT o.customer_id, o.order_id, o.order_date, o.required_date, o.shipped_date, l.product_id, p.product_name,
       c.category_name, s.company_name AS shipper_name, l.unit_price, l.quantity, l.discount, CAST(round(CAST(l.quantity AS DECIMAL(10, 0)) * l.unit_price * CAST(1 - l.discount AS DECIMAL(6, 4)), 4) AS DECIMAL(19, 4)) AS line_total, o.freight
FROM order_headers o JOIN (SELECT DISTINCT order_id, product_id, unit_price, quantity, discount FROM order_details) l ON l.order_id = o.order_id
JOIN products p ON p.product_id = l.product_id JOIN categories c ON c.category_id = p.category_id
LEFT JOIN shippers s ON s.shipper_id = o.ship_via
