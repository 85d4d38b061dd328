SELECT o.ship_name, o.ship_address, o.ship_city, o.ship_region, o.ship_postal_code, o.ship_country,
       o.customer_id, c.company_name AS customer_name, c.address, c.city, c.region, c.postal_code, c.country,
       e.first_name || ' ' || e.last_name AS salesperson, o.order_id, o.order_date, o.required_date, o.shipped_date,
       s.company_name AS shipper_name, l.product_id, p.product_name, l.unit_price, l.quantity, l.discount,
       CAST(round(CAST(l.quantity AS DECIMAL(10, 0)) * l.unit_price * CAST(1 - l.discount AS DECIMAL(6, 4)), 2) AS DECIMAL(19, 4)) AS extended_price, o.freight
FROM order_headers o
JOIN customers c ON upper(rtrim(o.customer_id)) = upper(rtrim(c.customer_id))
JOIN employees e ON e.employee_id = o.employee_id
JOIN shippers s ON s.shipper_id = o.ship_via
JOIN (SELECT DISTINCT order_id, product_id, unit_price, quantity, discount FROM order_details) l ON l.order_id = o.order_id
JOIN products p ON p.product_id = l.product_id
