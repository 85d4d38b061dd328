SELECT o.order_id, o.order_date, o.required_date, o.shipped_date, o.freight, o.ship_name, o.ship_city, o.ship_country,
       c.company_name, c.contact_name, e.first_name || ' ' || e.last_name AS sales_rep, s.company_name AS shipper_name
FROM order_headers o LEFT JOIN customers c ON upper(rtrim(o.customer_id)) = upper(rtrim(c.customer_id))
LEFT JOIN employees e ON e.employee_id = o.employee_id LEFT JOIN shippers s ON s.shipper_id = o.ship_via
