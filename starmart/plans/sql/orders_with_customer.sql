SELECT o.order_id, o.customer_id, o.employee_id, o.order_date, o.required_date, o.shipped_date, o.ship_via, o.freight,
       c.company_name, c.address, c.city, c.region, c.postal_code, c.country
FROM order_headers o JOIN customers c ON upper(rtrim(o.customer_id)) = upper(rtrim(c.customer_id))
