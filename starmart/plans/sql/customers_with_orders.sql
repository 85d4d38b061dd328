SELECT DISTINCT c.customer_id, c.company_name, c.city, c.country
FROM customers c RIGHT JOIN (SELECT * FROM order_headers WHERE order_date BETWEEN TIMESTAMP '2020-01-01 00:00:00' AND TIMESTAMP '2020-12-31 00:00:00') o
  ON upper(rtrim(c.customer_id)) = upper(rtrim(o.customer_id))
