SELECT customer_id, order_id, order_date, required_date, shipped_date FROM order_headers WHERE customer_id IS NOT NULL
