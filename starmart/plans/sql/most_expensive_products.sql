SELECT CAST(row_number() OVER (ORDER BY unit_price DESC, product_id) AS INTEGER) AS rank_no, product_id, product_name, unit_price
FROM products WHERE unit_price IS NOT NULL ORDER BY unit_price DESC, product_id LIMIT 10
