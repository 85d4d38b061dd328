SELECT product_id, product_name, unit_price FROM products
WHERE unit_price * (SELECT count(unit_price) FROM products) > (SELECT sum(unit_price) FROM products)
