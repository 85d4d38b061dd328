SELECT p.product_id, c.category_name, p.product_name, p.quantity_per_unit, p.units_in_stock, p.discontinued
FROM products p JOIN categories c ON p.category_id = c.category_id WHERE NOT p.discontinued
