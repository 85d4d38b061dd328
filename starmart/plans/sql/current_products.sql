SELECT product_id, product_name FROM products WHERE NOT discontinued
