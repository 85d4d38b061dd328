SELECT p.product_id, p.product_name, p.supplier_id, p.category_id, p.quantity_per_unit, p.unit_price,
       p.units_in_stock, p.units_on_order, p.reorder_level, p.discontinued, c.category_name
FROM products p JOIN categories c ON p.category_id = c.category_id WHERE NOT p.discontinued
