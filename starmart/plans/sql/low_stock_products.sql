SELECT p.product_id, p.product_name, c.category_name, s.company_name AS supplier_name, p.units_in_stock,
       p.units_on_order, p.reorder_level
FROM products p LEFT JOIN categories c ON c.category_id = p.category_id LEFT JOIN suppliers s ON s.supplier_id = p.supplier_id
WHERE NOT p.discontinued AND p.units_in_stock <= p.reorder_level
