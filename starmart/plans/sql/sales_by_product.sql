-- uses: star
SELECT product_ref AS product_id, product_name, category_name, supplier_name, discontinued,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(sum(quantity) AS DECIMAL(28, 4)) AS units, CAST(sum(line_total) AS DECIMAL(19, 4)) AS revenue, CAST(((CAST((sum(unit_price)) * 10000 AS HUGEINT) * 10000) // NULLIF(CAST((count(unit_price)) * 10000 AS HUGEINT), 0)) * 0.0001 AS DECIMAL(19, 4)) AS avg_price,
       CAST(round(sum(discount_exact), 4) AS DECIMAL(19, 4)) AS discount_amount
FROM fact GROUP BY product_ref, product_name, category_name, supplier_name, discontinued
