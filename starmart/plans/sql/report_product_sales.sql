-- uses: star
SELECT product_name, category_name, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders, CAST(sum(quantity) AS DECIMAL(28, 4)) AS units_sold, CAST(sum(line_total) AS DECIMAL(19, 4)) AS total_revenue, CAST(((CAST((sum(line_total)) * 10000 AS HUGEINT) * 10000) // NULLIF(CAST((count(*)) * 10000 AS HUGEINT), 0)) * 0.0001 AS DECIMAL(19, 4)) AS avg_sale
FROM fact WHERE order_year = 2020 GROUP BY product_name, category_name
