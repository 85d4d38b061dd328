-- uses: star
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_name, category_name) AS INTEGER) AS rank_no, *
FROM (SELECT product_name, category_name, CAST(sum(line_total) AS DECIMAL(19, 4)) AS revenue, CAST(sum(quantity) AS DECIMAL(28, 4)) AS units, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
             CAST(((CAST((sum(unit_price)) * 10000 AS HUGEINT) * 10000) // NULLIF(CAST((count(unit_price)) * 10000 AS HUGEINT), 0)) * 0.0001 AS DECIMAL(19, 4)) AS avg_price
      FROM fact GROUP BY product_name, category_name)
ORDER BY revenue DESC, product_name, category_name LIMIT 10
