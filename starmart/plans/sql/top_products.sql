-- uses: star
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank_no, product_id, product_name,
       category_name, revenue, units, orders
FROM (SELECT product_ref AS product_id, product_name, category_name, CAST(sum(line_total) AS DECIMAL(19, 4)) AS revenue, CAST(sum(quantity) AS DECIMAL(28, 4)) AS units, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
      FROM fact GROUP BY product_ref, product_name, category_name)
ORDER BY revenue DESC, product_id LIMIT 10
