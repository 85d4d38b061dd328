-- uses: star
SELECT CASE WHEN date_key_shipped > 0 THEN CAST(date_key_shipped // 10000 AS INTEGER) ELSE 1900 END AS year,
       CASE WHEN date_key_shipped > 0 THEN CAST((date_key_shipped // 100) % 100 AS INTEGER) ELSE 1 END AS month,
       CAST(sum(line_total) AS DECIMAL(19, 4)) AS total_sales, CAST(sum(quantity) AS DECIMAL(28, 4)) AS total_units, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM fact GROUP BY 1, 2
