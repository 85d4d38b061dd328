-- uses: star
SELECT customer_country AS country, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(line_total) AS DECIMAL(19, 4)) AS revenue, CAST(((CAST((sum(line_total)) * 10000 AS HUGEINT) * 10000) // NULLIF(CAST((count(*)) * 10000 AS HUGEINT), 0)) * 0.0001 AS DECIMAL(19, 4)) AS avg_line
FROM fact GROUP BY customer_country
