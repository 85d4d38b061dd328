-- uses: star
SELECT country, orders, revenue, CAST(round(CAST(((CAST((revenue) * 10000 AS HUGEINT) * 10000) // NULLIF(CAST((orders) * 10000 AS HUGEINT), 0)) * 0.0001 AS DECIMAL(19, 4)), 2) AS DECIMAL(19, 2)) AS revenue_per_order
FROM (SELECT customer_country AS country, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(sum(line_total) AS DECIMAL(19, 4)) AS revenue FROM fact GROUP BY customer_country)
