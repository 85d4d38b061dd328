-- uses: star
SELECT customer_id, customer_name AS company_name, customer_city AS city, customer_country AS country,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(sum(quantity) AS DECIMAL(28, 4)) AS units, CAST(sum(line_total) AS DECIMAL(19, 4)) AS revenue, CAST(((CAST((sum(line_total)) * 10000 AS HUGEINT) * 10000) // NULLIF(CAST((count(*)) * 10000 AS HUGEINT), 0)) * 0.0001 AS DECIMAL(19, 4)) AS avg_line,
       CAST(strptime(CAST(min(CASE WHEN date_key_order > 0 THEN date_key_order END) AS VARCHAR), '%Y%m%d') AS DATE) AS first_order,
       CAST(strptime(CAST(max(CASE WHEN date_key_order > 0 THEN date_key_order END) AS VARCHAR), '%Y%m%d') AS DATE) AS last_order
FROM fact GROUP BY customer_id, customer_name, customer_city, customer_country
