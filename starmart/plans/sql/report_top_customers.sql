-- uses: star
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, customer_id) AS INTEGER) AS rank_no, *
FROM (SELECT customer_id, customer_name AS company_name, customer_country AS country, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
             CAST(sum(quantity) AS DECIMAL(28, 4)) AS total_quantity, CAST(sum(line_total) AS DECIMAL(19, 4)) AS total_revenue, CAST(((CAST((sum(line_total)) * 10000 AS HUGEINT) * 10000) // NULLIF(CAST((count(*)) * 10000 AS HUGEINT), 0)) * 0.0001 AS DECIMAL(19, 4)) AS avg_order
      FROM fact WHERE order_year = 2020 GROUP BY customer_id, customer_name, customer_country)
ORDER BY total_revenue DESC, customer_id LIMIT 10
