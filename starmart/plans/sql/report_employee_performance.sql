-- uses: star
SELECT employee_ref AS employee_id, full_name, employee_title AS title, CAST(count(DISTINCT order_id) AS BIGINT) AS orders_handled, CAST(sum(quantity) AS DECIMAL(28, 4)) AS total_quantity,
       CAST(sum(line_total) AS DECIMAL(19, 4)) AS total_revenue, CAST(((CAST((sum(line_total)) * 10000 AS HUGEINT) * 10000) // NULLIF(CAST((count(*)) * 10000 AS HUGEINT), 0)) * 0.0001 AS DECIMAL(19, 4)) AS avg_order
FROM fact WHERE order_year = 2020 GROUP BY employee_ref, full_name, employee_title
