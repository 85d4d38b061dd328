-- uses: star
SELECT full_name, title, orders, revenue, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
FROM (SELECT full_name, employee_title AS title, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(sum(line_total) AS DECIMAL(19, 4)) AS revenue FROM fact GROUP BY full_name, employee_title)
