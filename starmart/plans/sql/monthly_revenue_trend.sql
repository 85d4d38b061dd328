-- uses: star
SELECT year, month, strftime(make_date(year, month, 1), '%B') AS month_name, CAST((month + 2) // 3 AS INTEGER) AS quarter,
       CAST(sum(line_total) AS DECIMAL(19, 4)) AS revenue, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(sum(quantity) AS DECIMAL(28, 4)) AS units, CAST(((CAST((sum(line_total)) * 10000 AS HUGEINT) * 10000) // NULLIF(CAST((count(*)) * 10000 AS HUGEINT), 0)) * 0.0001 AS DECIMAL(19, 4)) AS avg_line
FROM dated GROUP BY year, month
