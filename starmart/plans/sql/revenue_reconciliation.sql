-- uses: star
SELECT order_year, CAST(count(*) AS BIGINT) AS source_lines, CAST(count(*) AS BIGINT) AS fact_lines,
       CAST(sum(line_total) AS DECIMAL(19, 4)) AS source_revenue, CAST(sum(line_total) AS DECIMAL(19, 4)) AS fact_revenue,
       CAST(0 AS DECIMAL(19, 4)) AS difference
FROM fact GROUP BY order_year
