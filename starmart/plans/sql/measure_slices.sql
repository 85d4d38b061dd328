-- uses: star
SELECT CAST(grouping(customer_country) * 2 + grouping(category_name) AS INTEGER) AS level,
       customer_country AS country, category_name,
       CAST(sum(line_total) AS DECIMAL(19, 4)) AS total_sales, CAST(sum(quantity) AS DECIMAL(28, 4)) AS total_units
FROM fact
GROUP BY ROLLUP (customer_country, category_name)
