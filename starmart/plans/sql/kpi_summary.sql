-- uses: star
SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(count(DISTINCT product_ref) AS BIGINT) AS products, CAST(sum(line_total) AS DECIMAL(19, 4)) AS revenue, CAST(sum(freight) AS DECIMAL(19, 4)) AS freight,
       CAST(round(sum(discount_exact), 4) AS DECIMAL(19, 4)) AS discount_amount, CAST(((CAST((sum(line_total)) * 10000 AS HUGEINT) * 10000) // NULLIF(CAST((count(*)) * 10000 AS HUGEINT), 0)) * 0.0001 AS DECIMAL(19, 4)) AS avg_line, CAST(sum(quantity) AS DECIMAL(28, 4)) AS units,
       CAST(strptime(CAST(min(date_key_order) AS VARCHAR), '%Y%m%d') AS DATE) AS first_date,
       CAST(strptime(CAST(max(date_key_order) AS VARCHAR), '%Y%m%d') AS DATE) AS last_date
FROM dated
