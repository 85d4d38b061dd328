-- uses: star
SELECT date_key_order AS date_key,
       CASE WHEN date_key_order > 0 THEN CAST(date_key_order // 10000 AS INTEGER) ELSE 1900 END AS year,
       CASE WHEN date_key_order > 0 THEN CAST(((date_key_order // 100) % 100 + 2) // 3 AS INTEGER) ELSE 1 END AS quarter,
       CASE WHEN date_key_order > 0 THEN CAST((date_key_order // 100) % 100 AS INTEGER) ELSE 1 END AS month,
       CASE WHEN date_key_order > 0 THEN strftime(strptime(CAST(date_key_order AS VARCHAR), '%Y%m%d'), '%B')
            ELSE 'Unknown' END AS month_name,
       CASE WHEN date_key_order > 0 THEN 'Q' || CAST(((date_key_order // 100) % 100 + 2) // 3 AS VARCHAR)
            ELSE 'Q1' END AS quarter_name,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(quantity) AS DECIMAL(28, 4)) AS units,
       CAST(sum(line_total) AS DECIMAL(19, 4)) AS revenue,
       CAST(((CAST(sum(line_total) * 10000 AS HUGEINT) * 10000) // NULLIF(CAST(count(*) * 10000 AS HUGEINT), 0)) * 0.0001
            AS DECIMAL(19, 4)) AS avg_line,
       CAST(sum(freight) AS DECIMAL(19, 4)) AS freight,
       CAST(round(sum(discount_exact), 4) AS DECIMAL(19, 4)) AS discount_amount
FROM fact GROUP BY date_key_order
