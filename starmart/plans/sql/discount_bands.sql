-- uses: star
SELECT discount_band, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(sum(line_total) AS DECIMAL(19, 4)) AS revenue, CAST(round(sum(discount_exact), 4) AS DECIMAL(19, 4)) AS discount_amount
FROM (SELECT *, CASE WHEN discount = 0 THEN 'No Discount'
                     WHEN discount BETWEEN 0.01 AND 0.05 THEN '1%-5%'
                     WHEN discount BETWEEN 0.06 AND 0.10 THEN '6%-10%'
                     WHEN discount BETWEEN 0.11 AND 0.20 THEN '11%-20%'
                     ELSE '> 20%' END AS discount_band FROM fact)
GROUP BY discount_band
