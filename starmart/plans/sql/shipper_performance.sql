-- uses: star
SELECT shipper_name, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(sum(freight) AS DECIMAL(19, 4)) AS total_freight,
       CAST(((CAST((sum(freight)) * 10000 AS HUGEINT) * 10000) // NULLIF(CAST((count(*)) * 10000 AS HUGEINT), 0)) * 0.0001 AS DECIMAL(19, 4)) AS avg_freight, CAST(sum(line_total) AS DECIMAL(19, 4)) AS revenue
FROM fact GROUP BY shipper_name
