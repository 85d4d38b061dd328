-- uses: star
SELECT shipper_ref AS shipper_id, shipper_name AS company_name, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(sum(quantity) AS DECIMAL(28, 4)) AS units, CAST(sum(line_total) AS DECIMAL(19, 4)) AS revenue,
       CAST(sum(freight) AS DECIMAL(19, 4)) AS total_freight, CAST(((CAST((sum(freight)) * 10000 AS HUGEINT) * 10000) // NULLIF(CAST((count(*)) * 10000 AS HUGEINT), 0)) * 0.0001 AS DECIMAL(19, 4)) AS avg_freight
FROM fact GROUP BY shipper_ref, shipper_name
