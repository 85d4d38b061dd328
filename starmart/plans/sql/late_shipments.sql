-- uses: star
SELECT shipper_id, company_name, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE days_late > 0) AS BIGINT) AS late_orders,
       CAST(((CAST((sum(CASE WHEN days_late > 0 THEN days_late END)) * 10000 AS HUGEINT) * 10000) // NULLIF(CAST((count(*) FILTER (WHERE days_late > 0)) * 10000 AS HUGEINT), 0)) * 0.0001 AS DECIMAL(19, 4)) AS avg_days_late
FROM (SELECT DISTINCT order_id, shipper_ref AS shipper_id, shipper_name AS company_name,
             date_diff('day', strptime(CAST(date_key_required AS VARCHAR), '%Y%m%d'), strptime(CAST(date_key_shipped AS VARCHAR), '%Y%m%d')) AS days_late
      FROM fact WHERE date_key_required > 0 AND date_key_shipped > 0)
GROUP BY shipper_id, company_name
