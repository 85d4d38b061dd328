-- uses: star
SELECT reference, CAST(count(*) FILTER (WHERE hit) AS BIGINT) AS lines,
       CAST(coalesce(sum(line_total) FILTER (WHERE hit), 0) AS DECIMAL(19, 4)) AS revenue,
       CAST(count(*) AS BIGINT) AS all_lines
FROM (
    SELECT 'customer' AS reference, customer_id = 'UNK' AS hit, line_total FROM fact
    UNION ALL SELECT 'product', product_ref = -1, line_total FROM fact
    UNION ALL SELECT 'employee', employee_ref = -1, line_total FROM fact
    UNION ALL SELECT 'shipper', shipper_ref = -1, line_total FROM fact
    UNION ALL SELECT 'order_date', date_key_order = 0, line_total FROM fact
    UNION ALL SELECT 'required_date', date_key_required = 0, line_total FROM fact
    UNION ALL SELECT 'shipped_date', date_key_shipped = 0, line_total FROM fact
)
GROUP BY reference
