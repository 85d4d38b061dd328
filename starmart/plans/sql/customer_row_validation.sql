WITH c AS (SELECT upper(trim(customer_id)) AS customer_id, company_name, country, phone FROM customers),
dup AS (SELECT customer_id FROM c WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1),
m AS (
    SELECT c.customer_id, concat_ws(' | ',
        CASE WHEN c.customer_id IS NULL OR trim(c.customer_id) = '' THEN 'NULL CustomerID' END,
        CASE WHEN c.customer_id IN (SELECT customer_id FROM dup) THEN 'Duplicate CustomerID in staging' END,
        CASE WHEN c.company_name IS NULL OR trim(c.company_name) = '' THEN 'Missing CompanyName' END,
        CASE WHEN c.country IS NOT NULL AND upper(rtrim(c.country)) NOT IN (
            'ARGENTINA', 'AUSTRIA', 'BELGIUM', 'BRAZIL', 'CANADA', 'DENMARK', 'FINLAND', 'FRANCE', 'GERMANY',
            'IRELAND', 'ITALY', 'MEXICO', 'NETHERLANDS', 'NORWAY', 'POLAND', 'PORTUGAL', 'SPAIN', 'SWEDEN',
            'SWITZERLAND', 'UK', 'USA', 'VENEZUELA') THEN 'Invalid or unrecognized Country value: ' || c.country END,
        CASE WHEN c.phone IS NOT NULL AND NOT regexp_matches(c.phone, '[0-9]') THEN 'Phone has no digits: ' || c.phone END
    ) AS msg
    FROM c
)
SELECT customer_id, msg = '' AS is_valid, nullif(msg, '') AS validation_message FROM m
