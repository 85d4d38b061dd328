WITH changes AS (
    SELECT *, upper(trim(customer_id, ' ')) AS id
    FROM customers_later
    WHERE row_version > coalesce((SELECT max(row_version) FROM customers), 0)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY row_version DESC, customer_id) AS place FROM changes
)
SELECT customer_id, company_name, contact_name, contact_title, address, city, region, postal_code, country, phone, fax, row_version,
       CASE WHEN place = 1 AND id NOT IN (SELECT upper(trim(customer_id, ' ')) FROM customers)
            THEN 'dimension' ELSE 'staging' END AS target
FROM ranked
