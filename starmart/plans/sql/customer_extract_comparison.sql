WITH earlier AS (
    SELECT *, upper(trim(customer_id, ' ')) AS id FROM customers
    QUALIFY row_number() OVER (PARTITION BY upper(trim(customer_id, ' ')) ORDER BY row_version DESC, customer_id) = 1
),
later AS (
    SELECT *, upper(trim(customer_id, ' ')) AS id FROM customers_later
    QUALIFY row_number() OVER (PARTITION BY upper(trim(customer_id, ' ')) ORDER BY row_version DESC, customer_id) = 1
),
compared AS (
    SELECT coalesce(b.id, a.id) AS customer_id, b.id IS NULL AS is_new, a.id IS NULL AS is_gone,
           b.row_version AS version_before, a.row_version AS version_after,
           CASE WHEN a.id IS NULL OR b.id IS NULL THEN [] ELSE [x FOR x IN [
           CASE WHEN upper(rtrim(coalesce(b.company_name, ''), ' ')) <> upper(rtrim(coalesce(a.company_name, ''), ' ')) THEN 'company_name' END,
           CASE WHEN upper(rtrim(coalesce(b.contact_name, ''), ' ')) <> upper(rtrim(coalesce(a.contact_name, ''), ' ')) THEN 'contact_name' END,
           CASE WHEN upper(rtrim(coalesce(b.contact_title, ''), ' ')) <> upper(rtrim(coalesce(a.contact_title, ''), ' ')) THEN 'contact_title' END,
           CASE WHEN upper(rtrim(coalesce(b.address, ''), ' ')) <> upper(rtrim(coalesce(a.address, ''), ' ')) THEN 'address' END,
           CASE WHEN upper(rtrim(coalesce(b.city, ''), ' ')) <> upper(rtrim(coalesce(a.city, ''), ' ')) THEN 'city' END,
           CASE WHEN upper(rtrim(coalesce(b.region, ''), ' ')) <> upper(rtrim(coalesce(a.region, ''), ' ')) THEN 'region' END,
           CASE WHEN upper(rtrim(coalesce(b.postal_code, ''), ' ')) <> upper(rtrim(coalesce(a.postal_code, ''), ' ')) THEN 'postal_code' END,
           CASE WHEN upper(rtrim(coalesce(b.country, ''), ' ')) <> upper(rtrim(coalesce(a.country, ''), ' ')) THEN 'country' END,
           CASE WHEN upper(rtrim(coalesce(b.phone, ''), ' ')) <> upper(rtrim(coalesce(a.phone, ''), ' ')) THEN 'phone' END,
           CASE WHEN upper(rtrim(coalesce(b.fax, ''), ' ')) <> upper(rtrim(coalesce(a.fax, ''), ' ')) THEN 'fax' END] IF x IS NOT NULL] END AS changed_columns,
           (b.customer_id IS DISTINCT FROM a.customer_id
              OR b.company_name IS DISTINCT FROM a.company_name
              OR b.contact_name IS DISTINCT FROM a.contact_name
              OR b.contact_title IS DISTINCT FROM a.contact_title
              OR b.address IS DISTINCT FROM a.address
              OR b.city IS DISTINCT FROM a.city
              OR b.region IS DISTINCT FROM a.region
              OR b.postal_code IS DISTINCT FROM a.postal_code
              OR b.country IS DISTINCT FROM a.country
              OR b.phone IS DISTINCT FROM a.phone
              OR b.fax IS DISTINCT FROM a.fax) AS respelled
    FROM earlier AS b FULL JOIN later AS a ON b.id = a.id
)
SELECT customer_id,
       CASE WHEN is_new THEN 'added' WHEN is_gone THEN 'deleted' WHEN len(changed_columns) > 0 THEN 'changed'
            WHEN respelled THEN 'respelled' WHEN version_before <> version_after THEN 'resaved'
            ELSE 'unchanged' END AS status,
       changed_columns, version_before, version_after
FROM compared
