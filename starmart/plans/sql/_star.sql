-- Star schema rebuilt from the source tables in plain SQL: the fact lines of a
-- full load and the dimension attributes they resolve to. Prefixed to every
-- reference query marked "uses: star".
WITH
src_lines AS (
    SELECT DISTINCT order_id, product_id, unit_price, quantity, discount FROM order_details
),
src_cust AS (
    SELECT upper(trim(customer_id)) AS cid, company_name, contact_name, city, country, phone FROM customers
),
src_cust_dup AS (
    SELECT cid FROM src_cust WHERE cid IS NOT NULL GROUP BY cid HAVING count(*) > 1
),
dim_customer AS (
    SELECT * FROM src_cust
    WHERE cid IS NOT NULL AND trim(cid) <> ''
      AND cid NOT IN (SELECT cid FROM src_cust_dup)
      AND company_name IS NOT NULL AND trim(company_name) <> ''
      AND (country IS NULL OR upper(rtrim(country)) IN (
          'ARGENTINA', 'AUSTRIA', 'BELGIUM', 'BRAZIL', 'CANADA', 'DENMARK', 'FINLAND', 'FRANCE', 'GERMANY',
          'IRELAND', 'ITALY', 'MEXICO', 'NETHERLANDS', 'NORWAY', 'POLAND', 'PORTUGAL', 'SPAIN', 'SWEDEN',
          'SWITZERLAND', 'UK', 'USA', 'VENEZUELA'))
      AND (phone IS NULL OR regexp_matches(phone, '[0-9]'))
),
dim_product AS (
    SELECT p.product_id, p.product_name,
           coalesce(c.category_name, 'Unknown') AS category_name,
           coalesce(s.company_name, 'Unknown') AS supplier_name,
           coalesce(p.discontinued, false) AS discontinued
    FROM products p
    LEFT JOIN categories c ON p.category_id = c.category_id
    LEFT JOIN suppliers s ON p.supplier_id = s.supplier_id
),
dim_employee AS (
    SELECT employee_id, first_name || ' ' || last_name AS full_name, title, country FROM employees
),
fact AS (
    SELECT
        l.order_id, l.product_id,
        coalesce(dc.cid, 'UNK') AS customer_id,
        coalesce(dc.company_name, 'Unknown') AS customer_name,
        CASE WHEN dc.cid IS NULL THEN NULL ELSE dc.city END AS customer_city,
        CASE WHEN dc.cid IS NULL THEN NULL ELSE dc.country END AS customer_country,
        coalesce(dp.product_id, -1) AS product_ref,
        coalesce(dp.product_name, 'Unknown') AS product_name,
        coalesce(dp.category_name, 'Unknown') AS category_name,
        coalesce(dp.supplier_name, 'Unknown') AS supplier_name,
        coalesce(dp.discontinued, false) AS discontinued,
        coalesce(de.employee_id, -1) AS employee_ref,
        coalesce(de.full_name, 'Unknown') AS full_name,
        de.title AS employee_title,
        de.country AS employee_country,
        coalesce(sh.shipper_id, -1) AS shipper_ref,
        coalesce(sh.company_name, 'Unknown') AS shipper_name,
        CASE WHEN CAST(o.order_date AS DATE) BETWEEN DATE '1990-01-01' AND DATE '2030-12-31'
             THEN CAST(strftime(o.order_date, '%Y%m%d') AS INTEGER) ELSE 0 END AS date_key_order,
        CASE WHEN CAST(o.required_date AS DATE) BETWEEN DATE '1990-01-01' AND DATE '2030-12-31'
             THEN CAST(strftime(o.required_date, '%Y%m%d') AS INTEGER) ELSE 0 END AS date_key_required,
        CASE WHEN CAST(o.shipped_date AS DATE) BETWEEN DATE '1990-01-01' AND DATE '2030-12-31'
             THEN CAST(strftime(o.shipped_date, '%Y%m%d') AS INTEGER) ELSE 0 END AS date_key_shipped,
        CAST(year(o.order_date) AS INTEGER) AS order_year,
        CAST(l.quantity AS DECIMAL(18, 4)) AS quantity,
        l.unit_price, l.discount,
        coalesce(o.freight, 0) AS freight,
        round(CAST(l.quantity AS DECIMAL(10, 0)) * l.unit_price * CAST(1 - l.discount AS DECIMAL(6, 4)), 4) AS line_total,
        CAST(l.discount AS DECIMAL(5, 4)) * l.unit_price * CAST(l.quantity AS DECIMAL(10, 0)) AS discount_exact
    FROM src_lines l
    JOIN order_headers o ON o.order_id = l.order_id
    LEFT JOIN dim_customer dc ON dc.cid = upper(trim(o.customer_id))
    LEFT JOIN dim_product dp ON dp.product_id = l.product_id
    LEFT JOIN dim_employee de ON de.employee_id = o.employee_id
    LEFT JOIN shippers sh ON sh.shipper_id = o.ship_via
),
dated AS (
    SELECT *, CAST(date_key_order // 10000 AS INTEGER) AS year,
           CAST((date_key_order // 100) % 100 AS INTEGER) AS month
    FROM fact WHERE date_key_order > 0
)
