SELECT 'categories' AS table_name, 'category_id' AS column_name, CAST(count(*) FILTER (WHERE category_id IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM categories
UNION ALL
SELECT 'categories' AS table_name, 'category_name' AS column_name, CAST(count(*) FILTER (WHERE category_name IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(category_name) > 15) AS BIGINT) AS length_violations FROM categories
UNION ALL
SELECT 'categories' AS table_name, 'created_date' AS column_name, CAST(count(*) FILTER (WHERE created_date IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM categories
UNION ALL
SELECT 'categories' AS table_name, 'updated_date' AS column_name, CAST(count(*) FILTER (WHERE updated_date IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM categories
UNION ALL
SELECT 'shippers' AS table_name, 'company_name' AS column_name, CAST(count(*) FILTER (WHERE company_name IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(company_name) > 40) AS BIGINT) AS length_violations FROM shippers
UNION ALL
SELECT 'shippers' AS table_name, 'created_date' AS column_name, CAST(count(*) FILTER (WHERE created_date IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM shippers
UNION ALL
SELECT 'shippers' AS table_name, 'phone' AS column_name, CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(phone) > 24) AS BIGINT) AS length_violations FROM shippers
UNION ALL
SELECT 'shippers' AS table_name, 'shipper_id' AS column_name, CAST(count(*) FILTER (WHERE shipper_id IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM shippers
UNION ALL
SELECT 'shippers' AS table_name, 'updated_date' AS column_name, CAST(count(*) FILTER (WHERE updated_date IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM shippers
UNION ALL
SELECT 'customer_demographics' AS table_name, 'customer_type_id' AS column_name, CAST(count(*) FILTER (WHERE customer_type_id IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(customer_type_id) > 10) AS BIGINT) AS length_violations FROM customer_demographics
UNION ALL
SELECT 'territories' AS table_name, 'created_date' AS column_name, CAST(count(*) FILTER (WHERE created_date IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM territories
UNION ALL
SELECT 'territories' AS table_name, 'region_id' AS column_name, CAST(count(*) FILTER (WHERE region_id IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM territories
UNION ALL
SELECT 'territories' AS table_name, 'territory_description' AS column_name, CAST(count(*) FILTER (WHERE territory_description IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(territory_description) > 50) AS BIGINT) AS length_violations FROM territories
UNION ALL
SELECT 'territories' AS table_name, 'territory_id' AS column_name, CAST(count(*) FILTER (WHERE territory_id IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(territory_id) > 20) AS BIGINT) AS length_violations FROM territories
UNION ALL
SELECT 'territories' AS table_name, 'updated_date' AS column_name, CAST(count(*) FILTER (WHERE updated_date IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM territories
UNION ALL
SELECT 'suppliers' AS table_name, 'address' AS column_name, CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(address) > 60) AS BIGINT) AS length_violations FROM suppliers
UNION ALL
SELECT 'suppliers' AS table_name, 'city' AS column_name, CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(city) > 15) AS BIGINT) AS length_violations FROM suppliers
UNION ALL
SELECT 'suppliers' AS table_name, 'company_name' AS column_name, CAST(count(*) FILTER (WHERE company_name IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(company_name) > 40) AS BIGINT) AS length_violations FROM suppliers
UNION ALL
SELECT 'suppliers' AS table_name, 'contact_name' AS column_name, CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(contact_name) > 30) AS BIGINT) AS length_violations FROM suppliers
UNION ALL
SELECT 'suppliers' AS table_name, 'contact_title' AS column_name, CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(contact_title) > 30) AS BIGINT) AS length_violations FROM suppliers
UNION ALL
SELECT 'suppliers' AS table_name, 'country' AS column_name, CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(country) > 15) AS BIGINT) AS length_violations FROM suppliers
UNION ALL
SELECT 'suppliers' AS table_name, 'created_date' AS column_name, CAST(count(*) FILTER (WHERE created_date IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM suppliers
UNION ALL
SELECT 'suppliers' AS table_name, 'fax' AS column_name, CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(fax) > 24) AS BIGINT) AS length_violations FROM suppliers
UNION ALL
SELECT 'suppliers' AS table_name, 'phone' AS column_name, CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(phone) > 24) AS BIGINT) AS length_violations FROM suppliers
UNION ALL
SELECT 'suppliers' AS table_name, 'postal_code' AS column_name, CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(postal_code) > 10) AS BIGINT) AS length_violations FROM suppliers
UNION ALL
SELECT 'suppliers' AS table_name, 'region' AS column_name, CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(region) > 15) AS BIGINT) AS length_violations FROM suppliers
UNION ALL
SELECT 'suppliers' AS table_name, 'supplier_id' AS column_name, CAST(count(*) FILTER (WHERE supplier_id IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM suppliers
UNION ALL
SELECT 'suppliers' AS table_name, 'updated_date' AS column_name, CAST(count(*) FILTER (WHERE updated_date IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM suppliers
UNION ALL
SELECT 'products' AS table_name, 'created_date' AS column_name, CAST(count(*) FILTER (WHERE created_date IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'discontinued' AS column_name, CAST(count(*) FILTER (WHERE discontinued IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name' AS column_name, CAST(count(*) FILTER (WHERE product_name IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(product_name) > 40) AS BIGINT) AS length_violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'quantity_per_unit' AS column_name, CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(quantity_per_unit) > 20) AS BIGINT) AS length_violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'updated_date' AS column_name, CAST(count(*) FILTER (WHERE updated_date IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM products
UNION ALL
SELECT 'customers' AS table_name, 'address' AS column_name, CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(address) > 60) AS BIGINT) AS length_violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'city' AS column_name, CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(city) > 15) AS BIGINT) AS length_violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'company_name' AS column_name, CAST(count(*) FILTER (WHERE company_name IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(company_name) > 40) AS BIGINT) AS length_violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'contact_name' AS column_name, CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(contact_name) > 30) AS BIGINT) AS length_violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'contact_title' AS column_name, CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(contact_title) > 30) AS BIGINT) AS length_violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'country' AS column_name, CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(country) > 15) AS BIGINT) AS length_violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'created_date' AS column_name, CAST(count(*) FILTER (WHERE created_date IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(customer_id) > 5) AS BIGINT) AS length_violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'fax' AS column_name, CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(fax) > 24) AS BIGINT) AS length_violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'phone' AS column_name, CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(phone) > 24) AS BIGINT) AS length_violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'postal_code' AS column_name, CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(postal_code) > 10) AS BIGINT) AS length_violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'region' AS column_name, CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(region) > 15) AS BIGINT) AS length_violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'updated_date' AS column_name, CAST(count(*) FILTER (WHERE updated_date IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM customers
UNION ALL
SELECT 'customer_customer_demo' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(customer_id) > 5) AS BIGINT) AS length_violations FROM customer_customer_demo
UNION ALL
SELECT 'customer_customer_demo' AS table_name, 'customer_type_id' AS column_name, CAST(count(*) FILTER (WHERE customer_type_id IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(customer_type_id) > 10) AS BIGINT) AS length_violations FROM customer_customer_demo
UNION ALL
SELECT 'employees' AS table_name, 'address' AS column_name, CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(address) > 60) AS BIGINT) AS length_violations FROM employees
UNION ALL
SELECT 'employees' AS table_name, 'city' AS column_name, CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(city) > 15) AS BIGINT) AS length_violations FROM employees
UNION ALL
SELECT 'employees' AS table_name, 'country' AS column_name, CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(country) > 15) AS BIGINT) AS length_violations FROM employees
UNION ALL
SELECT 'employees' AS table_name, 'created_date' AS column_name, CAST(count(*) FILTER (WHERE created_date IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM employees
UNION ALL
SELECT 'employees' AS table_name, 'employee_id' AS column_name, CAST(count(*) FILTER (WHERE employee_id IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM employees
UNION ALL
SELECT 'employees' AS table_name, 'extension' AS column_name, CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(extension) > 4) AS BIGINT) AS length_violations FROM employees
UNION ALL
SELECT 'employees' AS table_name, 'first_name' AS column_name, CAST(count(*) FILTER (WHERE first_name IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(first_name) > 10) AS BIGINT) AS length_violations FROM employees
UNION ALL
SELECT 'employees' AS table_name, 'home_phone' AS column_name, CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(home_phone) > 24) AS BIGINT) AS length_violations FROM employees
UNION ALL
SELECT 'employees' AS table_name, 'last_name' AS column_name, CAST(count(*) FILTER (WHERE last_name IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(last_name) > 20) AS BIGINT) AS length_violations FROM employees
UNION ALL
SELECT 'employees' AS table_name, 'photo_path' AS column_name, CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(photo_path) > 255) AS BIGINT) AS length_violations FROM employees
UNION ALL
SELECT 'employees' AS table_name, 'postal_code' AS column_name, CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(postal_code) > 10) AS BIGINT) AS length_violations FROM employees
UNION ALL
SELECT 'employees' AS table_name, 'region' AS column_name, CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(region) > 15) AS BIGINT) AS length_violations FROM employees
UNION ALL
SELECT 'employees' AS table_name, 'title' AS column_name, CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(title) > 30) AS BIGINT) AS length_violations FROM employees
UNION ALL
SELECT 'employees' AS table_name, 'title_of_courtesy' AS column_name, CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(title_of_courtesy) > 25) AS BIGINT) AS length_violations FROM employees
UNION ALL
SELECT 'employees' AS table_name, 'updated_date' AS column_name, CAST(count(*) FILTER (WHERE updated_date IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM employees
UNION ALL
SELECT 'employee_territories' AS table_name, 'employee_id' AS column_name, CAST(count(*) FILTER (WHERE employee_id IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM employee_territories
UNION ALL
SELECT 'employee_territories' AS table_name, 'territory_id' AS column_name, CAST(count(*) FILTER (WHERE territory_id IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(territory_id) > 20) AS BIGINT) AS length_violations FROM employee_territories
UNION ALL
SELECT 'order_headers' AS table_name, 'created_date' AS column_name, CAST(count(*) FILTER (WHERE created_date IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'customer_id' AS column_name, CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(customer_id) > 5) AS BIGINT) AS length_violations FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'ship_address' AS column_name, CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(ship_address) > 60) AS BIGINT) AS length_violations FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'ship_city' AS column_name, CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(ship_city) > 15) AS BIGINT) AS length_violations FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'ship_country' AS column_name, CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(ship_country) > 15) AS BIGINT) AS length_violations FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'ship_name' AS column_name, CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(ship_name) > 40) AS BIGINT) AS length_violations FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'ship_postal_code' AS column_name, CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(ship_postal_code) > 10) AS BIGINT) AS length_violations FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'ship_region' AS column_name, CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(ship_region) > 15) AS BIGINT) AS length_violations FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'updated_date' AS column_name, CAST(count(*) FILTER (WHERE updated_date IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM order_headers
UNION ALL
SELECT 'order_details' AS table_name, 'created_date' AS column_name, CAST(count(*) FILTER (WHERE created_date IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM order_details
UNION ALL
SELECT 'order_details' AS table_name, 'discount' AS column_name, CAST(count(*) FILTER (WHERE discount IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM order_details
UNION ALL
SELECT 'order_details' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM order_details
UNION ALL
SELECT 'order_details' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM order_details
UNION ALL
SELECT 'order_details' AS table_name, 'quantity' AS column_name, CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM order_details
UNION ALL
SELECT 'order_details' AS table_name, 'unit_price' AS column_name, CAST(count(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM order_details
UNION ALL
SELECT 'order_details' AS table_name, 'updated_date' AS column_name, CAST(count(*) FILTER (WHERE updated_date IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS length_violations FROM order_details
