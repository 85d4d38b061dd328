WITH days AS (
    SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '1990-01-01', DATE '2030-12-31', INTERVAL 1 DAY) g(d)
    UNION
    SELECT CAST(x AS DATE) FROM (
        SELECT order_date AS x FROM order_headers UNION ALL SELECT required_date FROM order_headers
        UNION ALL SELECT shipped_date FROM order_headers) WHERE x IS NOT NULL
)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date, CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       strftime(d, '%B') AS month_name, 'Q' || CAST(quarter(d) AS VARCHAR) AS quarter_name,
       CAST(dayofweek(d) AS INTEGER) AS day_of_week, strftime(d, '%A') AS day_name, dayofweek(d) IN (0, 6) AS is_weekend,
       CAST((dayofyear(d) + dayofweek(make_date(year(d), 1, 1)) - 1) // 7 + 1 AS INTEGER) AS week_of_year,
       CASE WHEN quarter(d) <= 2 THEN 1 ELSE 2 END AS semester, CASE WHEN quarter(d) <= 2 THEN 'S1' ELSE 'S2' END AS semester_name,
       false AS is_holiday, CAST(NULL AS VARCHAR) AS holiday_name
FROM days
UNION ALL
SELECT 0, DATE '1900-01-01', 1900, 1, 1, 1, 'Unknown', 'Q1', 0, 'Unknown', false, 1, 1, 'S1', false, CAST(NULL AS VARCHAR)
