SELECT d AS full_date, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, strftime(d, '%B') AS month_name, 'Q' || CAST(quarter(d) AS VARCHAR) AS quarter_name,
       CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, strftime(d, '%A') AS day_name, dayofweek(d) IN (0, 6) AS is_weekend,
       CAST((dayofyear(d) + dayofweek(make_date(year(d), 1, 1)) - 1) // 7 + 1 AS INTEGER) AS week_of_year,
       CASE WHEN month(d) <= 6 THEN 1 ELSE 2 END AS semester, CASE WHEN month(d) <= 6 THEN 'H1' ELSE 'H2' END AS semester_name,
       false AS is_holiday, CAST(NULL AS VARCHAR) AS holiday_name
FROM (SELECT DISTINCT CAST(x AS DATE) AS d FROM (
        SELECT order_date AS x FROM order_headers UNION ALL SELECT required_date FROM order_headers
        UNION ALL SELECT shipped_date FROM order_headers) WHERE x IS NOT NULL)
