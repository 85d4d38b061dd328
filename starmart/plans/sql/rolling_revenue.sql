-- uses: star
SELECT m.year, m.month, m.revenue, CAST(sum(w.revenue) AS DECIMAL(19, 4)) AS rolling_sum,
       CAST(((CAST((sum(w.revenue)) * 10000 AS HUGEINT) * 10000) // NULLIF(CAST((count(*)) * 10000 AS HUGEINT), 0)) * 0.0001 AS DECIMAL(19, 4)) AS rolling_avg, CAST(count(*) AS INTEGER) AS months_in_window
FROM (SELECT year, month, year * 12 + month AS mi, CAST(sum(line_total) AS DECIMAL(19, 4)) AS revenue FROM dated GROUP BY year, month) m
JOIN (SELECT year * 12 + month AS mi, CAST(sum(line_total) AS DECIMAL(19, 4)) AS revenue FROM dated GROUP BY year, month) w
  ON w.mi BETWEEN m.mi - 2 AND m.mi
GROUP BY m.year, m.month, m.revenue
