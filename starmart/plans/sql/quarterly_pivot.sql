-- uses: star
SELECT year,
       CAST(sum(CASE WHEN (month + 2) // 3 = 1 THEN line_total ELSE 0 END) AS DECIMAL(19, 4)) AS q1,
       CAST(sum(CASE WHEN (month + 2) // 3 = 2 THEN line_total ELSE 0 END) AS DECIMAL(19, 4)) AS q2,
       CAST(sum(CASE WHEN (month + 2) // 3 = 3 THEN line_total ELSE 0 END) AS DECIMAL(19, 4)) AS q3,
       CAST(sum(CASE WHEN (month + 2) // 3 = 4 THEN line_total ELSE 0 END) AS DECIMAL(19, 4)) AS q4,
       CAST(sum(line_total) AS DECIMAL(19, 4)) AS total
FROM dated GROUP BY year
