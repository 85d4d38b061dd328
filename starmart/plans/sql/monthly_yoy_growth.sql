-- uses: star
SELECT year, month, revenue, prior_revenue,
       CASE WHEN prior_revenue IS NULL OR prior_revenue = 0 THEN NULL
            ELSE CAST(round((revenue - prior_revenue) * 100 / prior_revenue, 2) AS DECIMAL(19, 2)) END AS growth_pct
FROM (SELECT year, month, revenue, lag(revenue) OVER (PARTITION BY month ORDER BY year) AS prior_revenue
      FROM (SELECT year, month, CAST(sum(line_total) AS DECIMAL(19, 4)) AS revenue FROM dated GROUP BY year, month))
