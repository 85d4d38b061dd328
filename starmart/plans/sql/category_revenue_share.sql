-- uses: star
SELECT category_name, products, units, revenue,
       CASE WHEN sum(revenue) OVER () = 0 THEN NULL
            ELSE CAST(round(CAST(((CAST((revenue) * 10000 AS HUGEINT) * 10000) // NULLIF(CAST((sum(revenue) OVER ()) * 10000 AS HUGEINT), 0)) * 0.0001 AS DECIMAL(19, 4)) * 100, 2) AS DECIMAL(19, 2)) END AS share_pct
FROM (SELECT category_name, CAST(count(DISTINCT product_ref) AS BIGINT) AS products, CAST(sum(quantity) AS DECIMAL(28, 4)) AS units, CAST(sum(line_total) AS DECIMAL(19, 4)) AS revenue
      FROM fact GROUP BY category_name)
