-- uses: star
SELECT cohort_year, active_year, CAST(count(*) AS BIGINT) AS customers
FROM (SELECT customer_id, year AS active_year, min(year) OVER (PARTITION BY customer_id) AS cohort_year
      FROM (SELECT DISTINCT customer_id, year FROM dated WHERE customer_id <> 'UNK'))
GROUP BY cohort_year, active_year
