WITH RECURSIVE
e AS (SELECT x.employee_id, CASE WHEN p.employee_id IS NULL THEN NULL ELSE x.reports_to END AS parent
      FROM employees x LEFT JOIN employees p ON p.employee_id = x.reports_to),
walk AS (
    SELECT employee_id AS start, employee_id AS node, parent, 0 AS steps FROM e
    UNION ALL
    SELECT w.start, e.employee_id, e.parent, w.steps + 1 FROM walk w JOIN e ON e.employee_id = w.parent
    WHERE w.steps <= (SELECT count(*) FROM e)
),
tops AS (SELECT start, node AS top_manager_id, steps AS depth FROM walk WHERE parent IS NULL),
direct AS (SELECT reports_to AS employee_id, count(*) AS n FROM employees WHERE reports_to IS NOT NULL GROUP BY reports_to),
below AS (SELECT w.node AS employee_id, count(DISTINCT w.start) AS n FROM walk w
          WHERE w.steps > 0 AND w.start IN (SELECT start FROM tops) GROUP BY w.node)
SELECT e.employee_id, t.top_manager_id, CAST(t.depth AS INTEGER) AS depth, CAST(coalesce(d.n, 0) AS BIGINT) AS direct_reports,
       CAST(CASE WHEN t.start IS NULL THEN NULL ELSE coalesce(b.n, 0) END AS BIGINT) AS all_reports
FROM e LEFT JOIN tops t ON t.start = e.employee_id LEFT JOIN direct d ON d.employee_id = e.employee_id
LEFT JOIN below b ON b.employee_id = e.employee_id
