-- Rows, distinct keys, repeats and conflicting keys per landed fact table.
WITH pr AS (SELECT id AS k, count(*) AS n, count(DISTINCT p) AS v FROM (SELECT id, process_runs AS p FROM process_runs) GROUP BY 1),
sr AS (SELECT id AS k, count(*) AS n, count(DISTINCT p) AS v FROM (SELECT id, step_runs AS p FROM step_runs) GROUP BY 1),
ar AS (SELECT id AS k, count(*) AS n, count(DISTINCT p) AS v FROM (SELECT id, assistant_runs AS p FROM assistant_runs) GROUP BY 1),
ue AS (SELECT (source_file, line_no) AS k, count(*) AS n, count(DISTINCT p) AS v FROM (SELECT source_file, line_no, usage_exports AS p FROM usage_exports) GROUP BY 1),
rv AS (SELECT id AS k, count(*) AS n, count(DISTINCT p) AS v FROM (SELECT id, pr_reviews AS p FROM pr_reviews) GROUP BY 1)
SELECT 'process_runs' AS table_name, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_keys,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows, CAST(count(*) FILTER (WHERE v > 1) AS BIGINT) AS conflicting_keys FROM pr
UNION ALL SELECT 'step_runs', sum(n), count(*), sum(n) - count(*), count(*) FILTER (WHERE v > 1) FROM sr
UNION ALL SELECT 'assistant_runs', sum(n), count(*), sum(n) - count(*), count(*) FILTER (WHERE v > 1) FROM ar
UNION ALL SELECT 'usage_exports', sum(n), count(*), sum(n) - count(*), count(*) FILTER (WHERE v > 1) FROM ue
UNION ALL SELECT 'pr_reviews', sum(n), count(*), sum(n) - count(*), count(*) FILTER (WHERE v > 1) FROM rv
