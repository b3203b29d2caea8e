-- Exact distinct processes and runs per workspace and month (the job estimates the first).
WITH r AS (SELECT DISTINCT id, workspace_id, process.id AS process_id, started_at FROM process_runs WHERE started_at IS NOT NULL)
SELECT workspace_id, strftime(started_at AT TIME ZONE 'UTC', '%Y-%m') AS month,
       CAST(count(DISTINCT process_id) AS DOUBLE) AS active_processes, CAST(count(*) AS BIGINT) AS runs
FROM r GROUP BY ALL
