-- Minutes per unattended run: each distinct step rounded up to a minute, then summed.
WITH runs AS (SELECT DISTINCT id, workspace_id FROM process_runs),
steps AS (SELECT DISTINCT id, process_run_id, duration FROM step_runs WHERE duration IS NOT NULL),
per_run AS (SELECT process_run_id, count(*) AS steps, sum(CAST(ceil(duration / 60) AS BIGINT)) AS minutes
            FROM steps GROUP BY process_run_id)
SELECT r.id AS run_id, r.workspace_id, CAST(coalesce(p.steps, 0) AS BIGINT) AS steps,
       CAST(coalesce(p.minutes, 0) AS BIGINT) AS minutes
FROM runs r LEFT JOIN per_run p ON p.process_run_id = r.id
