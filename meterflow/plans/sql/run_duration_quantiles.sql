-- Exact lower median and 95th percentile of run minutes per process.
WITH steps AS (SELECT DISTINCT id, process_run_id, duration FROM step_runs WHERE duration IS NOT NULL),
per_run AS (SELECT process_run_id, sum(CAST(ceil(duration / 60) AS BIGINT)) AS minutes FROM steps GROUP BY 1),
metered AS (SELECT r.id AS run_id, r.workspace_id, r.process.id AS process_id, r.started_at,
                   CAST(coalesce(p.minutes, 0) AS BIGINT) AS minutes
            FROM (SELECT DISTINCT id, workspace_id, process, started_at FROM process_runs) r
            LEFT JOIN per_run p ON p.process_run_id = r.id)
SELECT process_id, CAST(count(*) AS BIGINT) AS runs,
       CAST(quantile_disc(minutes, 0.5) AS DOUBLE) AS p50_minutes, CAST(quantile_disc(minutes, 0.95) AS DOUBLE) AS p95_minutes
FROM metered WHERE process_id IS NOT NULL GROUP BY process_id
