-- Runs that first landed after their month closed (month end plus two days).
WITH steps AS (SELECT DISTINCT id, process_run_id, duration FROM step_runs WHERE duration IS NOT NULL),
per_run AS (SELECT process_run_id, sum(CAST(ceil(duration / 60) AS BIGINT)) AS minutes FROM steps GROUP BY 1),
pr AS (SELECT id, any_value(workspace_id) AS workspace_id, any_value(started_at) AS started_at, min(landed_at) AS landed_at
       FROM process_runs WHERE started_at IS NOT NULL GROUP BY id),
ar AS (SELECT id, any_value(workspace_id) AS workspace_id, any_value(started_at) AS started_at, min(landed_at) AS landed_at,
              any_value(duration) AS duration
       FROM assistant_runs WHERE started_at IS NOT NULL GROUP BY id),
late AS (SELECT pr.workspace_id, 'unattended' AS kind, strftime(pr.started_at AT TIME ZONE 'UTC', '%Y-%m') AS month,
                coalesce(p.minutes, 0) AS m
         FROM pr LEFT JOIN per_run p ON p.process_run_id = pr.id
         WHERE pr.landed_at AT TIME ZONE 'UTC' > date_trunc('month', pr.started_at AT TIME ZONE 'UTC') + INTERVAL 1 MONTH + INTERVAL 2 DAY
         UNION ALL
         SELECT workspace_id, 'assistant', strftime(started_at AT TIME ZONE 'UTC', '%Y-%m'),
                coalesce(CAST(ceil(duration / 60) AS BIGINT), 0)
         FROM ar
         WHERE landed_at AT TIME ZONE 'UTC' > date_trunc('month', started_at AT TIME ZONE 'UTC') + INTERVAL 1 MONTH + INTERVAL 2 DAY)
SELECT workspace_id, kind, month, CAST(count(*) AS BIGINT) AS late_runs, CAST(sum(m) AS BIGINT) AS late_minutes
FROM late GROUP BY ALL
