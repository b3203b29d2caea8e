-- Minutes per workspace and month over the whole history.
WITH steps AS (SELECT DISTINCT id, process_run_id, duration FROM step_runs WHERE duration IS NOT NULL),
per_run AS (SELECT process_run_id, sum(CAST(ceil(duration / 60) AS BIGINT)) AS minutes FROM steps GROUP BY 1),
metered AS (SELECT r.id AS run_id, r.workspace_id, r.process.id AS process_id, r.started_at,
                   CAST(coalesce(p.minutes, 0) AS BIGINT) AS minutes
            FROM (SELECT DISTINCT id, workspace_id, process, started_at FROM process_runs) r
            LEFT JOIN per_run p ON p.process_run_id = r.id),
u AS (SELECT workspace_id, strftime(started_at AT TIME ZONE 'UTC', '%Y-%m') AS month, sum(minutes) AS m
      FROM metered WHERE started_at IS NOT NULL GROUP BY ALL),
a AS (SELECT workspace_id, strftime(started_at AT TIME ZONE 'UTC', '%Y-%m') AS month,
             coalesce(sum(CAST(ceil(duration / 60) AS BIGINT)), 0) AS m
      FROM (SELECT DISTINCT id, workspace_id, started_at, duration FROM assistant_runs WHERE started_at IS NOT NULL)
      GROUP BY ALL)
SELECT coalesce(u.workspace_id, a.workspace_id) AS workspace_id, coalesce(u.month, a.month) AS month,
       CAST(coalesce(u.m, 0) AS BIGINT) AS unattended_minutes, CAST(coalesce(a.m, 0) AS BIGINT) AS assistant_minutes,
       CAST(coalesce(u.m, 0) + coalesce(a.m, 0) AS BIGINT) AS total_minutes
FROM u FULL OUTER JOIN a ON a.workspace_id = u.workspace_id AND a.month = u.month
