-- Runs, failed runs and minutes per workspace and UTC day.
WITH steps AS (SELECT DISTINCT id, process_run_id, duration FROM step_runs WHERE duration IS NOT NULL),
per_run AS (SELECT process_run_id, sum(CAST(ceil(duration / 60) AS BIGINT)) AS minutes FROM steps GROUP BY 1),
u AS (SELECT r.workspace_id, CAST(r.started_at AT TIME ZONE 'UTC' AS DATE) AS day, 1 AS u, 0 AS a, r.state,
             coalesce(p.minutes, 0) AS minutes
      FROM (SELECT DISTINCT id, workspace_id, started_at, state FROM process_runs WHERE started_at IS NOT NULL) r
      LEFT JOIN per_run p ON p.process_run_id = r.id),
a AS (SELECT workspace_id, CAST(started_at AT TIME ZONE 'UTC' AS DATE) AS day, 0 AS u, 1 AS a, state,
             coalesce(CAST(ceil(duration / 60) AS BIGINT), 0) AS minutes
      FROM (SELECT DISTINCT id, workspace_id, started_at, state, duration FROM assistant_runs WHERE started_at IS NOT NULL))
SELECT workspace_id, day, CAST(sum(u) AS BIGINT) AS unattended_runs, CAST(sum(a) AS BIGINT) AS assistant_runs,
       CAST(count(*) FILTER (WHERE lower(state) = 'failed') AS BIGINT) AS failed_runs, CAST(sum(minutes) AS BIGINT) AS minutes
FROM (SELECT * FROM u UNION ALL SELECT * FROM a) GROUP BY ALL
