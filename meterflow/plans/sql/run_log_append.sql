-- One log row per unattended run with a start time.
WITH steps AS (SELECT DISTINCT id, process_run_id, duration FROM step_runs WHERE duration IS NOT NULL),
per_run AS (SELECT process_run_id, sum(CAST(ceil(duration / 60) AS BIGINT)) AS minutes FROM steps GROUP BY 1),
runs AS (SELECT DISTINCT id, started_at, process, workspace_id, run_number FROM process_runs WHERE started_at IS NOT NULL)
SELECT r.id AS run_id, CAST(r.started_at AT TIME ZONE 'UTC' AS DATE) AS date_created, t.organization_id, t.client_number,
       w.organization.name AS client_name, r.workspace_id, w.name AS workspace_name, r.process.id AS process_id,
       r.process.name AS process_name, r.run_number, CAST(coalesce(p.minutes, 0) AS BIGINT) AS minutes
FROM runs r LEFT JOIN per_run p ON p.process_run_id = r.id
LEFT JOIN tenant_registry t ON t.workspace_id = r.workspace_id
LEFT JOIN workspace_info w ON w.workspace_id = r.workspace_id
