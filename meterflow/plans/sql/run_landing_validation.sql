-- Every distinct landed run with the first reason it cannot be used.
WITH known AS (SELECT DISTINCT workspace_id FROM tenant_registry WHERE workspace_id IS NOT NULL),
runs AS (SELECT DISTINCT 'unattended' AS kind, id AS run_id, workspace_id, started_at IS NULL AS null_start,
                false AS null_duration, process.id IS NULL AS no_process FROM process_runs
         UNION ALL
         SELECT DISTINCT 'assistant', id, workspace_id, started_at IS NULL, duration IS NULL,
                assistant IS NULL OR assistant.id IS NULL FROM assistant_runs),
r AS (SELECT runs.*, CASE WHEN null_start THEN 'null_start' WHEN null_duration THEN 'null_duration'
                          WHEN no_process THEN 'no_process'
                          WHEN runs.workspace_id NOT IN (SELECT workspace_id FROM known) THEN 'unknown_workspace' END AS reason
      FROM runs)
SELECT kind, run_id, workspace_id, reason IS NOT NULL AS quarantined, reason FROM r
