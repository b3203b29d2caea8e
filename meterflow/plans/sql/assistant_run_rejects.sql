-- Assistant runs of December 2024 without a duration.
SELECT DISTINCT id AS run_id, workspace_id, assistant.id AS assistant_id, started_at, 'null_duration' AS reason
FROM assistant_runs
WHERE started_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00' AND started_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
  AND duration IS NULL
