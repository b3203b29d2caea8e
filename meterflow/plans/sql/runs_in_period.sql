-- Unattended runs of December 2024 and January 2025, assistant runs of December 2024.
SELECT DISTINCT 'unattended' AS kind, id AS run_id, workspace_id, started_at,
       CASE WHEN started_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 'prior' ELSE 'current' END AS period,
       strftime(started_at AT TIME ZONE 'UTC', '%Y-%m') AS month
FROM process_runs
WHERE started_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00' AND started_at < TIMESTAMPTZ '2025-02-01 00:00:00+00'
UNION ALL
SELECT DISTINCT 'assistant', id, workspace_id, started_at, 'prior', strftime(started_at AT TIME ZONE 'UTC', '%Y-%m')
FROM assistant_runs
WHERE started_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00' AND started_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
