-- January 2025 CSV minutes plus December 2024 assistant minutes per in-scope client.
WITH clients AS (SELECT * FROM tenant_registry
                 WHERE regexp_full_match(trim(client_number), '[0-9]+')
                   AND TRY_CAST(trim(client_number) AS BIGINT) BETWEEN 10001 AND 20029),
lines AS (SELECT DISTINCT * FROM usage_exports WHERE source_file = 'unattended_usage_2025-0.csv'),
per_org AS (SELECT organization_id, sum(coalesce(total_run_minutes, 0)) AS minutes FROM lines GROUP BY 1),
runs AS (SELECT DISTINCT id, workspace_id, duration FROM assistant_runs
         WHERE started_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00' AND started_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'),
per_ws AS (SELECT workspace_id, sum(CAST(ceil(duration / 60) AS BIGINT)) AS minutes FROM runs GROUP BY 1)
SELECT c.client_number, CAST(coalesce(o.minutes, 0) AS BIGINT) AS csv_minutes,
       CAST(coalesce(w.minutes, 0) AS BIGINT) AS assistant_minutes,
       CAST(coalesce(o.minutes, 0) + coalesce(w.minutes, 0) AS BIGINT) AS billable_minutes
FROM clients c
LEFT JOIN per_org o ON o.organization_id = c.organization_id
LEFT JOIN per_ws w ON w.workspace_id = c.workspace_id
