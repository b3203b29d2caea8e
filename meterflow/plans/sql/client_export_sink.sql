-- Export manifest of January 2025 per in-scope client.
WITH clients AS (SELECT * FROM tenant_registry WHERE regexp_full_match(trim(client_number), '[0-9]+')
                 AND TRY_CAST(trim(client_number) AS BIGINT) BETWEEN 10001 AND 20029),
a AS (SELECT workspace_id, count(DISTINCT id) AS n FROM assistant_runs
      WHERE started_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00' AND started_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' GROUP BY 1),
u AS (SELECT organization_id, count(*) AS n FROM (SELECT DISTINCT source_file, line_no, organization_id FROM usage_exports
      WHERE source_file = 'unattended_usage_2025-0.csv') GROUP BY 1)
SELECT c.client_number, 'assistant_processes' AS kind, c.client_number || '_assistant_processes_2025-01' AS file_name,
       CAST(coalesce(a.n, 0) AS BIGINT) AS rows
FROM clients c LEFT JOIN a ON a.workspace_id = c.workspace_id
UNION ALL
SELECT c.client_number, 'unattended_processes', c.client_number || '_unattended_processes_2025-01', CAST(coalesce(u.n, 0) AS BIGINT)
FROM clients c LEFT JOIN u ON u.organization_id = c.organization_id
