-- December 2024 assistant runs per in-scope client, flattened.
WITH clients AS (SELECT * FROM tenant_registry
                 WHERE regexp_full_match(trim(client_number), '[0-9]+')
                   AND TRY_CAST(trim(client_number) AS BIGINT) BETWEEN 10001 AND 20029),
runs AS (SELECT DISTINCT * FROM assistant_runs
         WHERE started_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00' AND started_at < TIMESTAMPTZ '2025-01-01 00:00:00+00')
SELECT c.client_number, r.id AS run_id, c.organization_id, r.workspace_id, w.organization.name AS organization_name,
       r.assistant.id AS assistant_id, r.assistant.name AS assistant_name, r.state,
       r.started_at AT TIME ZONE 'UTC' AS started_at, r.duration,
       CAST(ceil(r.duration / 60) AS BIGINT) AS minutes
FROM clients c JOIN runs r ON r.workspace_id = c.workspace_id
LEFT JOIN workspace_info w ON w.workspace_id = r.workspace_id
