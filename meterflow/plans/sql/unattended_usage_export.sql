-- Usage lines of the January 2025 file per in-scope client.
WITH clients AS (SELECT * FROM tenant_registry
                 WHERE regexp_full_match(trim(client_number), '[0-9]+')
                   AND TRY_CAST(trim(client_number) AS BIGINT) BETWEEN 10001 AND 20029),
lines AS (SELECT DISTINCT * FROM usage_exports WHERE source_file = 'unattended_usage_2025-0.csv')
SELECT c.client_number, l.line_no, l.organization_id, l.organization_name, l.process_name, l.process_id,
       l.total_run_minutes, l.on_demand_run_minutes
FROM clients c JOIN lines l ON l.organization_id = c.organization_id
