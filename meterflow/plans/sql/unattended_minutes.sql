-- Minutes per in-scope client from the January 2025 usage file (zero-based name 2025-0).
WITH clients AS (SELECT * FROM tenant_registry
                 WHERE regexp_full_match(trim(client_number), '[0-9]+')
                   AND TRY_CAST(trim(client_number) AS BIGINT) BETWEEN 10001 AND 20029),
lines AS (SELECT DISTINCT * FROM usage_exports WHERE source_file = 'unattended_usage_2025-0.csv'),
per_org AS (SELECT organization_id, sum(coalesce(total_run_minutes, 0)) AS minutes,
                   arg_min_null(organization_name, line_no) AS organization_name, count(*) AS n
            FROM lines GROUP BY organization_id)
SELECT c.client_number, c.organization_id, CASE WHEN p.n IS NULL THEN '' ELSE p.organization_name END AS organization_name,
       CAST(coalesce(p.minutes, 0) AS BIGINT) AS minutes
FROM clients c LEFT JOIN per_org p ON p.organization_id = c.organization_id
