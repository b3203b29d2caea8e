-- Usage lines no registered in-scope tenant can be billed for.
WITH orgs AS (SELECT organization_id,
                     bool_or(coalesce(regexp_full_match(trim(client_number), '[0-9]+')
                             AND TRY_CAST(trim(client_number) AS BIGINT) BETWEEN 10001 AND 20029, false)) AS any_in_scope
              FROM tenant_registry WHERE organization_id IS NOT NULL GROUP BY 1),
l AS (SELECT DISTINCT source_file, line_no, organization_id, total_run_minutes FROM usage_exports),
r AS (SELECT l.*, CASE WHEN o.any_in_scope IS NULL THEN 'unknown_organization' WHEN NOT o.any_in_scope THEN 'out_of_scope'
                       WHEN l.total_run_minutes IS NULL THEN 'null_minutes' END AS reason
      FROM l LEFT JOIN orgs o ON o.organization_id = l.organization_id)
SELECT source_file, line_no, organization_id, reason FROM r WHERE reason IS NOT NULL
