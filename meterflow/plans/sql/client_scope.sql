-- Registry rows inside the default billing scope.
WITH clients AS (SELECT * FROM tenant_registry WHERE regexp_full_match(trim(client_number), '[0-9]+') AND TRY_CAST(trim(client_number) AS BIGINT) BETWEEN 10001 AND 20029)
SELECT client_number, organization_id, workspace_id, has_api_key FROM clients
